"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches.

Distinct player counts use theta sketches, which are exact up to 16,384 players and accurate to
about 0.8% above that. They are unaffected by input order and duplicates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.trajectories import MAX_GAP_TICS, steps
from ticscope.plans import links
from ticscope.sources.tables import open_model, open_target

DAILY_PLAYERS = "daily_player_sketches"

SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _player_sketch() -> Column:
    """Build a theta sketch of player ids, hashing them first because the sketch ignores empty strings."""
    return F.theta_sketch_agg(F.xxhash64("player_id"), SKETCH_BITS)


def _merged_estimate(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS))


def approx_cell_players(model: Model) -> DataFrame:
    """Compute the exact sample count and approximate distinct player count per occupied cell."""
    return (
        links.count_samples_by_session_cell(model)
        .groupBy(*links.MAP_CELL_KEY)
        .agg(
            F.sum("visitas").alias("visitas"),
            F.theta_sketch_estimate(_player_sketch()).alias("players_estimate"),
        )
    )


def approx_speed_quantiles(model: Model, max_gap: int = MAX_GAP_TICS) -> DataFrame:
    """Compute the step count and approximate speed quantiles per map, for steps lasting 1 to ``max_gap`` tics."""
    speeds = (
        steps(model.telemetry, by_id=False)
        .where(F.col("elapsed").between(1, max_gap))
        .selectExpr("participant_id", "step / elapsed AS speed")
    )
    quantiles = F.percentile_approx(
        "speed", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        links.with_map(speeds, model)
        .groupBy("map_id")
        .agg(
            F.count("*").alias("steps"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def daily_player_sketches(model: Model) -> DataFrame:
    """Compute the sample count and a player sketch per ingestion date (``registered_at``)."""
    session_counts = model.telemetry.groupBy(
        F.to_date("registered_at").alias("play_date"), "participant_id"
    ).count()
    return (
        links.with_player(session_counts, model)
        .groupBy("play_date")
        .agg(F.sum("count").alias("samples"), _player_sketch().alias("players"))
    )


def estimate_players_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``players`` over an inclusive date range.

    Reads only the output of ``daily_player_sketches`` and returns a single row.
    """
    return daily_sketches.where(F.col("play_date").between(start_date, end_date)).agg(
        _merged_estimate("players").alias("players")
    )


def estimate_active_players(
    daily_sketches: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate active players for each date in ``daily_player_sketches`` and the rolling window ending on it."""
    window_end_date = F.explode(
        F.sequence("play_date", F.date_add("play_date", trailing_days - 1))
    )
    rolling_estimates = (
        daily_sketches.select(window_end_date.alias("play_date"), "players")
        .groupBy("play_date")
        .agg(_merged_estimate("players").alias("week_players"))
    )
    daily_estimates = daily_sketches.select(
        "play_date", "samples", F.theta_sketch_estimate("players").alias("day_players")
    )
    return daily_estimates.join(rolling_estimates, "play_date")


def run_approx_cell_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct players per cell."""
    return approx_cell_players(open_model(spark, folder))


def run_approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of speed per map."""
    return approx_speed_quantiles(open_model(spark, folder))


def run_approx_active_players(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write daily player sketches and use them to estimate daily and weekly active players."""
    with open_target(spark, target).change() as transaction:
        transaction.replace(
            {DAILY_PLAYERS: daily_player_sketches(open_model(spark, folder))}
        )
    return estimate_active_players(transaction.read(DAILY_PLAYERS))
