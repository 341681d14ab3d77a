"""Player activity metrics: peak concurrency and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.sequences import with_running_total, slice_long_sequences
from ticscope.session import materialize
from ticscope.sources.tables import open_model


def peak_concurrency(model: Model) -> DataFrame:
    """Compute the number of join events, peak concurrency and earliest peak time per map and day.

    Concurrency is measured at join events, and a session covers ``[join_time, leave_time)``.
    The running total of net changes per timestamp is computed in time slices to avoid skew on busy maps.
    """
    sessions = model.participants.where("leave_time > join_time").join(
        model.games, "game_id"
    )
    deltas = materialize(
        sessions.selectExpr(
            "map_id", "stack(2, join_time, 1, leave_time, -1) AS (instant, change)"
        )
        .groupBy("map_id", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("joins"),
        )
        .withColumn("hour", F.expr("unix_date(date(instant)) * 24L + hour(instant)"))
    )
    hourly_slices = slice_long_sequences(
        deltas, ["map_id"], ["hour", "instant"], width=1
    )
    return (
        with_running_total(hourly_slices, ["map_id"], ["instant"], "change", "present")
        .where("joins > 0")
        .groupBy("map_id", F.to_date("instant").alias("play_date"))
        .agg(
            F.sum("joins").alias("joins"),
            F.max("present").alias("peak"),
            F.min_by("instant", F.struct(-F.col("present"), "instant")).alias(
                "peak_at"
            ),
        )
    )


def player_retention(model: Model) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the calendar week of each player's first game."""
    join_date = F.to_date("join_time")
    player_weeks = model.participants.where(join_date.isNotNull()).select(
        "player_id", F.date_sub(join_date, F.weekday(join_date)).alias("week")
    )
    player_count = F.col("players")
    return (
        player_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("player_id")))
        .groupBy(
            "cohort_week",
            F.expr("datediff(week, cohort_week) div 7").alias("weeks_later"),
        )
        .agg(F.count("*").alias("players"))
        .withColumn(
            "retained",
            player_count / F.max(player_count).over(Window.partitionBy("cohort_week")),
        )
    )


def run_player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report retention for each weekly cohort of new players."""
    return player_retention(open_model(spark, folder))


def run_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Report peak concurrent participants per map and day."""
    return peak_concurrency(open_model(spark, folder))
