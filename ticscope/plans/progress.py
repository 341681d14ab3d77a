"""Player progression: transitions between maps and learning curves over repeated attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.relational import join_aggregated
from ticscope.operators.sequences import (
    with_running_total,
    with_shifted_columns,
    slice_long_sequences,
)
from ticscope.operators.trajectories import tics_between
from ticscope.schema import TICS_PER_SECOND
from ticscope.session import materialize
from ticscope.sources.tables import open_model

_SESSION_ORDER = ["join_time", "participant_id"]


def _slice_session_histories(model: Model, *keys: str) -> DataFrame:
    """Prepare sessions with a non-null ``join_time`` for windows over ``keys``, slicing long histories by day."""
    timestamped = model.participants.where("join_time IS NOT NULL").join(
        model.games, "game_id"
    )
    sessions = timestamped.selectExpr(
        "player_id",
        "map_id",
        "state",
        *_SESSION_ORDER,
        "unix_date(date(join_time)) AS day",
    )
    return slice_long_sequences(
        materialize(sessions), keys, ["day", *_SESSION_ORDER], width=1
    )


def map_progression(model: Model) -> DataFrame:
    """Compute ``sessions``, distinct ``players`` and ``share`` per transition from a map to the player's next map.

    ``next_map_id`` is null for a player's last session, so those rows measure drop-off after each map.
    """
    transitions = with_shifted_columns(
        _slice_session_histories(model, "player_id"),
        ["player_id"],
        _SESSION_ORDER,
        {"next_map_id": ("map_id", 1)},
        ahead=True,
    )
    counts = transitions.groupBy("map_id", "next_map_id").agg(
        F.count("*").alias("sessions"), F.count_distinct("player_id").alias("players")
    )
    counts = materialize(counts)
    map_totals = counts.groupBy("map_id").agg(F.sum("sessions").alias("total"))
    return join_aggregated(counts, map_totals, ["map_id"]).selectExpr(
        *counts.columns, "sessions / total AS share"
    )


def learning_curves(model: Model) -> DataFrame:
    """Compute session count, mean duration, death rate and abandonment rate per map and attempt bucket.

    A player's sessions on a map are numbered chronologically. Sessions without telemetry count as
    attempts but are excluded from the metrics. Buckets double in size (1, 2-3, 4-7, ...), and
    ``from_attempt`` is each bucket's lower bound.
    """
    partition_keys = ["player_id", "map_id"]
    attempts = with_running_total(
        _slice_session_histories(model, *partition_keys).withColumn("one", F.lit(1)),
        partition_keys,
        _SESSION_ORDER,
        "one",
        "attempt",
    )
    outcomes = model.telemetry.groupBy("participant_id").agg(
        tics_between(F.min("tic"), F.max("tic")).alias("tics"),
        F.bool_or(F.col("salud") == 0).alias("died"),
    )
    return (
        attempts.join(outcomes, "participant_id")
        .groupBy(
            "map_id",
            F.expr("shiftleft(1L, length(bin(attempt)) - 1)").alias("from_attempt"),
        )
        .agg(
            F.count("*").alias("sessions"),
            (F.avg("tics") / TICS_PER_SECOND).alias("mean_seconds"),
            (F.count_if("died") / F.count("*")).alias("died_share"),
            (F.count_if(F.col("state") == "abandoned") / F.count("*")).alias(
                "abandoned_share"
            ),
        )
    )


def run_map_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Report map-to-map transitions and player drop-off after each map."""
    return map_progression(open_model(spark, folder))


def run_learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Report death rate, abandonment rate and session duration per map by number of attempts."""
    return learning_curves(open_model(spark, folder))
