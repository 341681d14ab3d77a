"""Streaming aggregations of hotspots, activity sessions and teammate encounters. Participants and games are static."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.operators.relational import (
    join_aggregated,
    join_cooccurring_members,
    spread,
)
from ticscope.operators.sequences import clock_slice
from ticscope.plans import links
from ticscope.plans.teams import team_participants
from ticscope.schema import TELEMETRY
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction, Snapshot
from ticscope.streaming.batches import (
    BATCH_COLUMN,
    HistoryTable,
    KeyedTable,
    process_available,
    read_stream,
    append_batch,
)

HOURLY_COUNTS = HistoryTable("hourly_cell_counts", ["window_start", "map_id"])
HOTSPOT_BOARD = KeyedTable("hourly_hotspots", HOURLY_COUNTS.key)
ACTIVITY_SESSIONS = KeyedTable("sitting_games", ["player_id", "first_at", "game_id"])
PRESENCE = HistoryTable("team_presence", ["game_id", "period"])
ENCOUNTERS = KeyedTable(
    "team_encounters", ["participant_a", "participant_b", "game_id", "period"]
)

SESSION_GAP = timedelta(minutes=30)


def update_hotspot_board(
    change: Transaction, samples: DataFrame, batch: int, sessions: DataFrame
) -> None:
    """Append a batch's cell counts and recompute the most visited cell for each affected hour and map."""
    window_start = F.window("registered_at", "1 hour")["start"].alias("window_start")
    session_counts_df = (
        with_grid_cell(samples)
        .groupBy(window_start, "participant_id", *CELL_KEY)
        .count()
    )
    with_map_df = session_counts_df.join(sessions, "participant_id")
    cell_counts_df = with_map_df.groupBy(*HOTSPOT_BOARD.key, *CELL_KEY).agg(
        F.sum("count").alias("visitas")
    )
    top_cell = F.min_by(
        F.struct(*CELL_KEY, "visitas"), F.struct(-F.col("visitas"), *CELL_KEY)
    )
    hotspots_df = (
        HOURLY_COUNTS.add(change, cell_counts_df, batch)
        .groupBy(*HOTSPOT_BOARD.key, *CELL_KEY)
        .agg(F.sum("visitas").alias("visitas"))
        .groupBy(*HOTSPOT_BOARD.key)
        .agg(F.sum("visitas").alias("samples"), top_cell.alias("top"))
    )
    append_batch(
        change,
        batch,
        {
            HOTSPOT_BOARD.name: hotspots_df.select(
                *HOTSPOT_BOARD.key, "samples", "top.*"
            )
        },
    )


def update_sittings(
    change: Transaction, samples: DataFrame, batch: int, sessions: DataFrame
) -> None:
    """Merge a batch into each player's activity sessions, splitting on inactivity gaps of more than 30 minutes.

    Samples are pre-aggregated into tumbling windows too short to contain such a gap. These are merged
    with nearby stored sessions, so a late-arriving row can combine two sessions. A session is stored as
    one row per game; when it merges into an earlier one, its rows are replaced by zero-sample tombstones.
    """
    time_window = F.window("registered_at", f"{SESSION_GAP.seconds} seconds")
    windowed_df = samples.groupBy("participant_id", time_window).agg(
        F.min("registered_at").alias("first_at"),
        F.max("registered_at").alias("last_at"),
        F.count("*").alias("samples"),
    )
    incoming_df = materialize(
        windowed_df.join(sessions, "participant_id").select(
            *ACTIVITY_SESSIONS.key, "last_at", "samples"
        )
    )
    reopened_df = incoming_df.limit(0)
    if ACTIVITY_SESSIONS.name in change:
        existing_df = ACTIVITY_SESSIONS.current(
            change, among=incoming_df.select("player_id")
        ).where("samples > 0")
        cutoffs_df = incoming_df.groupBy("player_id").agg(
            (F.min("first_at") - F.lit(SESSION_GAP)).alias("since")
        )
        reopened_df = materialize(
            join_aggregated(existing_df, cutoffs_df, ["player_id"])
            .where("last_at >= since")
            .drop("since")
        )

    intervals_df = incoming_df.unionByName(reopened_df)
    player_window = Window.partitionBy("player_id").orderBy("slot")
    intervals_df = intervals_df.withColumn(
        "slot", F.window("first_at", f"{SESSION_GAP.seconds} seconds")["start"]
    )
    previous_max_end = F.max("last_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("player_id", "sitting")
    session_bounds_df = (
        intervals_df.groupBy("player_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "after_pause", F.col("first_at") > previous_max_end + F.lit(SESSION_GAP)
        )
        .withColumn("sitting", F.count_if("after_pause").over(player_window))
        .withColumns(
            {
                "first_at": F.min("first_at").over(session_window),
                "last_at": F.max("last_at").over(session_window),
            }
        )
    )
    merged_df = join_aggregated(
        intervals_df.drop("first_at", "last_at"),
        session_bounds_df,
        ["player_id", "slot"],
    ).select(*incoming_df.columns)
    grouped_updates = merged_df.unionByName(
        reopened_df.withColumn("samples", F.lit(0))
    ).groupBy(*ACTIVITY_SESSIONS.key)
    totals_df = grouped_updates.agg(
        F.max("last_at").alias("last_at"), F.sum("samples").alias("samples")
    )
    append_batch(change, batch, {ACTIVITY_SESSIONS.name: totals_df})


def sittings(snapshot: Snapshot) -> DataFrame:
    """Return each player's activity sessions with their sample and game counts."""
    return (
        ACTIVITY_SESSIONS.current(snapshot)
        .where("samples > 0")
        .groupBy("player_id", "first_at", "last_at")
        .agg(F.sum("samples").alias("samples"), F.count("*").alias("games_played"))
    )


def update_encounters(
    change: Transaction, samples: DataFrame, batch: int, teams: DataFrame
) -> None:
    """Append a batch's teammate positions and recompute encounters for each affected game and period."""
    positions_df = (
        with_grid_cell(samples)
        .join(teams.hint("shuffle_hash"), "participant_id")
        .select(
            "game_id",
            clock_slice("tic").alias("period"),
            "tic",
            *CELL_KEY,
            "participant_id",
            "player_id",
        )
    )
    presence_df = PRESENCE.add(change, positions_df, batch).drop(BATCH_COLUMN)
    join_keys = ["game_id", "period", "tic", *CELL_KEY]
    row_count = presence_df.count()
    encounters_df = (
        join_cooccurring_members(
            spread(presence_df, join_keys, row_count).distinct(),
            join_keys,
            "participant_id",
            size=row_count,
        )
        .where("player_id_a <> player_id_b")
        .withColumnsRenamed(
            {"participant_id_a": "participant_a", "participant_id_b": "participant_b"}
        )
        .groupBy(*ENCOUNTERS.key)
        .agg(
            F.count_distinct("tic").alias("together_tics"),
            F.min("tic").alias("first_tic"),
            F.max("tic").alias("last_tic"),
        )
    )
    append_batch(change, batch, {ENCOUNTERS.name: encounters_df})


def encounters(snapshot: Snapshot) -> DataFrame:
    """Return the number of tics each teammate pair spent in the same cell, with the first and last such tic."""
    return (
        ENCOUNTERS.current(snapshot)
        .groupBy("participant_a", "participant_b", "game_id")
        .agg(
            F.sum("together_tics").alias("together_tics"),
            F.min("first_tic").alias("first_tic"),
            F.max("last_tic").alias("last_tic"),
        )
    )


def run_stream_hourly_hotspots(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process new samples and return the most visited cell for each map and hour."""
    stream_df = read_stream(spark, folder, TELEMETRY).select(
        "participant_id", "registered_at", "pos_x", "pos_y"
    )
    sessions_df = materialize(
        links.sessions(open_model(spark, folder)).select("participant_id", "map_id")
    )
    batch_fn = partial(update_hotspot_board, sessions=sessions_df)
    state_tables = [HOURLY_COUNTS, HOURLY_COUNTS.index, HOTSPOT_BOARD]
    return HOTSPOT_BOARD.current(
        process_available(
            stream_df,
            open_target(spark, target),
            "hourly_hotspots",
            batch_fn,
            state_tables,
        )
    )


def run_stream_activity_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process new samples and return every player's activity sessions."""
    stream_df = read_stream(spark, folder, TELEMETRY).select(
        "participant_id", "registered_at"
    )
    batch_fn = partial(update_sittings, sessions=open_model(spark, folder).participants)
    return sittings(
        process_available(
            stream_df,
            open_target(spark, target),
            "sittings",
            batch_fn,
            [ACTIVITY_SESSIONS],
        )
    )


def run_stream_teammate_encounters(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Join new samples with teammates' samples and return the encounter totals for each pair."""
    stream_df = read_stream(spark, folder, TELEMETRY).select(
        "participant_id", "tic", "pos_x", "pos_y"
    )
    batch_fn = partial(
        update_encounters,
        teams=materialize(team_participants(open_model(spark, folder))),
    )
    state_tables = [PRESENCE, PRESENCE.index, ENCOUNTERS]
    return encounters(
        process_available(
            stream_df, open_target(spark, target), "encounters", batch_fn, state_tables
        )
    )
