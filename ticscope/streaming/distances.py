"""Maintain session distances incrementally, handling late and out-of-order samples.

A late sample splits one path segment into two, so distance cannot be kept as a simple running sum.
Each path is instead stored as summaries over fixed time windows, called *periods*. A batch
recomputes the affected periods from their points, then merges the summaries into totals. Even for
an unbounded session, a batch therefore only has to reprocess recent samples.
"""

from __future__ import annotations

import json
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.functions.numbers import wide
from ticscope.operators.sequences import (
    SEQUENCE_STATS_KEY,
    clock_slice,
    compute_partition_stats,
)
from ticscope.operators.trajectories import (
    SESSION_TRACK,
    Track,
    merge_path_summaries,
    path_lengths,
)
from ticscope.schema import TELEMETRY
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction, Warehouse
from ticscope.streaming.batches import (
    BATCH_COLUMN,
    HistoryTable,
    KeyedTable,
    StateTable,
    process_available,
    with_batch_id,
    read_stream,
    append_batch,
)

PERIOD_KEY = ["participant_id", "period"]

_SAMPLE_COLUMNS = [*SESSION_TRACK.keys, *SESSION_TRACK.sample_order]
_PERIOD_TRACK = Track(keys=PERIOD_KEY, row_id="id_hash")
_APPLIED_WEEKS_KEY = "applied weeks of movement"


class PathTables(NamedTuple):
    points: HistoryTable
    index: StateTable
    periods: KeyedTable
    totals: KeyedTable


def _path_tables(prefix: str) -> PathTables:
    points = HistoryTable(f"{prefix}movement_points", PERIOD_KEY)
    periods = KeyedTable(f"{prefix}movement_periods", PERIOD_KEY)
    return PathTables(
        points,
        points.index,
        periods,
        KeyedTable(f"{prefix}session_movement", SESSION_TRACK.keys),
    )


# The streaming and weekly jobs assign batch IDs differently, so they use separate tables.
STREAMED = _path_tables("")
WEEKLY = _path_tables("weekly_")


def _as_points(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert samples to points keyed by period. The long ID only spreads out identical points, so a hash suffices."""
    points_df = samples.withColumns(
        {"period": clock_slice("tic"), "id_hash": F.hash("tel_id")}
    )
    return points_df.select(*PERIOD_KEY, *_PERIOD_TRACK.sample_order, *passthrough_cols)


def _recompute_totals(
    change: Transaction, tables: PathTables, points_df: DataFrame, batch: int
) -> None:
    """Upsert period summaries and participant totals. ``points_df`` must hold all points of each affected period."""
    append_batch(
        change, batch, {tables.periods.name: path_lengths(points_df, _PERIOD_TRACK)}
    )
    periods_df = tables.periods.current(
        change, among=change.last_appended(tables.periods.name).select("participant_id")
    )
    append_batch(
        change,
        batch,
        {
            tables.totals.name: merge_path_summaries(
                periods_df, SESSION_TRACK.keys, "period"
            )
        },
    )


def update_movement(change: Transaction, samples: DataFrame, batch: int) -> None:
    """Append a batch's points and update the totals of the affected participants."""
    _recompute_totals(
        change, STREAMED, STREAMED.points.add(change, _as_points(samples), batch), batch
    )


def _weekly_periods(samples: DataFrame) -> DataFrame:
    """Compute the sample count, checksum and cumulative ``size`` per week, participant and period."""
    checksum = F.sum(
        wide(F.xxhash64(*SESSION_TRACK.keys, *SESSION_TRACK.path_order))
    ).alias("digest")
    bucketed_df = samples.withColumn("period", clock_slice("tic"))
    weekly_df = bucketed_df.groupBy(BATCH_COLUMN, *PERIOD_KEY).agg(
        F.count("*").alias("samples"), checksum
    )
    return weekly_df.withColumn(
        "size",
        F.sum("samples").over(Window.partitionBy(*PERIOD_KEY).orderBy(BATCH_COLUMN)),
    )


def _week_digests(periods_df: DataFrame) -> list[list[int]]:
    """Collect each week's batch ID, sample count and checksum, in chronological order."""
    return sorted(
        list(map(int, row))
        for row in periods_df.groupBy(BATCH_COLUMN).sum("samples", "digest").collect()
    )


def refresh_weekly(
    warehouse: Warehouse, samples: DataFrame, until: date | None = None
) -> DataFrame:
    """Incrementally refresh the stored totals from all ``samples`` to date and return the totals as of each week.

    Each processed calendar week is stored with a checksum of its samples. Processing resumes from the
    first week whose checksum is new or has changed (e.g. a previously incomplete week) and covers
    all later weeks. Weeks that have not ended by ``until`` are excluded. The checksum pass also
    yields each week's affected periods and their sizes, which avoids a separate count per week.
    """
    initial_snapshot = warehouse.snapshot()
    registered_date = F.to_date("registered_at")
    week_id = F.col(BATCH_COLUMN)
    batched_df = samples.withColumn(
        BATCH_COLUMN,
        (F.unix_date(registered_date) - F.weekday(registered_date)).cast("long"),
    )
    if until is not None:
        batched_df = batched_df.where(week_id + 7 <= F.unix_date(F.lit(until)))
    periods_df = materialize(_weekly_periods(batched_df))
    weeks = _week_digests(periods_df)
    applied_weeks = initial_snapshot.notes.get(_APPLIED_WEEKS_KEY, [])
    num_unchanged = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(weeks, applied_weeks)))
    )

    def roll_back_to(change: Transaction, num_weeks: int) -> None:
        """Keep only the first ``num_weeks`` weeks. Each week is exactly one append to each table."""
        for table in WEEKLY:
            change.take_back(
                table.name, len(change.folders.get(table.name, [])) - num_weeks
            )
        change.notes[_APPLIED_WEEKS_KEY] = weeks[:num_weeks]

    if num_unchanged < len(weeks):
        points_df = _as_points(
            batched_df.where(week_id >= weeks[num_unchanged][0]), BATCH_COLUMN
        )
        points_path = initial_snapshot.new_folder(WEEKLY.points.name)
        points_df.withColumn("week", week_id).write.partitionBy("week").parquet(
            points_path
        )
        stats = compute_partition_stats(
            periods_df.where(week_id >= weeks[num_unchanged][0]),
            BATCH_COLUMN,
            PERIOD_KEY,
            _PERIOD_TRACK.clock,
        )
        for week_index, week in enumerate(weeks[num_unchanged:], num_unchanged):
            batch_id = week[0]
            with warehouse.change() as change:
                roll_back_to(change, week_index)
                change.adopt(
                    WEEKLY.points.name,
                    points_df.schema,
                    [f"{points_path}/week={batch_id}"],
                )
                new_points_df, keys_df = change.last_appended(
                    WEEKLY.points.name
                ), periods_df.where(week_id == batch_id)
                affected_df = WEEKLY.points.recall(
                    change, new_points_df, batch_id, keys_df
                )
                annotated_df = affected_df.withMetadata(
                    PERIOD_KEY[0], {SEQUENCE_STATS_KEY: json.dumps(stats[batch_id])}
                )
                _recompute_totals(change, WEEKLY, annotated_df, batch_id)
                change.notes[_APPLIED_WEEKS_KEY].append(week)
    elif num_unchanged < len(applied_weeks):
        with warehouse.change() as change:
            roll_back_to(change, num_unchanged)
    snapshot = warehouse.snapshot()
    name = WEEKLY.totals.name
    totals_df = (
        snapshot.read(name)
        if name in snapshot
        else with_batch_id(path_lengths(samples.limit(0)), 0)
    )
    week_start = F.date_from_unix_date(F.col(BATCH_COLUMN).cast("int")).alias(
        "week_start"
    )
    return totals_df.select(week_start, "participant_id", "samples", "tics", "dist")


def run_stream_session_movement(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update each session's distance and speed from newly arrived samples."""
    stream_df = read_stream(spark, folder, TELEMETRY).select(*_SAMPLE_COLUMNS)
    snapshot = process_available(
        stream_df,
        open_target(spark, target),
        "session_movement",
        update_movement,
        STREAMED,
    )
    totals_df = STREAMED.totals.current(snapshot)
    return totals_df.select(
        "participant_id",
        "samples",
        "dist",
        "tics",
        F.try_divide("dist", "tics").alias("speed"),
    )


def run_movement_incremental_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Refresh stored session distances incrementally by arrival week and return the totals as of each week.

    If ``until`` is set (e.g. 2025-03-27), weeks that have not ended by that date are deferred to a later run.
    """
    cutoff_date = date.fromisoformat(until) if until else None
    return refresh_weekly(
        open_target(spark, target), open_model(spark, folder).telemetry, cutoff_date
    )
