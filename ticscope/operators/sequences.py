"""Window operations on sequences that may be too long for one task.

A window partitioned by participant would sort a long-running kiosk session on a single core. Such
sequences are instead split into consecutive *slices*, and the window runs within each slice. The
boundary rows or subtotals it needs from neighbouring slices are computed separately.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ticscope.operators.relational import rows_per_task, spread
from ticscope.session import materialize, shuffle_partitions

SLICE_COLUMN = "_slice"

# Metadata key on a table's first key column that holds the statistics from ``measure`` as JSON.
SEQUENCE_STATS_KEY = "sequence_sizes"
_SPLIT_KEYS = "cut_keys"
_SLICED_ROWS = "sliced_rows"

# Sentinel slice id for sequences that are not split.
UNSPLIT_SLICE = -(2**62)

# About two minutes of play. A 32-bit clock has at most 2**20 such slices.
SLICE_WIDTH = 4096

# Config key and default for the row count that a sequence must exceed to be worth splitting.
MIN_ROWS_TO_SPLIT = "spark.ticscope.minRowsToSplit"
DEFAULT_MIN_ROWS_TO_SPLIT = 10_000

# A sequence is split if it alone would exceed 1 / PARTS_PER_TASK of a task's rows.
PARTS_PER_TASK = 4


def clock_slice(clock_col: str, width: int = SLICE_WIDTH) -> Column:
    """Return the index of the fixed-width time bucket that a row falls into."""
    return F.floor(F.col(clock_col) / width)


def is_split() -> Column:
    """Return whether a sliced row belongs to a split sequence."""
    return F.col(SLICE_COLUMN) != UNSPLIT_SLICE


def _build_split_keys_metadata(key: str, sequences: Sequence[Sequence]) -> dict:
    values = [sequence[0] for sequence in sequences]
    return (
        {_SPLIT_KEYS: json.dumps([key, values])}
        if isinstance(values[0], str | int)
        else {}
    )


def filter_split_rows(df: DataFrame) -> DataFrame:
    """Return the rows of split sequences, pushing their keys down to the Parquet reader when known."""
    key, values = json.loads(
        df.schema[SLICE_COLUMN].metadata.get(_SPLIT_KEYS, "[null, []]")
    )
    return df.where(
        is_split() & F.col(key).isin(values) if key in df.columns else is_split()
    )


def _min_rows_to_split(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_ROWS_TO_SPLIT, str(DEFAULT_MIN_ROWS_TO_SPLIT))
    )


def _compute_sequence_stats(df: DataFrame, keys: Sequence[str]) -> dict:
    """Return the total number of ``rows`` and the keys and sizes of the ``longest`` sequences, a few per task."""
    sizes = df.groupBy(*keys).count().rollup(*keys).agg(F.sum("count").alias("_size"))
    large = sizes.where(F.col("_size") > _min_rows_to_split(df)).orderBy(
        F.desc("_size")
    )
    largest = [
        list(row)
        for row in large.take(1 + PARTS_PER_TASK * shuffle_partitions(df.sparkSession))
    ]
    return {
        "rows": largest[0][-1] if largest else 0,
        "longest": [row for row in largest if None not in row],
    }


def _sequence_key_filter(keys: Sequence[str], sequences: Sequence[Sequence]) -> Column:
    """Build a predicate for Parquet pushdown that matches the given sequence keys, and possibly others."""
    filters = (
        F.col(name).isin(list(set(values))) & F.isnotnull(name)
        for name, values in zip(keys, zip(*sequences))
    )
    return reduce(Column.__and__, filters)


def _max_slice_rows(
    df: DataFrame,
    keys: Sequence[str],
    sequences: Sequence[Sequence],
    time_bucket: Column,
) -> int:
    return (
        df.where(_sequence_key_filter(keys, sequences))
        .groupBy(*keys, time_bucket)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def measure(
    df: DataFrame, keys: Sequence[str], clock_col: str, width: int = SLICE_WIDTH
) -> dict:
    """Compute all statistics that ``slice_long_sequences`` may need, to be stored with the table."""
    stats = {"of": [*keys, clock_col, width], **_compute_sequence_stats(df, keys)}
    if stats["longest"]:
        stats["fullest"] = _max_slice_rows(
            df, keys, stats["longest"], clock_slice(clock_col, width)
        )
    return stats


def compute_partition_stats(
    sizes: DataFrame, partition_col: str, keys: Sequence[str], clock_col: str
) -> dict:
    """Compute ``measure`` statistics per partition from each sequence's ``size``, assuming one time bucket each."""
    totals = sizes.groupBy(partition_col).sum("size").collect()
    stats = {
        name: {"of": [*keys, clock_col, SLICE_WIDTH], "rows": total, "longest": []}
        for name, total in totals
    }
    large = sizes.where(F.col("size") > _min_rows_to_split(sizes)).dropna(
        subset=list(keys)
    )
    ranked = large.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(partition_col).orderBy(F.desc("size"))),
    )
    largest = ranked.where(
        F.col("_place") <= PARTS_PER_TASK * shuffle_partitions(sizes.sparkSession)
    )
    for name, *sequence in largest.select(partition_col, *keys, "size").collect():
        stats[name]["longest"].append(sequence)
        stats[name]["fullest"] = max(stats[name].get("fullest", 0), sequence[-1])
    return stats


def _get_stored_stats(
    df: DataFrame, keys: Sequence[str], clock_col: str, width: int
) -> dict | None:
    stats = json.loads(df.schema[keys[0]].metadata.get(SEQUENCE_STATS_KEY, "{}"))
    return stats if stats.get("of") == [*keys, clock_col, width] else None


def slice_long_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    width: int = SLICE_WIDTH,
    look_ahead: bool = True,
) -> DataFrame:
    """Add ``SLICE_COLUMN``, which is non-decreasing within a sequence. Most sequences get ``UNSPLIT_SLICE``.

    Long sequences are identified from statistics stored at load time, or else from one eager count
    over the key columns. They are split into fixed-width time buckets on the first ``order_by``
    column. If a bucket would still be too large for a task, as with a stuck clock or many resent
    rows, they are instead range-partitioned on the full sort key. Range boundaries are sampled, so
    the result is checkpointed to keep slices stable across readers and retries.

    With ``look_ahead=False`` no job runs, and every sequence is split by time, even if its clock is stuck.
    """
    if SLICE_COLUMN in df.columns:
        return df
    time_bucket = clock_slice(order_by[0], width)
    if not look_ahead:
        return df.withColumn(SLICE_COLUMN, time_bucket)
    stats = _get_stored_stats(df, keys, order_by[0], width) or _compute_sequence_stats(
        df, keys
    )
    metadata = {_SLICED_ROWS: stats["rows"]}
    task_rows = min(
        stats["rows"] / shuffle_partitions(df.sparkSession), rows_per_task(df)
    )
    split_threshold = max(task_rows / PARTS_PER_TASK, _min_rows_to_split(df), 1)
    oversized = [
        sequence for sequence in stats["longest"] if sequence[-1] > split_threshold
    ]
    if not oversized:
        return df.select(
            "*", F.lit(UNSPLIT_SLICE).alias(SLICE_COLUMN, metadata=metadata)
        )

    is_oversized = _sequence_key_filter(keys, oversized)
    lengths = [sequence[-1] for sequence in oversized]
    if (
        max(lengths) <= task_rows
        or (stats.get("fullest") or _max_slice_rows(df, keys, oversized, time_bucket))
        <= task_rows
    ):
        slice_id = F.when(is_oversized, time_bucket).otherwise(UNSPLIT_SLICE)
        return df.select(
            "*",
            slice_id.alias(
                SLICE_COLUMN,
                metadata=metadata | _build_split_keys_metadata(keys[0], oversized),
            ),
        )
    num_partitions = math.ceil(sum(lengths) / split_threshold)
    partitioned = df.where(is_oversized).repartitionByRange(
        num_partitions, *keys, *order_by, F.xxhash64(*df.columns)
    )
    sliced = materialize(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id().cast("long"))
    )
    return sliced.unionByName(
        df.where(~is_oversized).withColumn(SLICE_COLUMN, F.lit(UNSPLIT_SLICE))
    ).withMetadata(SLICE_COLUMN, metadata)


def slice_window(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    """Return an ordered window partitioned by sequence and slice."""
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)


def with_shifted_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    shifts: Mapping[str, tuple[str, int]],
    ahead: bool = False,
) -> DataFrame:
    """Add ``lag`` columns (``lead`` if ``ahead``) over whole sequences, with one shuffle and one sort of the rows.

    ``shifts`` maps each new column to its source column and row offset. The boundary rows of each
    slice are copied into the following slices and dropped after the window is applied. The result
    keeps ``SLICE_COLUMN``, so downstream operations need not slice the rows again.
    """
    direction, reverse = (F.desc, F.asc) if ahead else (F.asc, F.desc)
    max_offset = max(offset for _, offset in shifts.values())
    df = slice_long_sequences(df, keys, order_by).withColumn(
        "_home", F.col(SLICE_COLUMN)
    )

    # A slice may be shorter than max_offset, so copy each boundary row to the slices of the next few boundary rows.
    target_slices = F.collect_set(SLICE_COLUMN).over(
        Window.partitionBy(*keys)
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(1, 2 * max_offset - 1)
    )
    boundary_rows = (
        filter_split_rows(df)
        .withColumn(
            "_from_end",
            F.row_number().over(
                slice_window(keys, [reverse(name) for name in order_by])
            ),
        )
        .where(F.col("_from_end") <= max_offset)
        .withColumn("_borrowers", F.array_remove(target_slices, F.col(SLICE_COLUMN)))
        .withColumn(SLICE_COLUMN, F.explode("_borrowers"))
        .select(*df.columns)
    )
    window = slice_window(keys, [direction(name) for name in (*order_by, "_home")])
    return (
        spread(
            df.unionByName(boundary_rows),
            [*keys, SLICE_COLUMN],
            df.schema[SLICE_COLUMN].metadata.get(_SLICED_ROWS, 0),
        )
        .withColumns(
            {
                name: F.lag(source, offset).over(window)
                for name, (source, offset) in shifts.items()
            }
        )
        .where(F.col("_home") == F.col(SLICE_COLUMN))
        .drop("_home")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    total_col: str,
) -> DataFrame:
    """Add ``total_col``, the cumulative sum of ``value_col`` through the current row, over whole sequences."""
    df = slice_long_sequences(df, keys, order_by)
    subtotals = (
        filter_split_rows(df)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value_col).alias("_subtotal"))
    )
    prior_total = F.sum("_subtotal").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    ) - F.col("_subtotal")
    running_sum = F.sum(value_col).over(
        slice_window(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(total_col, running_sum)
        .join(
            subtotals.select(*keys, SLICE_COLUMN, prior_total.alias("_carried")),
            [*keys, SLICE_COLUMN],
            "left",
        )
        .withColumn(total_col, F.col(total_col) + F.zeroifnull("_carried"))
        .drop("_carried")
    )
