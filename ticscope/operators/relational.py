"""Skew-resistant relational operations that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ticscope.functions.keys import hash_bucket
from ticscope.operators.sieves import split_match_candidates
from ticscope.session import materialize, shuffle_partitions

MAX_BROADCAST_ROWS = 20_000
MAX_PUSHDOWN_KEYS = 1_000
COPIES_PER_TASK = 100_000
MEMBERS_PER_BLOCK = 64

# Config key and default for the target number of rows that one task sorts or groups.
ROWS_PER_TASK = "spark.ticscope.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def row_counts(tables: Mapping[str, DataFrame], count_col: str = "rows") -> DataFrame:
    """Return the ``table_name`` and row count of each table, including empty ones."""
    row_count = F.count("*").alias(count_col)
    return union_all(
        df.select(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    )


def rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def spread(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Spark sizes tasks by compressed bytes, but rows with repeated ids take ten times that space when
    sorted or grouped. Data that fits in one task per core is left for Spark to partition.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(size / rows_per_task(df))
    default_partitions = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > default_partitions
        else df
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits
    only one row per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table that was aggregated on the join keys.

    AQE splits a skewed key only if both sides come directly from a shuffle. An aggregate on the
    same keys would reuse its existing partitioning, so the smaller side is rebalanced first.
    """
    return df.join(aggregated.hint("rebalance"), list(keys), how)


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    return df.select().limit(limit + 1).count() <= limit


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``max_rows`` rows. Runs an eager count."""
    return F.broadcast(lookup) if has_at_most_rows(lookup, max_rows) else lookup


def hint_hash_join_if_large(lookup: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table with unique keys, unless it is small. Runs an eager count.

    A hash join streams the probe side. A sort-merge join would sort it, with all rows of a hot key in one task.
    """
    return (
        lookup
        if has_at_most_rows(lookup, MAX_BROADCAST_ROWS)
        else lookup.hint("shuffle_hash")
    )


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``incoming`` rows not in ``existing``, deduplicated by key. Rows with a null in the key are all kept."""
    keys_not_null = reduce(Column.__and__, (F.col(key).isNotNull() for key in keys))
    deduplicated = first_per_group(
        incoming.where(keys_not_null), keys, incoming.columns
    )
    new_rows = deduplicated.join(
        existing.select(*keys).distinct(), list(keys), "left_anti"
    )
    return incoming.where(~keys_not_null).unionByName(new_rows)


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing`` plus the new rows of ``incoming``, keeping the existing row on a key conflict."""
    return existing.unionByName(find_new_rows(existing, incoming, keys))


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    A row with more than ``per_task`` copies is first split into chunks that are repartitioned across the cluster.
    """
    last_index = F.col(count_col) - 1
    single_chunk = df.where(F.col(count_col) <= per_task).withColumn("_lot", F.lit(0))
    multi_chunk = df.where(F.col(count_col) > per_task).withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), last_index, F.lit(per_task)))
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    indices = F.sequence(
        F.col("_lot"), F.least(F.col("_lot") + (per_task - 1), last_index)
    )
    return chunks.withColumn(index_col, F.explode(indices)).drop(count_col, "_lot")


def join_cooccurring_members(
    df: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    per_block: int = MEMBERS_PER_BLOCK,
    size: int = 0,
    crowds: bool = True,
) -> DataFrame:
    """Return every pair of members that share the same ``group_keys``.

    Non-key columns appear twice, suffixed ``_a`` for the lower member and ``_b`` for the higher.
    Single-member groups are dropped before the self-join. Large groups are split into blocks, with
    one join key per pair of blocks, so no task pairs more than about ``per_block`` members with as
    many others; smaller groups are not replicated. ``size`` is the estimated row count of ``df``.

    Pass ``crowds=False`` if no group has more than ``per_block`` members. Pairs are then built
    without a join, and without a shuffle if the rows of each group are already co-located.
    """
    value_cols = [name for name in df.columns if name not in group_keys]
    is_ordered = F.col(f"{member_col}_a") < F.col(f"{member_col}_b")

    def add_suffix(suffix: str) -> list[Column]:
        return [F.col(name).alias(f"{name}_{suffix}") for name in value_cols]

    if not crowds:
        valid = df.where(reduce(Column.__and__, map(F.isnotnull, group_keys)))
        members = F.collect_list(F.struct(*add_suffix("b"))).over(
            Window.partitionBy(*group_keys)
        )
        return (
            valid.withColumn("_all", members)
            .select(*group_keys, *add_suffix("a"), F.inline("_all"))
            .where(is_ordered)
        )

    group_size = F.count("*").over(Window.partitionBy(*group_keys))
    cooccurring = materialize(
        spread(df, group_keys, size)
        .withColumn("_crowd", group_size)
        .where("_crowd > 1")
    )
    num_blocks = F.ceil(F.col("_crowd") / per_block)
    block = hash_bucket(num_blocks, member_col)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def make_side(suffix: str, block_a: Column, block_b: Column) -> DataFrame:
        return cooccurring.select(
            *group_keys,
            *add_suffix(suffix),
            block_a.alias("_block_a"),
            block_b.alias("_block_b"),
        )

    pairs = fanout_join(
        make_side("a", block, all_blocks),
        make_side("b", all_blocks, block),
        [*group_keys, "_block_a", "_block_b"],
        size,
    )
    return pairs.where(is_ordered).drop("_block_a", "_block_b")


def estimate_fanout_partitions(df: DataFrame, size: int) -> int:
    """Return the partition count for a step that expands about ``size`` input rows into many more."""
    return max(shuffle_partitions(df.sparkSession), math.ceil(size / rows_per_task(df)))


def fanout_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Repartition and sort-merge join two inputs of about ``size`` rows each that produce a much larger output.

    Spark plans by input size, so it would use too few tasks or even broadcast a side whose files are small.
    """
    num_partitions = estimate_fanout_partitions(left, size)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), list(keys)
    )


def semi_join_with_pushdown(
    df: DataFrame, lookup: DataFrame, max_keys: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Semi-join the stored table ``df`` to ``lookup`` on all columns of ``lookup``.

    If the first lookup column has at most ``max_keys`` distinct strings or integers, they are pushed
    down to the Parquet reader, which can then skip most of a table sorted by that column. If it has
    more, a Bloom filter drops rows that cannot match before the join.
    """
    key_field = lookup.schema[0]
    if isinstance(key_field.dataType, StringType | IntegralType):
        values = [
            value
            for (value,) in lookup.select(key_field.name).distinct().take(max_keys + 1)
        ]
        if len(values) <= max_keys:
            df = df.where(F.col(key_field.name).isin(values))
        elif df.schema[key_field.name].dataType == key_field.dataType:
            df, _ = split_match_candidates(df, key_field.name, lookup)
    return df.join(lookup, lookup.columns, "left_semi")
