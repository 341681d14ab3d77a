"""Tests for generic DataFrame operations and column expressions."""

import uuid
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_tuples
from ticscope.functions.geometry import cell_index, in_cell
from ticscope.functions.keys import deterministic_id
from ticscope.functions.numbers import rounded_ratio
from ticscope.operators.relational import (
    replicate_rows,
    insert_if_absent,
    join_cooccurring_members,
)


def test_ratios_are_rounded_exactly_with_ties_away_from_zero(spark):
    ratios = [
        (total, count) for total in range(-210, 210) for count in (1, 3, 8, 40, 200)
    ] + [(2**62 + 1, 2**61)]
    ratios_df = spark.createDataFrame(
        [*ratios, (1, 0), (None, 0)], "total long, count long"
    )
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in ratios
    ]
    assert [
        value
        for (value,) in collect_tuples(
            ratios_df.select(rounded_ratio("total", "count", 2))
        )
    ] == [*expected, None, None]


def test_cells_include_lower_bound_and_exclude_upper_bound(spark):
    cell_by_position = {
        -250.5: -2,
        -250.0: -1,
        -0.5: -1,
        -5e-324: 0,
        0.0: 0,
        249.99999999999997: 0,
        250.0: 1,
    }
    positions_df = spark.createDataFrame([(x,) for x in cell_by_position], "x double")
    assert collect_tuples(positions_df.select(cell_index("x"), in_cell("x", 0))) == [
        (cell, cell == 0) for cell in cell_by_position.values()
    ]


def test_ids_do_not_collide_for_keys_with_ambiguous_concatenation(spark):
    keys = [
        ("a", "bc"),
        ("ab", "c"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        ("a|1:b", "c"),
        ("a", "b|1:c"),
    ]
    rows = collect_tuples(
        spark.createDataFrame(keys, "p string, q string").select(
            *(deterministic_id(k, "p", "q") for k in "xy")
        )
    )
    ids = {value for row in rows for value in row}
    assert len(ids) == 2 * len(keys) and all(
        str(uuid.UUID(value)) == value for value in ids
    )


def test_insert_keeps_existing_row_on_conflict_and_null_keys_never_conflict(spark):
    existing_df = spark.createDataFrame(
        [(1, "stored"), (None, "stored")], "key int, note string"
    )
    incoming_df = spark.createDataFrame(
        [(1, "new"), (2, "second"), (2, "first"), (None, "a"), (None, "b")],
        existing_df.schema,
    )
    expected = [(1, "stored"), (None, "stored"), (2, "first"), (None, "a"), (None, "b")]
    assert_rows_equal(insert_if_absent(existing_df, incoming_df, ["key"]), expected)


def test_replicated_rows_are_numbered_and_distributed_across_partitions(spark):
    copy_counts = {"once": 1, "full lot": 10, "flood": 95}
    replicated_df = replicate_rows(
        spark.createDataFrame(list(copy_counts.items()), "name string, n long"),
        "n",
        "no",
        per_task=10,
    )
    rows = collect_tuples(replicated_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == sorted(
        (name, index) for name in copy_counts for index in range(copy_counts[name])
    )
    assert len({partition_id for name, _, partition_id in rows if name == "flood"}) > 1


def test_blocked_self_join_emits_each_member_pair_exactly_once(spark):
    group_sizes = {"solo": 1, "duo": 2, "lobby": 23}
    rows = [
        (name, member) for name, size in group_sizes.items() for member in range(size)
    ]
    pairs_df = join_cooccurring_members(
        spark.createDataFrame(rows, "room string, who int"),
        ["room"],
        "who",
        per_block=4,
    )
    assert_rows_equal(
        pairs_df,
        [
            (name, *pair)
            for name, size in group_sizes.items()
            for pair in combinations(range(size), 2)
        ],
    )
