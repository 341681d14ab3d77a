"""Tests for physical plan and file layout properties that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_named_query, executed_plan
from ticscope.jobs import all_jobs
from ticscope.loading.normalise import build_telemetry
from ticscope.loading.staging import with_source_location
from ticscope.operators.relational import broadcast_if_small, join_aggregated
from ticscope.operators.sequences import MIN_ROWS_TO_SPLIT
from ticscope.plans.reports import Reports
from ticscope.schema import STAGING, UPLOAD_LINES
from ticscope.sources.layouts import by_cell, by_trajectory
from ticscope.sources.tables import open_model, read_table
from ticscope.sources.uploads import parse_lines


@pytest.fixture
def plan_of(spark, small_study, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: executed_plan(all_jobs()[name](spark, small_study))


def get_sample_scan_columns(plan):
    """Return the set of columns read by each telemetry scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*/telemetry\.parquet", plan)
    return [set(re.sub(r"#\d+", "", columns).split(",")) for columns in scans]


def get_file_stats(folder, *columns):
    tables = [
        pq.read_table(path, columns=list(columns)).to_pandas()
        for path in sorted(folder.glob("*.parquet"))
    ]
    return [(len(table), table.min(), table.max()) for table in tables]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("player_distance_speed", {"participant_id", "tic", "pos_x", "pos_y"}),
        ("session_duration_by_map", {"participant_id", "tic"}),
        ("top_hotspot", {"participant_id", "pos_x", "pos_y"}),
    ],
)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    plan_of, name, columns
):
    plan = plan_of(name)
    assert get_sample_scan_columns(plan) == [columns]
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def test_cell_stats_pushes_position_filters_down_to_parquet(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pos_x,.*LessThanOrEqual\(pos_y,",
        plan_of("cell_stats"),
    )


def test_rescan_of_split_session_pushes_down_participant_filter(plan_of, configure):
    configure({MIN_ROWS_TO_SPLIT: "1000"})
    assert re.search(
        r"PushedFilters: [^]]*(EqualTo|In)\(participant_id", plan_of("impossible_moves")
    )


def test_building_telemetry_from_uploaded_lines_does_not_shuffle(spark, awkward):
    assert "Exchange" not in executed_plan(
        build_telemetry(parse_lines(read_table(spark, awkward, UPLOAD_LINES)))
    )


def test_building_telemetry_from_stored_staging_rows_does_not_shuffle(spark, awkward):
    telemetry_df = build_telemetry(
        with_source_location(read_table(spark, awkward, STAGING))
    )
    assert "Exchange" not in executed_plan(telemetry_df)
    assert telemetry_df.select("tel_id").distinct().count() == telemetry_df.count()


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.parametrize("name", ["teammate_shared_cells", "orphan_rows"])
def test_joining_samples_to_hot_session_uses_skew_join(
    spark, folder_of, small_skew_limits, name
):
    folder = folder_of(
        participants=[(str(index), "g", str(index % 2)) for index in range(50)],
        games=[("g", "m")],
    )
    session_expr = "string(IF(id < 55000, 0, id % 60)) AS participant_id"
    columns = [
        "string(id) AS tel_id",
        session_expr,
        "int(id % 55000) AS tic",
        "0D AS pos_x",
        "0D AS pos_y",
    ]
    spark.range(0, 60_000, 1, 8).selectExpr(*columns).write.parquet(
        f"{folder}/telemetry.parquet"
    )
    assert "skew=true" in executed_plan(all_jobs()[name](spark, folder))


def test_join_aggregated_uses_skew_join_for_hot_key(spark, small_skew_limits):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id < 55000, 0, id) AS key", "id"
    )
    assert "skew=true" in executed_plan(
        join_aggregated(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_responses_are_never_partitioned_by_item_alone(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        r"hashpartitioning\(item_id#\d+, \d+\)", plan_of("ux_keyed_scores")
    )


def test_only_small_lookup_tables_are_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = [
        executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(size), 3), "id")
        )
        for size in (3, 4)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_cell_layout_preserves_results_and_allows_file_skipping(
    spark, small_study, tmp_path
):
    model = open_model(spark, small_study)
    by_cell(model.telemetry, files=16).write.parquet(str(tmp_path / "cells"))
    clustered_model = model.replace(
        telemetry=spark.read.parquet(str(tmp_path / "cells"))
    )
    assert_matches_named_query(
        Reports(clustered_model).cell_stats("E3M2", 0, -2), small_study, "cell_stats"
    )
    file_stats = get_file_stats(tmp_path / "cells", "pos_x", "pos_y")
    overlaps_cell = [
        low.pos_x < 250 and high.pos_x >= 0 and low.pos_y < -250 and high.pos_y >= -500
        for _, low, high in file_stats
    ]
    assert len(overlaps_cell) == 16 and sum(overlaps_cell) <= 3


def test_trajectory_layout_writes_sorted_balanced_non_overlapping_files(
    spark, small_study, tmp_path
):
    by_trajectory(open_model(spark, small_study).telemetry, files=32).write.parquet(
        str(tmp_path / "paths")
    )
    sort_columns = ["participant_id", "tic", "pos_x", "pos_y", "tel_id"]
    assert (
        pq.read_table(tmp_path / "paths", columns=sort_columns)
        .to_pandas()
        .set_index(sort_columns)
        .index.is_monotonic_increasing
    )
    row_counts = [
        row_count
        for row_count, _, _ in get_file_stats(tmp_path / "paths", "participant_id")
    ]
    assert max(row_counts) < 2 * sum(row_counts) / 32
