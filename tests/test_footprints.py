"""Tests for per-process memory usage and shuffle volume of jobs."""

import random
import re
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_matches_named_query, assert_rows_equal
from ticscope.jobs import all_jobs
from ticscope.loading.folders import merge_upload_folder
from ticscope.operators import constraints, sieves
from ticscope.operators.relational import ROWS_PER_TASK
from ticscope.operators.sequences import MIN_ROWS_TO_SPLIT
from ticscope.operators.similarity import find_similar_sets
from ticscope.plans.lookups import SampleLookup
from ticscope.quality import deletion
from ticscope.sources.tables import open_folder
from ticscope.streaming.distances import refresh_weekly


def get_stages_between(status_store, first_stage_id, last_stage_id):
    """Return the stages strictly between two stage IDs.

    In long sessions Spark evicts skipped stages first, then the oldest, so no executed stage is missing as long as
    ``first_stage_id`` is still in the status store.
    """
    stages = []
    for stage_id in range(first_stage_id + 1, last_stage_id):
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if error.java_exception.getMessage() != f"No stage with id {stage_id}":
                raise
    assert (
        status_store.lastStageAttempt(first_stage_id).status().toString() == "COMPLETE"
    )
    return stages


@contextmanager
def watched(spark):
    """Capture the block's executed ``stages`` and physical ``plans`` text, set on the yielded object at exit."""
    context = spark.sparkContext._jsc.sc()
    captured = SimpleNamespace()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    status_store = context.statusStore()

    def run_marker_query():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return (
            sql_store.executionsList().last().executionId(),
            status_store.jobsList(None).head().stageIds().head(),
        )

    first_query_id, first_stage_id = run_marker_query()
    yield captured
    last_query_id, last_stage_id = run_marker_query()
    executions = [
        sql_store.execution(query_id)
        for query_id in range(first_query_id + 1, last_query_id)
    ]
    captured.plans = "".join(
        option.get().physicalPlanDescription()
        for option in executions
        if option.isDefined()
    )
    captured.stages = get_stages_between(status_store, first_stage_id, last_stage_id)


def write_two_player_games(spark, folder_of, seats=200, tics=100):
    """Write two-player games in which both players follow the same path. The first game is abandoned."""
    folder = folder_of(
        participants=[(str(i), str(i // 2), str(i)) for i in range(seats)],
        games=[
            (str(game), "m", "finished" if game else "abandoned")
            for game in range(seats // 2)
        ],
    )
    id_exprs = ["string(id) AS tel_id", f"string(id div {tics}) AS participant_id"]
    path_exprs = [
        f"int(id % {tics}) AS tic",
        f"double(id % {tics}) AS pos_x",
        "0D AS pos_y",
    ]
    spark.range(seats * tics).selectExpr(*id_exprs, *path_exprs).write.parquet(
        f"{folder}/telemetry.parquet"
    )
    return folder


def test_streamed_samples_are_not_broadcast_even_from_small_files(spark, folder_of):
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        pairs = all_jobs()["stream_teammate_encounters"](spark, folder)
    sample_plans = [
        plan for plan in captured.plans.split("== Physical Plan ==") if "tic#" in plan
    ]
    assert sample_plans and not any(
        "BroadcastExchange" in plan for plan in sample_plans
    )
    assert_rows_equal(pairs.groupBy("together_tics").count(), [(100, 100)])
    assert_matches_named_query(pairs, folder, "stream_teammate_encounters")


def test_lsh_bands_of_large_group_are_shuffled_about_once(spark):
    rng = random.Random(7)
    routes = [rng.sample(range(5000), 6) for _ in range(200)]
    rows = [
        {"set_id": set_id, "group": "map", "owner": set_id, "element": element}
        for set_id in range(2000)
        for element in routes[set_id % 200]
    ]
    elements = spark.createDataFrame(pa.Table.from_pylist(rows))
    with watched(spark) as captured:
        assert_rows_equal(
            find_similar_sets(elements, 0.8, crowd=20).groupBy("similarity").count(),
            [(1.0, 2000)],
        )
    assert sum(stage.shuffleWriteRecords() for stage in captured.stages) < 2000 * 200


def sorts_by_participant(captured):
    return (
        re.search(r"Arguments: \[participant_id#\d+ ASC NULLS FIRST]", captured.plans)
        is not None
    )


def test_integrity_audit_does_not_sort_samples(spark, folder_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_two_player_games(spark, folder_of, seats=20_002, tics=1)
    with watched(spark) as captured:
        audit_df = all_jobs()["model_integrity_audit"](spark, folder)
    assert not sorts_by_participant(captured)
    assert_rows_equal(
        audit_df.where("table_name = 'telemetry'").select(
            "total_rows", "orphaned_rows"
        ),
        [(20_002, 0)],
    )


def test_idle_spells_task_count_scales_with_sample_count(spark, folder_of, configure):
    configure({ROWS_PER_TASK: "1000"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        assert_rows_equal(all_jobs()["idle_spells"](spark, folder), [])
    assert [
        stage.numTasks()
        for stage in captured.stages
        if stage.shuffleReadRecords() >= 20_000
    ] == [20]


def test_constrained_copy_does_not_shuffle_or_sort_samples(spark, folder_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        counts = all_jobs()["model_constrained_copy"](spark, folder)
    sample_plans = [
        plan for plan in captured.plans.split("== Physical Plan ==") if "tic#" in plan
    ]
    assert sample_plans and not any(
        re.search(r"\) (Sort|Exchange)", plan) for plan in sample_plans
    )
    assert_rows_equal(
        counts.where("table_name = 'telemetry'").select("rows_in"), [(20_000,)]
    )


def test_small_upload_files_are_merged_in_few_tasks(
    spark, configure, warehouse, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    folder = tmp_path / "uploads"
    num_files = 8 * max(spark.sparkContext.defaultParallelism, 8)
    folder.mkdir()
    for i in range(num_files):
        (folder / f"ana's {i}.csv").write_text(
            f"header\nana,1,E1M2,c,{i + 1},1.5,2,0,,,,,,100,0,7"
        )
    with watched(spark) as captured:
        summary = merge_upload_folder(warehouse, str(folder))
    assert max(stage.numTasks() for stage in captured.stages) <= num_files / 2
    assert_rows_equal(
        summary.select("files_accepted", "samples"), [(num_files, num_files)]
    )


def test_dedup_writes_samples_with_unique_tics_without_shuffle(spark, folder_of):
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        deduplicated_df = all_jobs()["stream_sample_dedup"](spark, folder)
    assert [
        stage.shuffleReadRecords()
        for stage in captured.stages
        if stage.outputRecords() == 20_000
    ] == [0]
    assert deduplicated_df.count() == 20_000


@pytest.mark.parametrize("words", [1, sieves.WORDS])
def test_duplicate_filter_finds_all_duplicates_and_preserves_rows_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id % 980, 0) AS key")
    candidates_df, unique_df = sieves.split_duplicate_candidates(df, ["key"])
    assert unique_df.where("id % 980 < 20").isEmpty()
    assert_rows_equal(
        candidates_df.union(unique_df).select("id"), [(i,) for i in range(1000)]
    )


def test_cascade_delete_does_not_shuffle_retained_samples(
    spark, folder_of, configure, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        all_jobs()["game_cascade_delete"](spark, folder, warehouse.root)
    assert sum(stage.shuffleWriteRecords() for stage in captured.stages) < 2000
    assert warehouse.read("telemetry").count() == 19_800


def test_cascade_delete_scans_samples_once_to_count_and_once_to_copy(
    spark, folder_of, warehouse
):
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        assert_rows_equal(
            all_jobs()["game_cascade_delete"](spark, folder, warehouse.root),
            [("0", 2, 200)],
        )
    assert sum(stage.inputRecords() for stage in captured.stages) < 2.5 * 20_000


@pytest.mark.parametrize("max_ids", [0, deletion.MAX_PASSED_IDS])
def test_cascade_delete_retains_unrelated_samples_for_any_id_limit(
    spark, folder_of, monkeypatch, warehouse, max_ids
):
    monkeypatch.setattr(deletion, "MAX_PASSED_IDS", max_ids)
    folder = folder_of(
        games=[("lost", "m", "abandoned"), ("won", "m", "finished")],
        participants=[
            ("a", "lost"),
            ("a", "lost"),
            (None, "lost"),
            ("b", "won"),
            ("c", None),
        ],
        telemetry=[
            ("1", "a"),
            ("1", "a"),
            ("2", "b"),
            ("2", "b"),
            ("3", "c"),
            ("4", None),
            ("5", "unknown"),
        ],
    )
    all_jobs()["game_cascade_delete"](spark, folder, warehouse.root)
    retained_df = warehouse.read("telemetry")
    assert retained_df.columns == open_folder(spark, folder).read("telemetry").columns
    assert_rows_equal(
        retained_df.select("tel_id"), [("2",), ("2",), ("3",), ("4",), ("5",)]
    )
    assert_rows_equal(
        warehouse.read("participants").select("participant_id"), [("b",), ("c",)]
    )


def test_map_lookup_scans_participants_once(spark, folder_of):
    folder = folder_of(
        game_maps=[("m", 3, "E3M2")],
        games=[("g", "m"), ("g", "m"), ("elsewhere", None)],
        participants=[
            *((str(i), "g") for i in range(5000)),
            ("7", "g"),
            (None, "g"),
            ("far", "elsewhere"),
        ],
        telemetry=[("1", "7"), ("1", "7"), ("2", "far"), ("3", None)],
    )
    with watched(spark) as captured:
        assert_rows_equal(
            SampleLookup(open_folder(spark, folder)).on_map("E3M2").select("tel_id"),
            [("1",), ("1",)],
        )
    assert (
        sum(
            "participants.parquet" in plan
            for plan in captured.plans.split("== Physical Plan ==")
        )
        == 1
    )


def test_orphan_detection_does_not_sort_samples(spark, folder_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    participants = [(str(i), "g", "p") for i in range(20_001)]
    folder = folder_of(
        participants=participants,
        telemetry=[("kept", "7"), ("lost", "gone"), ("unnamed", None)],
    )
    with watched(spark) as captured:
        orphans_df = all_jobs()["orphan_rows"](spark, folder).where(
            "table_name = 'telemetry'"
        )
        assert_rows_equal(orphans_df, [("telemetry", "lost", "participant_id", "gone")])
    assert not sorts_by_participant(captured)


def write_samples_with_orphans(spark, folder_of, seats):
    """Write 100,000 samples and return the folder and the expected orphan rows.

    Six samples reference three unknown participants, one has a null participant ID, and the rest share one participant.
    """
    folder = folder_of(participants=[(str(i), "g", "p") for i in range(seats)])
    fk_expr = "CASE WHEN id < 6 THEN 'gone-' || id % 3 WHEN id > 6 THEN '0' END AS participant_id"
    spark.range(100_000).selectExpr("string(id) AS tel_id", fk_expr).write.parquet(
        f"{folder}/telemetry.parquet"
    )
    return folder, [
        ("telemetry", str(i), "participant_id", f"gone-{i % 3}") for i in range(6)
    ]


@pytest.mark.parametrize("seats", [1000, 20_001])
def test_orphan_detection_does_not_shuffle_samples(spark, folder_of, configure, seats):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    folder, expected = write_samples_with_orphans(spark, folder_of, seats)
    with watched(spark) as captured:
        assert_rows_equal(
            all_jobs()["orphan_rows"](spark, folder).where("table_name = 'telemetry'"),
            expected,
        )
    assert sum(stage.shuffleWriteRecords() for stage in captured.stages) < 99_999


@pytest.mark.parametrize(("seats", "threshold"), [(1000, "-1"), (20_001, "1k")])
def test_orphan_detection_does_not_sort_samples_when_ids_cannot_be_broadcast(
    spark, folder_of, configure, monkeypatch, seats, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(constraints, "MAX_BROADCAST_IDS", 2)
    folder, expected = write_samples_with_orphans(spark, folder_of, seats)
    with watched(spark) as captured:
        assert_rows_equal(
            all_jobs()["orphan_rows"](spark, folder).where("table_name = 'telemetry'"),
            expected,
        )
    assert (
        not sorts_by_participant(captured) and "BroadcastExchange" not in captured.plans
    )


def test_teammate_proximity_bounds_task_size_without_sorting_whole_sessions(
    spark, folder_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "1000"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        assert_matches_named_query(
            all_jobs()["teammate_proximity"](spark, folder),
            folder,
            "teammate_proximity",
        )
    assert not sorts_by_participant(captured) and 20 in [
        stage.numTasks() for stage in captured.stages
    ]


def test_teammate_proximity_shuffles_unskewed_samples_at_most_twice(
    spark, folder_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        assert_matches_named_query(
            all_jobs()["teammate_proximity"](spark, folder),
            folder,
            "teammate_proximity",
        )
    assert sum(stage.shuffleWriteRecords() for stage in captured.stages) < 2.5 * 20_000
    assert sum(stage.shuffleReadRecords() for stage in captured.stages) < 2.5 * 20_000


def test_teammate_proximity_deduplicates_skewed_tic_before_pairing(
    spark, folder_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "1000"})
    folder = write_two_player_games(spark, folder_of)
    skew_exprs = [
        "'0' AS participant_id",
        "0 AS tic",
        "double(id) AS pos_x",
        "0D AS pos_y",
    ]
    spark.range(50_000).selectExpr(*skew_exprs).write.mode("append").parquet(
        f"{folder}/telemetry.parquet"
    )
    with watched(spark) as captured:
        pairs = all_jobs()["teammate_proximity"](spark, folder)
        assert_rows_equal(
            pairs.groupBy("shared_tics", "mean_distance").count(), [(100, 0.0, 100)]
        )
    assert sum(stage.shuffleWriteRecords() >= 50_000 for stage in captured.stages) == 1


def test_teammate_shared_cells_bounds_task_size_without_sorting_whole_sessions(
    spark, folder_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "1000"})
    folder = write_two_player_games(spark, folder_of)
    with watched(spark) as captured:
        assert_rows_equal(
            all_jobs()["teammate_shared_cells"](spark, folder),
            [("m", 0, 0, 10_000, 100, 2)],
        )
    assert not sorts_by_participant(captured) and 20 in [
        stage.numTasks() for stage in captured.stages
    ]


def test_weekly_refresh_scans_samples_at_most_three_times(spark, folder_of, warehouse):
    batch_df = spark.read.parquet(
        f"{write_two_player_games(spark, folder_of)}/telemetry.parquet"
    ).selectExpr("*", "TIMESTAMP_NTZ '2025-03-04 12:00:00' AS registered_at")
    with watched(spark) as captured:
        totals = refresh_weekly(warehouse, batch_df)
    assert sum(stage.inputRecords() for stage in captured.stages) < 3.5 * 20_000
    assert_rows_equal(
        totals.groupBy("samples", "tics", "dist").count(), [(100, 99, 99.0, 200)]
    )


def test_oversized_period_spanning_two_weeks_is_split_with_nulls_and_duplicates(
    spark, configure, warehouse
):
    configure({MIN_ROWS_TO_SPLIT: "50"})
    rows = [
        ("1", "stuck", 7, float(x), 0.0, f"2025-03-{10 if x % 2 else 3:02}")
        for x in range(80)
    ]
    rows += [
        ("2", name, tic, 0.0, 0.0, "2025-03-03")
        for name, tic in [(None, 1), ("a", None), ("b", 1), ("b", 1)]
    ]
    schema = "tel_id string, participant_id string, tic int, pos_x double, pos_y double, registered_at string"
    with watched(spark) as captured:
        totals = refresh_weekly(warehouse, spark.createDataFrame(rows, schema))
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    skewed_totals = [
        (first_week, "stuck", 40, 0, 78.0),
        (second_week, "stuck", 80, 0, 79.0),
    ]
    assert_rows_equal(
        totals,
        [
            *skewed_totals,
            (first_week, "a", 1, None, None),
            (first_week, "b", 2, 0, 0.0),
        ],
    )
    assert "rangepartitioning(participant_id" in captured.plans
