"""Check that streaming results match batch results regardless of arrival order, failures and restarts."""

import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_named_query,
    assert_rows_equal,
    executed_plan,
    samples,
    run_concurrently,
)
from ticscope.errors import StreamResetError
from ticscope.jobs import all_jobs
from ticscope.quality.violations import require_integrity
from ticscope.schema import GAME_TABLES, TELEMETRY
from ticscope.sources.warehouse import Warehouse
from ticscope.streaming import batches
from ticscope.streaming.batches import (
    MERGE_FAN,
    KeyedTable,
    process_available,
    compacting,
    start_stream,
    read_stream,
    append_batch,
)
from ticscope.streaming.distances import (
    refresh_weekly,
    run_movement_incremental_refresh,
)

SOURCES = {
    "stream_staging_load": "raw_telemetry",
    "stream_score_merge": "ux_score_feed",
    "stream_sample_dedup": "telemetry",
    "stream_session_movement": "telemetry",
    "stream_hourly_hotspots": "telemetry",
    "stream_activity_sessions": "telemetry",
    "stream_teammate_encounters": "telemetry",
}


def write_incremental_batches(
    study_dir: str, input_dir: Path, table_name: str, num_batches: int = 3
):
    """Copy a study except for one table, then write that table's rows in random order, one file per iteration."""
    shutil.copytree(
        study_dir, input_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (input_dir / f"{table_name}.parquet").mkdir()
    rows = pq.read_table(f"{study_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(2).sample(range(rows.num_rows), rows.num_rows)
    for batch_id in range(num_batches):
        pq.write_table(
            rows.take(shuffled_indices[batch_id::num_batches]),
            input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
        yield batch_id


@pytest.fixture(scope="module")
def streamed(request, spark, awkward, tmp_path_factory):
    """Return each job's final result and snapshot after one run per input file, with a compaction in between."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        input_dir = root / name / "arriving"
        target = str(root / name / "target")
        for _ in write_incremental_batches(awkward, input_dir, SOURCES[name]):
            result = all_jobs()[name](spark, str(input_dir), target)
        return result, Warehouse(spark, target).snapshot()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "MERGE_FAN", 2)
        return run_concurrently(request, run_job)


@pytest.mark.parametrize("name", SOURCES)
def test_result_is_independent_of_batch_boundaries(awkward, streamed, name):
    result, snapshot = streamed[name].result()
    assert list(snapshot.progress.values()) == [2]
    assert all(len(folders) <= 2 for folders in snapshot.folders.values())
    assert_matches_named_query(result, awkward, name)
    require_integrity(snapshot.model, GAME_TABLES)


@pytest.mark.parametrize("published", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, awkward, tmp_path, warehouse, published
):
    input_dir = tmp_path / "arriving"
    list(write_incremental_batches(awkward, input_dir, TELEMETRY.name))
    stream_df = read_stream(spark, str(input_dir), TELEMETRY, files_per_batch=1).select(
        "tel_id"
    )

    def copy_batch(txn, batch_df, batch_id):
        append_batch(txn, batch_id, {"copied": batch_df})

    def copy_batch_and_fail(txn, batch_df, batch_id):
        copy_batch(txn, batch_df, batch_id)
        if batch_id == 1:
            if published:
                with warehouse.change() as committed_txn:
                    committed_txn.claim("copy", batch_id)
                    copy_batch(committed_txn, batch_df, batch_id)
            raise RuntimeError("made-up stop")

    with pytest.raises(StreamingQueryException, match="RuntimeError: made-up stop"):
        process_available(stream_df, warehouse, "copy", copy_batch_and_fail)
    assert warehouse.snapshot().progress == {"copy": 1 if published else 0}
    copied_df = (
        process_available(stream_df, warehouse, "copy", copy_batch)
        .read("copied")
        .select("tel_id")
    )
    assert_rows_equal(
        copied_df,
        zip(pq.read_table(f"{awkward}/telemetry.parquet")["tel_id"].to_pylist()),
    )


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path, warehouse):
    input_dir = tmp_path / "arriving"
    batch_writer = write_incremental_batches(awkward, input_dir, TELEMETRY.name)
    next(batch_writer)
    query = start_stream(
        read_stream(spark, str(input_dir), TELEMETRY),
        warehouse,
        "watch",
        lambda *_: None,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        shutil.copy(
            input_dir / "telemetry.parquet" / "0.parquet", tmp_path / "next.parquet"
        )
        (input_dir / "telemetry.parquet" / "1.parquet").hardlink_to(
            tmp_path / "next.parquet"
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.snapshot().progress == {"watch": 1}


def test_staging_stream_rejects_model_with_incompatible_ids(spark, folder_of):
    folder = folder_of(raw_telemetry=[("ana",)], players=[("p", "u", "ana")])
    with pytest.raises(
        StreamingQueryException, match="LoadRefusedError: .* has game tables already"
    ):
        all_jobs()["stream_staging_load"](spark, folder, target=folder)


def test_compaction_limits_folder_count_and_superseded_rows(spark, warehouse):
    table = KeyedTable("latest", ["id"])
    max_folders = 0
    with warehouse.change() as txn:
        for batch_id in range(2 * MERGE_FAN + 1):
            batch_df = spark.range(batch_id, 20, 1, 1).selectExpr(
                "id", f"{batch_id} AS written"
            )
            with compacting(txn, [table]):
                append_batch(txn, batch_id, {table.name: batch_df})
            max_folders = max(max_folders, len(txn.folders[table.name]))
    assert (
        max_folders,
        len(txn.folders[table.name]),
        txn.read(table.name).count(),
    ) == (MERGE_FAN, 3, 36)
    assert_rows_equal(
        table.current(txn), [(key, min(key, 2 * MERGE_FAN)) for key in range(20)]
    )
    assert "In(id, [3,4])" in executed_plan(table.current(txn, among=spark.range(3, 5)))


@pytest.mark.parametrize("checkpoint", ["lost", "foreign", "outdated"])
def test_rejects_checkpoint_that_does_not_match_warehouse(
    spark, awkward, tmp_path, checkpoint
):
    batch_writer = write_incremental_batches(
        awkward, tmp_path / "arriving", TELEMETRY.name
    )

    def run_stream(warehouse_name):
        stream_df = read_stream(spark, str(tmp_path / "arriving"), TELEMETRY)
        return process_available(
            stream_df,
            Warehouse(spark, str(tmp_path / warehouse_name)),
            "watch",
            lambda *_: None,
        )

    for batch_id in batch_writer:
        run_stream("first")
        if batch_id == 0:
            shutil.copytree(tmp_path / "first", tmp_path / "outdated")
            run_stream("foreign")
    shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    if checkpoint != "lost":
        shutil.copytree(
            tmp_path / checkpoint / "streams", tmp_path / "copy" / "streams"
        )
    with pytest.raises(
        (StreamResetError, StreamingQueryException),
        match="lost or replaced|expects batch 3",
    ):
        run_stream("copy")


def test_incomplete_week_is_reprocessed(spark, folder_of, warehouse):
    days = [
        datetime(2025, 2, 25),
        datetime(2025, 3, 3),
        datetime(2025, 3, 7),
        datetime(2025, 3, 11),
    ]
    trajectory = samples(a=[(1, 0, 0), (2, 3, 4), (3, 3, 104), (4, 3, 4)])
    rows = [{**row, "registered_at": day} for row, day in zip(trajectory, days)]
    week1 = date(2025, 2, 24)
    week2 = date(2025, 3, 3)
    week3 = date(2025, 3, 10)
    runs = [
        (rows[:2], [(week2, "a", 2, 1, 5.0)], 2),
        ([*rows[:2], rows[3]], [(week2, "a", 2, 1, 5.0), (week3, "a", 3, 3, 5.0)], 3),
        (rows, [(week2, "a", 3, 2, 105.0), (week3, "a", 4, 3, 205.0)], 5),
        (rows[:1], [], 6),
    ]
    for input_rows, expected, version in runs:
        totals_df = run_movement_incremental_refresh(
            spark, folder_of(telemetry=input_rows), warehouse.root
        )
        assert_rows_equal(totals_df, [(week1, "a", 1, 0, None), *expected])
        assert warehouse.snapshot().version == version


def test_late_sample_splits_existing_step_without_reprocessing_completed_weeks(
    model_of, warehouse
):
    rows = samples(a=[(1, 0, 0), (9, 6, 0), (9000, 6, 1), (5, 3, 4)], b=[(1, 0, 0)])
    arrival_times = [
        datetime(2025, 3, 3),
        datetime(2025, 3, 9, 23, 59),
        datetime(2025, 3, 10),
        datetime(2025, 3, 26),
    ]
    telemetry_df = model_of(
        telemetry=[
            {**row, "registered_at": ts}
            for row, ts in zip(rows, [*arrival_times, arrival_times[2]])
        ]
    ).telemetry
    expected = [
        (date(2025, 3, 3), "a", 2, 8, 6.0),
        (date(2025, 3, 10), "a", 3, 8999, 7.0),
        (date(2025, 3, 10), "b", 1, 0, None),
    ]
    assert_rows_equal(
        refresh_weekly(warehouse, telemetry_df, until=date(2025, 3, 27)), expected
    )
    assert_rows_equal(
        refresh_weekly(warehouse, telemetry_df),
        [*expected, (date(2025, 3, 24), "a", 4, 8999, 11.0)],
    )
    assert warehouse.snapshot().version == 3
