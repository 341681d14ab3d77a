"""Tests for atomic multi-table commits and the folders shared between jobs."""

import shutil
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, collect_tuples
from ticscope.errors import ConcurrentWriteError, MissingInputError
from ticscope.schema import SECTORS, STAGING
from ticscope.session import scratch_path, get_shared_folder
from ticscope.sources.tables import open_model, open_target, read_table


def read_numbers(snapshot, table_name):
    return sorted(number for (number,) in collect_tuples(snapshot.read(table_name)))


def test_commit_is_atomic_and_open_snapshots_are_isolated(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace({"a": spark.range(1), "b": spark.range(1)})
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace({"a": txn.read("a").selectExpr("id + 10 AS id")})
        assert read_numbers(txn, "a") == [10] and read_numbers(warehouse, "a") == [0]
        txn.append({"b": spark.range(5, 6)})
    assert (read_numbers(warehouse, "a"), read_numbers(warehouse, "b")) == (
        [10],
        [0, 5],
    )
    assert (read_numbers(old_snapshot, "a"), read_numbers(old_snapshot, "b")) == (
        [0],
        [0],
    )
    assert warehouse.superseded_folders() == old_snapshot.folders["a"]


def test_copied_warehouse_uses_its_own_files(spark, tmp_path):
    with open_target(spark, str(tmp_path / "original")).change() as txn:
        txn.replace({"a": spark.range(1)})
    warehouse_copy = open_target(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    assert (
        read_numbers(warehouse_copy, "a") == [0]
        and warehouse_copy.superseded_folders() == []
    )
    assert all("/copy/" in path for path in warehouse_copy.read("a").inputFiles())


def test_unmanaged_folders_are_not_listed_as_superseded(spark, tmp_path):
    (tmp_path / "data" / "photos" / "2024").mkdir(parents=True)
    assert open_target(spark, str(tmp_path)).superseded_folders() == []


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(Exception, match="made-up failure"), warehouse.change() as txn:
        txn.claim("feed", 0)
        txn.replace({"a": spark.range(1)})
        txn.replace(
            {
                "b": spark.range(1).selectExpr(
                    "int(raise_error('made-up failure')) AS id"
                )
            }
        )
    assert warehouse.snapshot().version == 0
    assert txn.folders["a"][0] in warehouse.superseded_folders()


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.change() as slow_txn:
        with warehouse.change() as fast_txn:
            fast_txn.replace({"a": spark.range(1)})
        slow_txn.replace({"a": spark.range(2)})
    assert read_numbers(warehouse, "a") == [0]


def test_each_batch_is_claimed_once_and_increments_version(warehouse):
    for batch_id in range(20):
        for is_first_attempt in (True, False):
            with warehouse.change() as txn:
                assert txn.claim("feed", batch_id) == is_first_attempt
            assert warehouse.snapshot().version == batch_id + 1


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="columns"), warehouse.change() as txn:
        txn.append({"a": spark.range(1)})
        txn.append({"a": spark.range(1).selectExpr("int(id) AS id")})


def test_append_split_creates_empty_rejects_table_when_all_rows_are_valid(
    spark, warehouse
):
    with warehouse.change() as txn:
        txn.append_split(
            spark.range(2).selectExpr("id", "string(NULL) AS why"), "why", "good", "bad"
        )
    assert read_numbers(warehouse, "good") == [0, 1]
    assert (
        warehouse.read("bad").columns == ["id", "why"]
        and warehouse.read("bad").isEmpty()
    )


def test_target_is_initialized_from_source_model_only_once(spark, folder_of, warehouse):
    folder = folder_of(players=[("p", "u", "ana")])
    for _ in range(2):
        open_target(spark, warehouse.root, start_from=folder)
    assert_rows_equal(open_model(spark, warehouse.root).players, [("p", "u", "ana")])


def test_using_folder_as_target_preserves_existing_tables(spark, folder_of):
    folder = folder_of(players=[("p", "u", "ana")])
    with open_target(spark, folder).change() as txn:
        txn.replace({"a": spark.range(1)})
    assert_rows_equal(open_model(spark, folder).players, [("p", "u", "ana")])


def test_unwritten_model_table_is_empty_but_missing_input_raises(spark, folder_of):
    folder = folder_of(players=[])
    assert open_model(spark, folder).sectors.schema == SECTORS.schema
    assert open_model(spark, folder).sectors.isEmpty()
    with pytest.raises(MissingInputError):
        read_table(spark, folder, STAGING)


def test_scratch_path_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    get_shared_folder(spark)
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert scratch_path(spark, "x").startswith(str(tmp_path))


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
