"""Tests for key constraints, the constrained copy, and foreign key handling on delete."""

import pytest

from tests.support import assert_rows_equal, collect_dicts, sql, collect_tuples
from ticscope.errors import DeleteBlockedError, IntegrityError
from ticscope.quality.audit import run_model_constrained_copy, run_model_integrity_audit
from ticscope.quality.deletion import (
    delete_rows,
    run_game_cascade_delete,
    run_volunteer_erasure,
)
from ticscope.quality.violations import duplicate_keys, orphaned_rows, require_integrity
from ticscope.schema import INSTRUMENTS, MAPS, MODEL_TABLES, PLAYERS, VOLUNTEERS
from ticscope.sources.tables import open_model, open_target


def test_schema_declares_all_foreign_and_unique_keys():
    foreign_keys = [fk for table in MODEL_TABLES.values() for fk in table.foreign_keys]
    assert (len(foreign_keys), sum(fk.cascade for fk in foreign_keys)) == (11, 6)
    assert sum(len(table.unique) for table in MODEL_TABLES.values()) == 10


def test_require_integrity_reports_violated_keys(model_of):
    model = model_of(
        volunteers=[("u", "ana"), ("u", "Ana")],
        players=[("p1", "u", "ana"), ("p2", "gone", "ana")],
        game_maps=[("m1", 1, None), ("m2", 1, None), ("m3", 1, "1A"), ("m4", 11, "A")],
    )
    require_integrity(model, [MAPS])
    with pytest.raises(IntegrityError) as exc_info:
        require_integrity(model, [VOLUNTEERS, PLAYERS])
    assert str(exc_info.value).split("; ") == [
        "1 repeated in players(player_name)",
        "1 missing in volunteers(id)",
        "1 repeated in volunteers(id)",
    ]


def test_duplicate_keys_is_empty_without_secondary_unique_keys(model_of):
    assert_rows_equal(duplicate_keys(model_of(games=[("g", "m")])), [])


def test_constrained_copy_passes_audit_and_accounts_for_all_rows(
    spark, awkward, warehouse
):
    run_model_constrained_copy(spark, awkward, warehouse.root)
    audit_rows = collect_dicts(run_model_integrity_audit(spark, warehouse.root))
    assert len(audit_rows) == 9 and all(
        row["passed"] and row["total_rows"] for row in audit_rows
    )
    source = open_model(spark, awkward)
    for table in source.stored:
        combined_df = warehouse.read(table.name).unionByName(
            warehouse.read(table.refused_name).drop("refusal")
        )
        assert_rows_equal(combined_df, collect_tuples(source[table.name]))


def test_game_delete_cascades_only_to_its_participants_and_samples(
    spark, awkward, warehouse
):
    run_game_cascade_delete(spark, awkward, warehouse.root)
    version = warehouse.snapshot().version
    assert run_game_cascade_delete(spark, awkward, warehouse.root).isEmpty()
    assert warehouse.snapshot().version == version
    deleted_sql = "(SELECT * FROM games LEFT JOIN participants USING (game_id) WHERE state = 'abandoned')"
    for name, key in {
        "games": "game_id",
        "participants": "game_id",
        "telemetry": "participant_id",
    }.items():
        assert_rows_equal(
            warehouse.read(name),
            collect_tuples(
                sql(
                    awkward,
                    f"SELECT * FROM {name} ANTI JOIN {deleted_sql} USING ({key})",
                )
            ),
        )


def test_erasure_deletes_reported_rows_without_creating_orphans(
    spark, awkward, warehouse
):
    requests = collect_dicts(run_volunteer_erasure(spark, awkward, warehouse.root))
    before = open_model(spark, awkward)
    after = warehouse.snapshot().model
    assert {row["status"] for row in requests} == {"blocked", "deleted"}
    erased_ids = before.volunteers.exceptAll(after.volunteers).select("id")
    assert_rows_equal(
        erased_ids,
        [(row["user_id"],) for row in requests if row["status"] == "deleted"],
    )
    for name, column in {
        "players": "players",
        "ux_answers": "sheets",
        "ux_responses": "responses",
    }.items():
        assert (
            before[name].count() - after[name].count()
            == sum(row[f"{column}_deleted"] for row in requests)
            > 0
        )
    assert_rows_equal(orphaned_rows(after).exceptAll(orphaned_rows(before)), [])


@pytest.fixture
def linked(spark, folder_of, warehouse):
    folder = folder_of(
        volunteers=[("played", "ana"), ("idle", "bob")],
        players=[("p", "played", "ana")],
        participants=[("s", "g", "p")],
        game_maps=[("m", 1)],
        sectors=[("c", "m", "hall")],
        ux_instruments=[("answered", "A"), ("unused", "B")],
        ux_items=[
            ("a1", "answered", "A"),
            ("b1", "unused", "B"),
            ("b2", "unused", "B"),
        ],
        ux_responses=[("r", "sheet", "a1", 3)],
    )
    return open_target(spark, warehouse.root, start_from=folder)


@pytest.mark.parametrize(
    ("table", "blocked"),
    [(VOLUNTEERS, "played"), (MAPS, "m"), (INSTRUMENTS, "answered")],
)
def test_single_blocked_row_aborts_entire_delete(linked, table, blocked):
    with pytest.raises(
        DeleteBlockedError, match=f": {blocked}$"
    ), linked.change() as transaction:
        delete_rows(transaction, table, "true")
    assert linked.snapshot().version == 1


def test_deleting_unused_instrument_cascades_to_its_items(linked):
    with linked.change() as transaction:
        assert_rows_equal(
            delete_rows(transaction, INSTRUMENTS, "instrument_name = 'B'"),
            [("unused", 0, 2)],
        )
    assert_rows_equal(linked.read("ux_items").select("item_id"), [("a1",)])
