"""Tests for the model state after successful, rejected and repeated loads."""

from datetime import datetime

import pytest

from tests.support import (
    assert_rows_equal,
    collect_dicts,
    run_named_query,
    collect_tuples,
)
from ticscope.errors import LoadRefusedError, UnknownQuestionnaireError
from ticscope.loading import normalise
from ticscope.loading.catalogue import define_questionnaire
from ticscope.loading.core import load_core, run_core_model_load
from ticscope.loading.merge import (
    REJECTED_ROWS,
    append_rows,
    merge_staging,
    run_staging_merge_into_model,
)
from ticscope.loading.questionnaires import (
    register_questionnaires,
    run_answer_sheets_ensure,
    run_questionnaire_register,
)
from ticscope.loading.scores import REJECTED_SCORES, run_survey_scores_load
from ticscope.loading.staging import (
    LOADABLE,
    QUARANTINE,
    filter_valid_rows,
    run_staging_quarantine,
)
from ticscope.quality.violations import require_integrity
from ticscope.schema import GAME_TABLES, PLAYERS, STAGING, TELEMETRY, VOLUNTEERS
from ticscope.sources.tables import open_model, open_target, read_table

NOON = datetime(2025, 5, 1, 12)


def make_staging_row(player_name, map_code="E1M1", tic=1):
    return player_name, 1, map_code, "c", tic, 0.0, 0.0, 0.0


def volunteer(user_id, name, consent):
    return {"id": user_id, "user_name": name, "consent_given": consent}


def test_sample_ids_match_across_source_folders_and_core_load(
    spark, folder_of, warehouse
):
    load_folder, build_folder = (
        folder_of(raw_telemetry=[make_staging_row("ana")] * 2) for _ in range(2)
    )
    run_core_model_load(spark, load_folder, warehouse.root)
    built_ids_df = normalise.run_build_telemetry(spark, build_folder).select("tel_id")
    assert_rows_equal(
        warehouse.read(TELEMETRY.name).select("tel_id"), collect_tuples(built_ids_df)
    )


def test_ids_are_unique_follow_natural_keys_and_ignore_row_order(spark, awkward):
    staging_df = filter_valid_rows(read_table(spark, awkward, STAGING))
    telemetry_df = normalise.build_telemetry(staging_df)
    rows = collect_dicts(telemetry_df)
    assert len({row["tel_id"] for row in rows}) == len(rows)
    assert_rows_equal(
        normalise.build_telemetry(staging_df.orderBy("tic").repartition(5)),
        collect_tuples(telemetry_df),
    )
    key_columns = ["participant_id", *normalise.SESSION_KEY]
    assert_rows_equal(
        normalise.build_sessions(staging_df).select(key_columns),
        {tuple(row[c] for c in key_columns) for row in rows},
    )


def test_every_staging_row_is_either_loadable_or_quarantined(spark, awkward, warehouse):
    for _ in range(2):
        run_staging_quarantine(spark, awkward, warehouse.root)
    combined_df = warehouse.read(LOADABLE).unionByName(
        warehouse.read(QUARANTINE).drop("reasons")
    )
    assert_rows_equal(combined_df, collect_tuples(read_table(spark, awkward, STAGING)))


def test_reload_overwrites_model_and_strict_load_fails_on_invalid_row(
    spark, folder_of, warehouse
):
    def load(rows, **options):
        with warehouse.change() as change:
            staging_df = read_table(spark, folder_of(raw_telemetry=rows), STAGING)
            load_core(change, staging_df, change.model.game_maps, NOON, **options)

    load([make_staging_row("ana")])
    load([make_staging_row("bob"), make_staging_row("bob")])
    with pytest.raises(LoadRefusedError, match="1 with tic:range"):
        load([make_staging_row("cy"), make_staging_row("cy", tic=0)], strict=True)
    model = warehouse.snapshot().model
    assert_rows_equal(model.volunteers.drop("id"), [("bob", None, None, NOON, True)])
    assert_rows_equal(model.games.drop("game_id", "map_id"), [("finished", NOON, None)])
    assert_rows_equal(model.telemetry.select("registered_at"), [(NOON,), (NOON,)])


def test_merge_reuses_existing_rows_inserts_missing_rows_and_is_idempotent(
    spark, folder_of, warehouse
):
    folder = folder_of(
        volunteers=[("u1", "ana"), volunteer("u2", "bob", True)],
        players=[("p1", "u1", "ana")],
        game_maps=[("m1", 1, "E1M1", "Hall"), ("m2", 2, "NEW", "Annex")],
        raw_telemetry=[
            *[make_staging_row("ana")] * 2,
            make_staging_row("bob"),
            make_staging_row("cy"),
            make_staging_row("cy", "NEW"),
            make_staging_row(None),
        ],
    )
    open_target(spark, warehouse.root, start_from=folder)
    staging_df = read_table(spark, folder, STAGING)
    merge_results = []
    for batch_df in (
        staging_df,
        staging_df.repartition(3),
        staging_df.where("player_name = 'cy'"),
    ):
        with warehouse.change() as change:
            merge_results.append(
                sorted(collect_tuples(merge_staging(change, batch_df)))
            )
    assert merge_results[0] == merge_results[1] and merge_results[0][0] == (
        "ana",
        1,
        "E1M1",
        "merged",
        "p1",
        "m1",
        False,
        2,
    )

    model = warehouse.snapshot().model
    require_integrity(model, GAME_TABLES)
    assert [model[table.name].count() for table in GAME_TABLES] == [3, 3, 3, 2, 6, 6, 7]
    assert_rows_equal(
        model.players.where("player_name = 'bob'").select("user_id"), [("u2",)]
    )
    assert_rows_equal(
        model.game_maps.where("episode = 1").select("map_name"), [("Hall",), ("Annex",)]
    )
    assert warehouse.read(QUARANTINE).count() == 1


def test_new_player_is_linked_only_to_consenting_volunteer_without_player(
    spark, folder_of, warehouse
):
    consents = [
        ("ana", False),
        ("ana", True),
        ("ana", True),
        ("ana", True),
        ("bob", None),
        ("cy", True),
        ("cy", False),
    ]
    folder = folder_of(
        volunteers=[
            volunteer(f"u{index}", *consent) for index, consent in enumerate(consents)
        ],
        players=[("p1", "u1", "other"), ("p5", "u5", "another")],
        raw_telemetry=[
            make_staging_row("ana"),
            make_staging_row("bob", "NEW"),
            make_staging_row("cy"),
            make_staging_row("cy"),
        ],
    )
    result_df = run_staging_merge_into_model(spark, folder, warehouse.root)
    rejections = [("bob", "no_consent"), ("cy", "has_player")]
    assert_rows_equal(
        result_df.select("player_name", "status"), [("ana", "merged"), *rejections]
    )
    assert_rows_equal(
        warehouse.read(REJECTED_ROWS).select("player_name", "status"),
        [*rejections, rejections[1]],
    )
    model = warehouse.snapshot().model
    assert_rows_equal(
        model.players.where("player_name = 'ana'").select("user_id"), [("u2",)]
    )
    assert [model[table.name].count() for table in GAME_TABLES] == [7, 3, 1, 1, 1, 1, 1]


def test_batch_can_be_merged_again_after_reload_overwrites_its_games(
    spark, folder_of, warehouse
):
    staging_df = read_table(
        spark, folder_of(raw_telemetry=[make_staging_row("ana")]), STAGING
    )
    with warehouse.change() as change:
        merge_staging(change, staging_df, "monday")
        load_core(change, staging_df.limit(0), change.model.game_maps)
        assert merge_staging(change, staging_df, "monday").count() == 1
    assert warehouse.read(TELEMETRY.name).count() == 1


def test_defaults_fill_omitted_columns_but_not_nulls(spark, folder_of, warehouse):
    open_target(
        spark, warehouse.root, start_from=folder_of(participants=[("s", "g", "p")])
    )
    sample_df = spark.sql(
        "SELECT 't1' AS tel_id, 's' AS participant_id, 1 AS tic, 0D AS pos_x, 0D AS pos_y"
    )
    with warehouse.change() as change:
        append_rows(
            change, TELEMETRY, sample_df.selectExpr("*", "double(NULL) AS pos_z"), NOON
        )
        append_rows(change, TELEMETRY, sample_df, NOON)
        append_rows(
            change,
            VOLUNTEERS,
            spark.sql("SELECT 'u' AS id, 'never asked' AS user_name"),
        )
        with pytest.raises(ValueError, match="no column pos_w"):
            append_rows(change, TELEMETRY, sample_df.selectExpr("*", "1 AS pos_w"))
    assert_rows_equal(
        warehouse.read(TELEMETRY.name).select("pos_z", "salud", "registered_at"),
        [(0.0, None, NOON)],
    )
    assert_rows_equal(
        warehouse.read(TELEMETRY.refused_name).select("pos_z", "refusal"),
        [(None, "invalid")],
    )
    assert_rows_equal(
        warehouse.read(VOLUNTEERS.refused_name).select("consent_given", "refusal"),
        [(False, "invalid")],
    )


def test_append_rejects_rows_that_violate_constraints(spark, folder_of, warehouse):
    volunteers = [(f"u{index}", f"name {index}") for index in range(9)]
    open_target(
        spark,
        warehouse.root,
        start_from=folder_of(volunteers=volunteers, players=[("p9", "u0", "ana")]),
    )
    rejection_by_row = {
        ("p1", "u1", "bob"): None,
        ("p2", "u2", "bob"): "duplicate",
        ("p3", "u3", "ana"): "duplicate",
        ("p4", "u0", "cy"): "duplicate",
        ("p9", "u5", "dee"): "duplicate",
        ("p6", "u-unknown", "eve"): "orphaned",
        ("p7", "u7", None): "invalid",
        ("p8", "u7", "fay"): None,
    }
    with warehouse.change() as change:
        append_rows(
            change,
            PLAYERS,
            spark.createDataFrame(list(rejection_by_row), PLAYERS.schema),
        )
    assert_rows_equal(
        warehouse.read(PLAYERS.name),
        [
            ("p9", "u0", "ana"),
            *(row for row in rejection_by_row if not rejection_by_row[row]),
        ],
    )
    assert_rows_equal(
        warehouse.read(PLAYERS.refused_name),
        [(*row, reason) for row, reason in rejection_by_row.items() if reason],
    )


def test_questionnaire_registration_is_idempotent_and_rejects_duplicate_name(
    spark, awkward, warehouse
):
    first_result = collect_tuples(
        run_questionnaire_register(spark, awkward, warehouse.root)
    )
    assert_rows_equal(
        run_questionnaire_register(spark, awkward, warehouse.root), first_result
    )
    with warehouse.change() as change:
        conflict_df = register_questionnaires(
            change, define_questionnaire(spark, "NEEDS9", [(None, "text")], (1, 7))
        )
    assert_rows_equal(conflict_df.drop("instrument_id"), [("name_taken", 0, 0)])
    assert_rows_equal(
        warehouse.read("ux_instruments").select("instrument_id"),
        [("needs",), ("open",), ("wide",)],
    )
    assert warehouse.read("ux_items").count() == 13


def test_answer_sheets_are_created_once_and_require_known_questionnaire(
    spark, awkward, warehouse
):
    created_count = (
        run_answer_sheets_ensure(spark, awkward, warehouse.root)
        .where("created")
        .count()
    )
    assert (
        run_answer_sheets_ensure(spark, awkward, warehouse.root)
        .where("created")
        .isEmpty()
    )
    with pytest.raises(UnknownQuestionnaireError):
        run_answer_sheets_ensure(spark, awkward, warehouse.root, questionnaire="needs9")
    inserted_rows = collect_dicts(
        warehouse.read("ux_answers").exceptAll(open_model(spark, awkward).ux_answers)
    )
    assert (
        len({row["answer_id"] for row in inserted_rows})
        == len(inserted_rows)
        == created_count
        > 0
    )
    assert len({row["ended"] for row in inserted_rows} - {None}) == 1


def test_score_load_is_insert_only_and_idempotent(spark, awkward, warehouse):
    run_survey_scores_load(spark, awkward, warehouse.root)
    assert run_survey_scores_load(spark, awkward, warehouse.root).isEmpty()
    before = open_model(spark, awkward)
    after = warehouse.snapshot().model
    assert before.ux_responses.exceptAll(after.ux_responses).isEmpty()
    inserted_df = after.ux_responses.exceptAll(before.ux_responses).join(
        after.ux_answers, "answer_id"
    )
    expected = [
        (row["user_id"], row["item_id"], row["score"])
        for row in run_named_query(awkward, "survey_scores_load")
    ]
    assert_rows_equal(inserted_df.select("user_id", "item_id", "score"), expected)
    reasons_df = warehouse.read(REJECTED_SCORES).select("reason").distinct()
    assert_rows_equal(
        reasons_df, [("no_score",), ("no_consenting_volunteer",), ("unknown_item",)]
    )
