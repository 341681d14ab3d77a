"""Tests for questionnaire statistics, forms and the released dataset, using hand-calculated cases."""

import hmac
import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_named_query,
    assert_rows_equal,
    collect_dicts,
    samples,
    make_solo_games,
    collect_tuples,
)
from ticscope.loading.catalogue import DEFAULT_ITEMS
from ticscope.plans import psychometrics, release
from ticscope.plans.forms import run_survey_outstanding_forms


def make_survey(scores_by_user, item_texts=("plain",), **tables):
    """Build survey tables with one 1-5 subscale and one answer sheet per volunteer; scores cycle through the items in order."""
    items = [
        (f"i{n}", "q", "NEEDS9", None, None, 1, 5, n + 1, text, "Agency")
        for n, text in enumerate(item_texts)
    ]
    responses = [
        (f"{user}{n:02}", user, f"i{n % len(item_texts)}", score)
        for user in scores_by_user
        for n, score in enumerate(scores_by_user[user])
    ]
    volunteers = [{"id": user, "consent_given": True} for user in scores_by_user]
    ux_tables = {
        "ux_items": items,
        "ux_responses": responses,
        "ux_answers": [(user, user, "q") for user in scores_by_user],
    }
    return {
        **ux_tables,
        "volunteers": volunteers,
        "players": [(user, user, user) for user in scores_by_user],
        **tables,
    }


def test_distribution_includes_scale_bounds_and_picks_lowest_tied_mode(model_of):
    scores_by_user = {
        "a": [1],
        "b": [1],
        "c": [5],
        "d": [5],
        "e": [0],
        "f": [6],
        "g": [None],
    }
    model = model_of(**make_survey(scores_by_user, ["asked", "not"]))
    expected = [
        ("i0", 7, 1, 2, 3.0, math.sqrt(16 / 3), 3.0, 1),
        ("i1", 0, 0, 0, None, None, None, None),
    ]
    assert_rows_equal(psychometrics.ux_item_distribution(model), expected)


def test_keyed_scores_apply_reverse_scoring_and_use_first_in_range_response(model_of):
    model = model_of(**make_survey({"a": [9, 1, 2, 4, 3]}, ["plain", "reversed (R)"]))
    assert_rows_equal(
        psychometrics.ux_keyed_scores(model), [("a", "Agency", "a", 2, 3.5)]
    )


def test_reliability_and_discrimination_use_complete_answer_sheets(model_of):
    """Each item has variance 1, the totals (3, 7, 8) have variance 7, and the first item's rest scores (2, 5, 5) have variance 3."""
    model = model_of(
        **make_survey(
            {"a": [1, 1, 1], "b": [2, 2, 3], "c": [3, 3, 2], "d": [5, 1]},
            ["x", "y", "z"],
        )
    )
    assert_rows_equal(
        psychometrics.ux_subscale_reliability(model),
        [("q", "Agency", 3, 3, 1.5 * (1 - 3 / 7))],
    )
    expected = [
        ("i0", 1.5 / math.sqrt(3), 2 / 3),
        ("i1", 1.5 / math.sqrt(3), 2 / 3),
        ("i2", 0.5, 1.0),
    ]
    assert_rows_equal(
        psychometrics.ux_item_discrimination(model).drop(
            "instrument_id", "subscale", "sheets"
        ),
        expected,
    )


def test_correlation_requires_three_pairs_and_nonzero_variance(model_of):
    trajectories = {
        name: [(0, 0, 0), (10, distance, 0)]
        for name, distance in zip("abc", (10, 20, 30))
    }
    games = make_solo_games(dict.fromkeys(trajectories, "m"))
    model = model_of(
        **make_survey(
            {"a": [1], "b": [3], "c": [2]}, telemetry=samples(**trajectories), **games
        )
    )
    expected = [
        ("distancia_total", 3, 0.5, 0.05),
        ("tics_totales", 3, None, None),
        ("velocidad_media", 3, 0.5, 0.5),
    ]
    assert_rows_equal(
        psychometrics.ux_movement_correlation(model).drop("subscale"), expected
    )
    two_pairs_df = psychometrics.ux_movement_correlation(
        model.replace(players=model.players.where("player_id <> 'c'"))
    )
    assert_rows_equal(two_pairs_df.select("pairs", "pearson"), [(2, None)] * 3)


def test_subtotals_weight_consenting_volunteers_equally(model_of):
    volunteers = [
        ("a", "", "female", "expert", None, True),
        ("b", "", "Female", "expert", None, True),
        ("c", "", "male"),
    ]
    model = model_of(
        **make_survey({"a": [1, 1, 4], "b": [5], "c": [3]}, volunteers=volunteers)
    )
    stats_by_gender = [("female", 1, 2.0), ("unknown", 1, 5.0), ("all", 2, 3.5)]
    expected = [
        ("Agency", gender, level, *stats)
        for gender, *stats in stats_by_gender
        for level in ("expert", "all")
    ]
    assert_rows_equal(psychometrics.ux_by_demographics(model), expected)


def test_straightlining_requires_five_identical_responses(model_of):
    model = model_of(
        **make_survey(
            {"a": [3] * 5, "b": [3] * 4, "c": [None], "d": [3] * 5 + [4]}, "vwxyz"
        )
    )
    expected = [
        ("a", 5, "complete", 0, True),
        ("b", 4, "partial", 0, False),
        ("c", 0, "blank", 0, False),
    ]
    expected.append(("d", 5, "complete", 1, False))
    assert_rows_equal(
        psychometrics.survey_completion(model).drop("items_expected"), expected
    )


def test_forms_list_unanswered_items_for_players_and_register_built_in_items_once(
    spark, folder_of, warehouse
):
    folder = folder_of(
        **make_survey(
            {"a": [99, None], "idle": []},
            ["first", "second"],
            **make_solo_games({"a": "m"}),
        )
    )
    expected = [("a", "NEEDS9", 2, "Agency", 1, 5, "second")]
    expected += [
        ("a", "built_in", position, subscale, 1, 5, text)
        for position, (subscale, text) in enumerate(DEFAULT_ITEMS, 1)
    ]
    for _ in range(2):
        assert_rows_equal(
            run_survey_outstanding_forms(spark, folder, warehouse.root),
            expected,
            ordered=True,
        )
    assert warehouse.read("ux_items").count() == 11
    assert [
        text.startswith("I ") + text.endswith("(R)") for _, text in DEFAULT_ITEMS
    ] == [1, 2, *[1] * 7]


def test_forms_and_release_match_reference_queries_on_edge_cases(spark, awkward):
    forms_df = run_survey_outstanding_forms(spark, awkward)
    assert_matches_named_query(
        forms_df.where("questionnaire = 'NEEDS9'"), awkward, "unanswered_questions"
    )
    assert_matches_named_query(
        release.run_study_dataset_release(spark, awkward).drop("subject_id"),
        awkward,
        "released_subjects",
    )


# The secrets below are dummy test values.
@pytest.mark.parametrize("secret", ["short", "lông" * 20])
def test_pseudonym_matches_hmac_sha256(spark, secret):
    (pseudonym,) = (
        spark.range(1).select(release.pseudonymise(F.lit("üser"), secret)).first()
    )
    assert pseudonym == hmac.new(secret.encode(), "üser".encode(), "sha256").hexdigest()


def test_consent_withdrawal_drops_subject_and_suppresses_small_group_demographics(
    spark, folder_of, warehouse
):
    def run_release(consenting_ids):
        volunteers = [
            (user_id, "same name", "male", None, None, user_id in consenting_ids)
            for user_id in "abcde"
        ]
        folder = folder_of(
            **make_survey(
                {"a": [2, 2]}, ["plain", "reversed (R)"], volunteers=volunteers
            )
        )
        rows = collect_dicts(
            release.run_study_dataset_release(
                spark, folder, warehouse.root, secret="made up"
            )
        )
        return {row["user_id"]: row for row in rows}

    before = run_release("abcde")
    after = run_release("abcd")
    assert list(before["a"].values())[2:] == [
        "male",
        "unknown",
        0,
        0,
        0.0,
        3.0,
        None,
        None,
    ]
    assert after == {
        user_id: {**before[user_id], "genre": "suppressed", "experience": "suppressed"}
        for user_id in "abcd"
    }
    codebook = {
        column: questions
        for column, _, questions in collect_tuples(warehouse.read(release.CODEBOOK))
    }
    assert (
        sorted(codebook) == sorted(warehouse.read(release.RELEASE).columns)
        and "user_id" not in codebook
    )
    assert [question["item_text"] for question in codebook["agency"]] == [
        "plain",
        "reversed (R)",
    ]
