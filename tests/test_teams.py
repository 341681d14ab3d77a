"""Tests for team and activity reports, using hand-computed cases and very large games."""

import re
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, executed_plan, samples
from ticscope.model import Model
from ticscope.operators.relational import ROWS_PER_TASK
from ticscope.plans import activity, progress, teams


def shared_games(model_of, **tables):
    """Build a model where player a joins g1 twice and is 250 and 251 units from b there, and 5 units from b in g2."""
    game_by_participant = {
        "a1": "g1",
        "a2": "g1",
        "b1": "g1",
        "a3": "g2",
        "b2": "g2",
        "c1": "g2",
        "d1": "g3",
    }
    telemetry_rows = samples(
        a1=[(1, 0, 0), (2, 0, 0), (3, 0, 0)],
        a2=[(1, 9, 9)],
        b1=[(1, 250, 0), (1, 250, 0), (2, 251, 0)],
        a3=[(1, 0, 0)],
        b2=[(1, 3, 4)],
        c1=[(1, 0, 0), (2, 0, 0)],
        d1=[(1, 0, 0)],
    )
    participants = [
        (participant_id, game_id, participant_id[0])
        for participant_id, game_id in game_by_participant.items()
    ]
    return model_of(
        telemetry=telemetry_rows,
        participants=participants,
        games=[("g1", "m"), ("g2", "m")],
        **tables,
    )


def get_explode_row_counts(df):
    """Return the output row count of each ``explode`` in the executed plan."""
    executed_plan(df)
    stack = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Generate":
            counts.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        is_stage = re.search("QueryStage$", node.nodeName())
        stack += (
            [node.plan()]
            if is_stage
            else [children.apply(i) for i in range(children.size())]
        )
    return counts


def test_proximity_includes_250_unit_boundary_and_excludes_self_pairs(model_of):
    expected = [
        ("a", "b", 2, 3, 506 / 3, 2),
        ("a", "c", 1, 1, 0.0, 1),
        ("b", "c", 1, 1, 5.0, 1),
    ]
    assert_rows_equal(teams.teammate_proximity(shared_games(model_of)), expected)


@pytest.mark.parametrize("rows_per_task", ["1000", "20"])
def test_nulls_and_duplicates_are_handled_consistently_in_normal_and_skewed_games(
    model_of, configure, rows_per_task
):
    """With the lower rows-per-task limit, only the first game is treated as skewed."""
    configure({ROWS_PER_TASK: rows_per_task})
    participants = [
        ("a1", "g1", "a"),
        ("a1", "g1", "a"),
        ("b1", "g1", "b"),
        ("x", "g1", None),
        (None, "g1", "c"),
    ]
    participants += [
        ("a2", "g2", "a"),
        ("b2", "g2", "b"),
        ("a3", None, "a"),
        ("b3", None, "b"),
    ]
    telemetry_rows = samples(
        a1=[(1, 0, 0), (1, 0, 0), (1, 7, 7), (None, 0, 0), (5000, 0, 0)],
        b1=[(1, 3, 4), (None, 0, 0), (5000, None, 0), (5000, 1, 1)],
        a2=[(-1, 0, 0), (None, 0, 0)],
        b2=[(-1, 0, 255), (None, 0, 0)],
        **{name: [(1, 0, 0)] for name in ("x", "a3", "b3", "unknown")},
    )
    model = model_of(
        participants=participants,
        telemetry=[*telemetry_rows, ("unnamed", None, 1, 0, 0)],
    )
    assert_rows_equal(teams.teammate_proximity(model), [("a", "b", 2, 3, 130.0, 1)])


def test_proximity_is_empty_without_samples(model_of):
    assert_rows_equal(
        teams.teammate_proximity(
            model_of(participants=[("a", "g", "a"), ("b", "g", "b")], telemetry=[])
        ),
        [],
    )


def test_three_players_sharing_a_cell_are_counted_once(model_of):
    assert_rows_equal(
        teams.teammate_shared_cells(shared_games(model_of)), [("m", 0, 0, 1, 1, 3)]
    )


def test_player_near_teammates_for_half_of_tics_is_classified_as_together(model_of):
    scores = {"a": 1, "b": 2, "c": 4, "d": 5}
    model = shared_games(
        model_of,
        players=[(name, name, name) for name in scores],
        volunteers=[{"id": name, "consent_given": True} for name in scores],
        ux_items=[{"item_id": "i", "instrument_name": "NEEDS9", "subscale": "Kinship"}],
        ux_answers=[(name, name) for name in scores],
        ux_responses=[(name, name, "i", score) for name, score in scores.items()],
    )
    expected = [
        ("Kinship", "apart", 2, 1.5),
        ("Kinship", "together", 1, 4.0),
        ("Kinship", "solo", 1, 5.0),
    ]
    assert_rows_equal(teams.teamwork_ux(model), expected)


def test_samples_are_not_replicated_in_large_game_with_two_concurrent_players(spark):
    participants_df = spark.range(6400).selectExpr(
        "string(id) AS participant_id", "'g' AS game_id", "string(id) AS player_id"
    )
    telemetry_df = spark.range(64_000).selectExpr(
        "string(id div 10) AS participant_id",
        "int(id div 20 * 10 + id % 10) AS tic",
        "0D AS pos_x",
        "0D AS pos_y",
    )
    pairs_df = teams.teammate_proximity(
        Model(spark, {"participants": participants_df, "telemetry": telemetry_df})
    )
    assert get_explode_row_counts(pairs_df) == [64_000, 64_000]
    assert_rows_equal(pairs_df.groupBy("shared_tics").count(), [(10, 3200)])


def test_large_games_with_same_players_are_counted_without_enumerating_pairs(spark):
    players_df = spark.range(20_002).selectExpr("string(id) AS player_id")
    large_games_df = spark.range(40_000).selectExpr(
        "string(id div 20000) AS game_id", "string(id % 20000) AS player_id"
    )
    duel_df = spark.createDataFrame(
        [("duel", "7"), ("duel", "20000")], large_games_df.schema
    )
    groups_df = teams.coplay_groups(
        Model(
            spark,
            {"players": players_df, "participants": large_games_df.union(duel_df)},
        )
    )
    expected = [
        (20_001, 19_999, 19_999),
        (20_001, 20_000, 1),
        (20_001, 1, 1),
        (1, 0, 1),
    ]
    assert_rows_equal(groups_df.groupBy("group_size", "teammates").count(), expected)


def test_concurrency_intervals_are_end_exclusive_and_span_midnight(model_of):
    def ts(day, hour):
        return datetime(2025, 3, day, hour)

    intervals = [
        (ts(3, 20), ts(3, 22)),
        (ts(3, 22), ts(4, 2)),
        (ts(4, 1), ts(4, 3)),
        (ts(4, 2), ts(4, 3)),
    ]
    intervals.append((ts(4, 1), ts(4, 1)))
    model = model_of(
        participants=[
            (f"s{n}", "g", "p", *interval) for n, interval in enumerate(intervals)
        ],
        games=[("g", "m")],
    )
    expected = [
        ("m", date(2025, 3, 3), 2, 1, ts(3, 20)),
        ("m", date(2025, 3, 4), 2, 2, ts(4, 1)),
    ]
    assert_rows_equal(activity.peak_concurrency(model), expected)


def test_cohort_week_ends_on_sunday(model_of):
    join_days = [("a", 3), ("a", 4), ("b", 9), ("b", 10), ("a", 24), ("c", 10)]
    model = model_of(
        participants=[
            (f"{name}{day}", "g", name, datetime(2025, 3, day))
            for name, day in join_days
        ]
    )
    week1, week2 = date(2025, 3, 3), date(2025, 3, 10)
    expected = [
        (week1, 0, 2, 1.0),
        (week1, 1, 1, 0.5),
        (week1, 3, 1, 0.5),
        (week2, 0, 1, 1.0),
    ]
    assert_rows_equal(activity.player_retention(model), expected)


def test_progression_ends_on_last_map_and_counts_attempts_without_telemetry(model_of):
    sessions = [("a", "x"), ("a", "x"), ("a", "y"), ("a", "x"), ("a", "x"), ("b", "x")]
    participants = [
        (f"s{n}", game_id, name, datetime(2025, 3, 3 + n))
        for n, (name, game_id) in enumerate(sessions)
    ]
    model = model_of(
        participants=[*participants, ("undated", "y", "b")],
        games=[("x", "X", "abandoned"), ("y", "Y")],
        telemetry=samples(
            s0=[(0, 0, 0, 9), (70, 0, 0, 0)],
            s3=[(1, 0, 0)],
            s4=[(1, 0, 0, 0)],
            s5=[(1, 0, 0, 9)],
        ),
    )
    expected_transitions = [
        ("X", "X", 2, 1, 0.4),
        ("X", "Y", 1, 1, 0.2),
        ("X", None, 2, 2, 0.4),
        ("Y", "X", 1, 1, 1.0),
    ]
    assert_rows_equal(progress.map_progression(model), expected_transitions)
    expected_curve = [
        ("X", 1, 2, 1.0, 0.5, 1.0),
        ("X", 2, 1, 0.0, 0.0, 1.0),
        ("X", 4, 1, 0.0, 1.0, 1.0),
    ]
    assert_rows_equal(progress.learning_curves(model), expected_curve)
