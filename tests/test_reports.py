"""Tests for report edge cases and the materialised UX summary."""

from tests.support import assert_rows_equal, samples, make_solo_games, collect_tuples
from ticscope.cli import main
from ticscope.plans.publishing import UX_SUMMARY, refresh_ux_summary
from ticscope.plans.reports import Reports
from ticscope.schema import PLAYERS
from ticscope.sources.tables import open_target

ONE_MAP = [("m", 1, "E1M1", "Hall")]


def make_survey_tables(**scores):
    """Build survey tables with a volunteer, a player and one response for each name."""
    return {
        "volunteers": [(name, name) for name in scores],
        "players": [(name, name, name) for name in scores],
        "ux_items": [{"item_id": "q", "item_pos": 1}],
        "ux_answers": [(name, name, "i") for name in scores],
        "ux_responses": [(name, name, "q", score) for name, score in scores.items()],
    }


def test_game_duration_spans_first_to_last_tic_across_participants(model_of):
    model = model_of(
        telemetry=samples(a=[(1, 0, 0), (36, 0, 0)], b=[(36, 0, 0), (106, 0, 0)]),
        participants=[("a", "g", "pa"), ("b", "g", "pb")],
        games=[("g", "m")],
        game_maps=ONE_MAP,
    )
    assert_rows_equal(
        Reports(model).session_duration_by_map(), [("E1M1", "Hall", 1, 3.0)]
    )


def test_above_average_responses_excludes_player_equal_to_mean(model_of):
    trajectories = {
        name: [(0, 0, 0), (tics, 0, 0)]
        for name, tics in {"a": 10, "b": 20, "c": 30}.items()
    }
    model = model_of(
        telemetry=samples(**trajectories),
        **make_solo_games(dict.fromkeys(trajectories, "m")),
        **make_survey_tables(a=1, b=2, c=3)
    )
    assert_rows_equal(Reports(model).above_average_responses(), [("c", 30, 1, None, 3)])


def test_shortest_path_tie_is_broken_by_lowest_name_in_code_point_order(model_of):
    trajectories = dict.fromkeys(["a", "Z"], [(1, 0, 0), (2, 3, 4)])
    tables = {
        **make_solo_games(dict.fromkeys(trajectories, "m")),
        **make_survey_tables(a=1, Z=2),
    }
    model = model_of(telemetry=samples(**trajectories), game_maps=ONE_MAP, **tables)
    assert_rows_equal(Reports(model).shortest_path_ux(), [(1, "Z", 5.0, 2.0)])


def test_distance_is_rounded_half_up(model_of):
    model = model_of(
        telemetry=samples(a=[(0, 0, 0), (100, 1.005, 0)]),
        **make_solo_games({"a": "m"}),
        **make_survey_tables(a=1)
    )
    assert collect_tuples(Reports(model).trajectory_extremes()) == [("a", 1.01, 1.01)]


def test_path_length_is_translation_invariant(model_of):
    path = [(1, 0, 0), (2, 3, 4), (9, 3, 16)]
    trajectories = {
        "a": path,
        "b": [(tic, x - 9000.5, y + 77) for tic, x, y in reversed(path)],
    }
    model = model_of(
        telemetry=samples(**trajectories),
        **make_solo_games(dict.fromkeys(trajectories, "m")),
        **make_survey_tables(a=1, b=1)
    )
    assert_rows_equal(
        Reports(model).player_movement(),
        [(name, name, 17.0, 8, 17 / 8) for name in trajectories],
    )


def test_materialised_summary_is_unchanged_until_refreshed(spark, folder_of, warehouse):
    open_target(spark, warehouse.root, start_from=folder_of(**make_survey_tables(a=2)))
    with warehouse.change() as change:
        refresh_ux_summary(change)
    with warehouse.change() as change:
        change.append({"ux_responses": change.model.ux_responses.replace(2, 5)})
    assert_rows_equal(warehouse.read(UX_SUMMARY), [("a", "a", None, 2.0, 1)])
    with warehouse.change() as change:
        refresh_ux_summary(change)
    assert_rows_equal(warehouse.read(UX_SUMMARY), [("a", "a", None, 3.5, 2)])


def test_cli_maintenance_commands(spark, folder_of, tmp_path, capsys):
    folder = folder_of(**make_survey_tables(a=2))
    batch_path = str(tmp_path / "batch")
    new_players = [("b", "a", "second profile"), ("c", "nobody", "stray")]
    spark.createDataFrame(new_players, PLAYERS.schema).write.parquet(batch_path)
    assert main(["append", folder, "players", batch_path]) == 0
    assert "|players_refused|   2|" in capsys.readouterr().out
    assert main(["refresh", folder]) == 0
    superseded_folders = open_target(spark, folder).snapshot().folders[UX_SUMMARY]
    assert main(["refresh", folder, "--output", str(tmp_path / "summary")]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "summary")), [("a", "a", None, 2.0, 1)]
    )
    capsys.readouterr()
    assert main(["superseded", folder]) == 0
    assert capsys.readouterr().out.splitlines() == superseded_folders
