"""End-to-end tests from CSV files to published reports, using a study small enough to verify by hand."""

import re
import shutil
from dataclasses import replace

import pytest

from tests.support import assert_rows_equal, executed_plan, started_jobs, collect_tuples
from ticscope.cli import main
from ticscope.errors import UnknownQuestionnaireError
from ticscope.loading.catalogue import (
    DEFAULT_ITEMS,
    DEFAULT_QUESTIONNAIRE,
    build_default_map_titles,
    build_default_questionnaire,
)
from ticscope.loading.core import build_load_summary
from ticscope.plans.reports import Reports
from ticscope.plans.study import StudyInputs, run_study_pipeline, player_overview
from ticscope.quality.violations import find_all_violations
from ticscope.sources.uploads import read_score_csv, read_uploads
from ticscope.sources.warehouse import Warehouse

# Player, episode, map, tic, x, y and health.
TELEMETRY_ROWS = [
    ("ana", 1, "E1M2", 1, 0, 0, 100),
    ("ana", 1, "E1M2", 71, 3, 16, 90),
    ("ana", 1, "E1M2", 36, 3, 4, 100),
    ("ana", 3, "E3M2", 10, 0, -500, 100),
    ("ana", 3, "E3M2", 45, 30, -460, 75),
    ("ana", 3, "E3M2", 115, 30, -250, 50),
    ("bob", 1, "E1M2", 1, -6, -8, 200),
    ("bob", 1, "E1M2", 36, 0, 0, 0),
    ("bob", 1, "E1M5", 5, 241, 0, 100),
    ("bob", 1, "E1M5", 12, 250, 12, 100),
    ("cy", 3, "E3M2", 7, 249.5, -250.5, ""),
    ("dee", 2, "E2M9", 3, 10, 10, 100),
    ("dee", 2, "E2M9", 3, 16, 18, 100),
]
SCORES = {
    "ana": [5, 1, 4, 3, 3, 4, 2, 2, 1],
    "bob": [1, 2, 3, 4, 5, 5, 3, 3, 3],
    "cy": [4] * 9,
}
EXPECTED_OVERVIEW = [
    ("ana", 2, 6, 277.0, 175, 9, 25 / 9),
    ("bob", 2, 4, 25.0, 42, 9, 29 / 9),
    ("cy", 1, 1, 0.0, 0, 9, 4.0),
    ("dee", 1, 2, 10.0, 0, 0, None),
]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("study")
    lines = [
        f'{name},{episode},{map_code},"({x // 250:.0f},{y // 250:.0f})",{tic},{x},{y},0,,,,,,{health},,'
        for name, episode, map_code, tic, x, y, health in TELEMETRY_ROWS
    ]
    uploads = {
        "first.csv": lines[:4],
        "second.csv": lines[4:],
        "cut_short.csv": [lines[0], "eve,1,E1M2"],
        "out_of_range.csv": [lines[0], lines[0].replace(",100,", ",201,")],
    }
    (root / "uploads").mkdir()
    for name, content in uploads.items():
        (root / "uploads" / name).write_text("\n".join(["header", *content]) + "\n")
    score_lines = [
        f"{name},{DEFAULT_QUESTIONNAIRE},{position},{score},2025-03-03 10:00:00"
        for name, scores in SCORES.items()
        for position, score in enumerate(scores, 1)
    ]
    (root / "scores.csv").write_text(
        "\n".join(["user,questionnaire,item,score,at", *score_lines])
    )
    return root


@pytest.fixture(scope="module")
def study(spark, files):
    paths = [
        str(files / name) for name in ("uploads", "warehouse", "scores.csv", "overview")
    ]
    assert (
        main(["study", paths[0], paths[1], "--scores", paths[2], "--output", paths[3]])
        == 0
    )
    return Warehouse(spark, paths[1]).snapshot()


def test_overview_summarizes_every_player(spark, study, files):
    assert_rows_equal(spark.read.parquet(str(files / "overview")), EXPECTED_OVERVIEW)


def test_files_with_bad_lines_are_fully_rejected_and_reported(study):
    verdicts_df = study.read("upload_verdicts").selectExpr(
        "substring_index(file_name, '/', -1)", "verdict", "first_bad_line"
    )
    assert_rows_equal(
        verdicts_df.where("verdict <> 'accepted'"),
        [("cut_short.csv", "malformed", 3), ("out_of_range.csv", "invalid", 3)],
    )
    assert_rows_equal(build_load_summary(study), [(4, 4, 4, 7, 6, 13, 0)])


def test_all_model_tables_are_stored_and_satisfy_constraints(study):
    assert len(study.model.stored) == 11
    assert_rows_equal(find_all_violations(study.model), [])


def test_single_sample_session_has_zero_duration(study):
    rows = collect_tuples(Reports(study.model).session_duration_by_map())
    assert sorted(rows[:2]) == [
        ("E1M2", "Nuclear Plant", 2, 1.5),
        ("E3M2", "Slough of Despair", 2, 1.5),
    ]
    assert rows[2:] == [("E1M5", "Phobos Lab", 1, 0.2), ("E2M9", "E2M9", 1, 0.0)]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            "trajectory_extremes",
            [("ana", 17.0, 260.0), ("bob", 10.0, 15.0), ("dee", 10.0, 10.0)],
        ),
        (
            "above_average_responses",
            [
                ("ana", 175, i + 1, DEFAULT_ITEMS[i][0], score)
                for i, score in enumerate(SCORES["ana"])
            ],
        ),
        (
            "top_hotspot",
            [
                (1, "E1M2", "(0,0)", 4),
                (1, "E1M5", "(0,0)", 1),
                (2, "E2M9", "(0,0)", 2),
                (3, "E3M2", "(0,-2)", 3),
            ],
        ),
        ("shortest_path_ux", [(1, "ana", 17.0, 2.78), (3, "ana", 260.0, 2.78)]),
        (
            "player_distance_speed",
            [
                ("ana", 277.0, 175, 1.5829),
                ("bob", 25.0, 42, 0.5952),
                ("dee", 10.0, 0, None),
            ],
        ),
    ],
)
def test_report_is_sorted_and_matches_published_table(study, report, expected):
    assert_rows_equal(getattr(Reports(study.model), report)(), expected, ordered=True)
    assert_rows_equal(study.read(report), expected)


def test_summary_does_not_reverse_scores(study):
    means = {"ana": (3.33, 3.33, 1.67), "bob": (2.0, 4.67, 3.0), "cy": (4.0, 4.0, 4.0)}
    subscales = ("Autonomy", "Competence", "Relatedness")
    expected = [
        (name, subscale, mean, 3)
        for name in means
        for subscale, mean in zip(subscales, means[name])
    ]
    assert_rows_equal(study.read("mv_player_ux_summary").drop("player_id"), expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], (3, 87.5)),
        (["--map-code", "E1M2", "--cell-x", "-1", "--cell-y", "-1"], (1, 200.0)),
        (["--cell-x", "9"], (0, None)),
    ],
)
def test_cli_returns_stats_for_selected_cell(spark, study, tmp_path, options, expected):
    assert (
        main(
            [
                "run",
                "cell_stats",
                study.root,
                *options,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [expected])


def test_tables_views_and_reports_are_queryable_with_sql(study, capsys):
    query = """
        SELECT (SELECT count(*) FROM telemetry) AS a, (SELECT sum(visitas) FROM v_sector_hotspots) AS b,
               (SELECT max(distancia_total) FROM v_player_movement) AS c, (SELECT count(*) FROM top_hotspot) AS d
    """
    assert main(["sql", study.root, query]) == 0
    assert "| 13| 13|277.0|  4|" in capsys.readouterr().out


def test_missing_folder_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["run", "top_hotspot", str(tmp_path / "nowhere")]) == 1
    assert "No tables in" in capsys.readouterr().err


def test_failed_stage_commits_nothing_and_rerun_skips_completed_stages(
    spark, files, warehouse
):
    inputs = StudyInputs(
        lambda: read_uploads(spark, str(files / "uploads")),
        read_score_csv(spark, str(files / "scores.csv")),
        build_default_map_titles(spark),
        build_default_questionnaire(spark),
        questionnaire="misspelt",
    )
    with pytest.raises(UnknownQuestionnaireError):
        run_study_pipeline(inputs, warehouse, run_name="march")
    assert set(warehouse.snapshot().folders) == {"raw_telemetry", "upload_verdicts"}

    fixed_inputs = replace(
        inputs, uploads=pytest.fail, questionnaire=DEFAULT_QUESTIONNAIRE
    )
    assert_rows_equal(
        player_overview(run_study_pipeline(fixed_inputs, warehouse, run_name="march")),
        EXPECTED_OVERVIEW,
    )


def test_new_files_are_merged_exactly_once(spark, study, files, tmp_path):
    shutil.copytree(files / "warehouse", tmp_path / "warehouse")
    (tmp_path / "uploads").mkdir()
    file_batches = [["first.csv", "cut_short.csv"], ["second.csv"], []]
    summaries = [
        (1, 1, 0, 4, 4, 4, 8, 8, 17),
        (1, 0, 0, 4, 4, 4, 13, 13, 26),
        (0, 0, 0, 4, 4, 4, 13, 13, 26),
    ]
    for run_index, (file_names, summary) in enumerate(zip(file_batches, summaries)):
        for name in file_names:
            shutil.copy(files / "uploads" / name, tmp_path / "uploads")
        assert (
            main(
                [
                    "merge",
                    f"{tmp_path}/uploads",
                    f"{tmp_path}/warehouse",
                    "--output",
                    f"{tmp_path}/{run_index}",
                ]
            )
            == 0
        )
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/{run_index}"), [summary])
    snapshot = Warehouse(spark, f"{tmp_path}/warehouse").snapshot()
    assert snapshot.version == study.version + 2
    assert_rows_equal(
        snapshot.read("merged_files").select(
            "file_name", "run_no", "verdict", "first_bad_line"
        ),
        [
            ("first.csv", 1, "accepted", None),
            ("cut_short.csv", 1, "malformed", 3),
            ("second.csv", 2, "accepted", None),
        ],
    )
    assert_rows_equal(find_all_violations(snapshot.model), [])


def test_ingest_command_stages_files(files, warehouse, capsys):
    assert main(["ingest", str(files / "uploads"), warehouse.root]) == 0
    assert main(["ingest", str(files / "uploads"), warehouse.root, "--strict"]) == 1
    assert "cut_short.csv, line 3" in capsys.readouterr().err
    assert warehouse.read("raw_telemetry").count() == len(TELEMETRY_ROWS) + 2


@pytest.mark.parametrize(
    ("wanted", "tics"),
    [
        (["--cell", "E3M2", "0", "-2"], [7, 10, 45]),
        (["--map", "E1M5"], [5, 12]),
        (["--player", "dee"], [3, 3]),
    ],
)
def test_samples_command_filters_by_cell_map_or_player(
    spark, study, tmp_path, wanted, tics
):
    assert (
        main(["samples", study.root, *wanted, "--output", str(tmp_path / "out")]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("tic"), zip(tics)
    )


def test_distance_report_on_loaded_warehouse_scans_telemetry_once(spark, study):
    with started_jobs(spark) as jobs:
        report_df = Reports(study.model).player_distance_speed()
    assert jobs == []
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*pos_x", executed_plan(report_df))) == 1
    )
