"""Tests that stored layouts are used only until stale, and that lookups and views reflect the current model."""

import shutil

from tests.support import assert_rows_equal, samples, make_solo_games, started_jobs
from ticscope.plans.lookups import SampleLookup, run_cell_store
from ticscope.plans.publishing import execute_sql, register_views
from ticscope.plans.reports import run_cell_stats
from ticscope.sources.layouts import BY_CELL, BY_TRAJECTORY, LAYOUTS, refresh_layouts
from ticscope.sources.tables import open_folder, open_target
from ticscope.sources.warehouse import Warehouse

STUDY_TABLES = {
    "telemetry": samples(a=[(1, 0, -300, 10), (9, 6, -300, 20)], b=[(1, 0, -300, 99)]),
    "game_maps": [("m", 3, "E3M2"), ("other", 1, "E1M1")],
    "players": [("a", "u", "ana")],
    **make_solo_games({"a": "m", "b": "other"}),
}
LATE_SAMPLES = samples(a=[(5, 3, -296, 60)])


def get_scanned_tables(df):
    """Return the names of the warehouse tables among the DataFrame's input files."""
    return {
        path.split("/data/")[1].split("/")[0]
        for path in df.inputFiles()
        if "warehouse/data/" in path
    }


def test_cell_stats_reads_cell_layout_until_telemetry_changes(
    spark, folder_of, model_of, warehouse
):
    run_cell_store(spark, folder_of(**STUDY_TABLES), warehouse.root)
    before_df = run_cell_stats(spark, warehouse.root)
    with warehouse.change() as change:
        change.append({"telemetry": model_of(telemetry=LATE_SAMPLES).telemetry})
    after_df = run_cell_stats(spark, warehouse.root)
    assert (get_scanned_tables(before_df), get_scanned_tables(after_df)) == (
        {BY_CELL.name},
        {"telemetry"},
    )
    assert_rows_equal(before_df.union(after_df), [(2, 15.0), (3, 30.0)])


def test_layouts_serve_lookups_after_warehouse_copy_and_go_stale_on_new_source_file(
    spark, folder_of, tmp_path, warehouse
):
    source_folder = tmp_path / "given"
    shutil.copytree(
        folder_of(**STUDY_TABLES),
        source_folder,
        ignore=shutil.ignore_patterns("telemetry.parquet"),
    )
    shutil.copytree(
        folder_of(telemetry=STUDY_TABLES["telemetry"]),
        source_folder / "telemetry.parquet",
    )
    with open_target(
        spark, warehouse.root, start_from=str(source_folder)
    ).change() as change:
        refresh_layouts(change)
    shutil.copytree(tmp_path / "a warehouse", tmp_path / "copied_warehouse")
    lookups = SampleLookup(
        Warehouse(spark, str(tmp_path / "copied_warehouse")).snapshot()
    )
    assert get_scanned_tables(lookups.of_player("ana")) == {
        BY_TRAJECTORY.name,
        "participants_by_player",
    }
    assert get_scanned_tables(lookups.in_cell("E3M2", 0, -2)) == {
        BY_CELL.name,
        "games_by_map",
    }
    assert_rows_equal(lookups.on_map("E3M2").select("salud"), [(10,), (20,)])

    shutil.copy(
        f"{folder_of(telemetry=LATE_SAMPLES)}/telemetry.parquet",
        source_folder / "telemetry.parquet" / "late.parquet",
    )
    assert_rows_equal(
        SampleLookup(warehouse.snapshot()).of_player("ana").select("salud"),
        [(10,), (20,), (60,)],
    )
    assert [
        layout for layout in LAYOUTS if not layout.is_current(warehouse.snapshot())
    ] == [BY_TRAJECTORY, BY_CELL]


def test_views_are_lazy_and_reflect_appended_samples(
    spark, folder_of, model_of, warehouse
):
    open_target(spark, warehouse.root, start_from=folder_of(**STUDY_TABLES))
    with started_jobs(spark) as jobs:
        register_views(open_folder(spark, warehouse.root))
    assert jobs == []
    (input_file,) = execute_sql(
        spark, warehouse.root, "SELECT * FROM game_maps"
    ).inputFiles()
    assert input_file.endswith("game_maps.parquet")
    query = "SELECT distancia_total FROM v_player_movement"
    assert_rows_equal(execute_sql(spark, warehouse.root, query), [(6.0,)])
    with warehouse.change() as change:
        change.append({"telemetry": model_of(telemetry=LATE_SAMPLES).telemetry})
    assert_rows_equal(execute_sql(spark, warehouse.root, query), [(10.0,)])
