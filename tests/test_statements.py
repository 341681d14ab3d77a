"""Check that every job with an exact SQL equivalent matches its reference query."""

from pathlib import Path

import pytest

import ticscope
from tests.support import TABLES, assert_matches_named_query, run_concurrently
from ticscope.jobs import all_jobs
from ticscope.operators.sequences import MIN_ROWS_TO_SPLIT

JOBS = all_jobs()
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if any(Path(ticscope.__file__).parent.glob(f"*/sql/{name}.sql"))
]
REPORT_JOBS = [
    name for name in JOBS_WITH_SQL if JOBS[name].__module__.endswith(".reports")
]

# Generated IDs are implementation-specific, so these reference queries omit them.
JOBS_WITH_GENERATED_IDS = {
    "build_users_players": ("staged_users", "player_id", "user_id"),
    "build_maps": ("staged_maps", "id_map"),
    "build_sectors": ("staged_sectors", "sector_id", "map_id"),
    "build_sessions": (
        "staged_sessions",
        "game_id",
        "participant_id",
        "player_id",
        "map_id",
    ),
    "build_telemetry": ("staged_samples", "tel_id", "participant_id"),
}


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward):
    def run_job(name):
        session = spark.newSession()
        session.conf.set(MIN_ROWS_TO_SPLIT, "0")
        return JOBS[name](session, awkward).toArrow()

    return run_concurrently(request, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_session_splitting(
    awkward, awkward_results, name
):
    result = awkward_results[name].result()
    assert result.num_rows > 0
    assert_matches_named_query(result, awkward, name)


@pytest.mark.parametrize("name", JOBS_WITH_GENERATED_IDS)
def test_derived_table_matches_sql_on_edge_cases(spark, awkward, name):
    query_name, *id_columns = JOBS_WITH_GENERATED_IDS[name]
    assert_matches_named_query(
        JOBS[name](spark, awkward).drop(*id_columns), awkward, query_name
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_sql_on_realistic_study(spark, small_study, name):
    assert_matches_named_query(JOBS[name](spark, small_study), small_study, name)


@pytest.mark.parametrize(
    "name",
    [
        "core_model_load",
        "analytics_publish",
        "cell_stats",
        "movement_incremental_refresh",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, folder_of, name):
    folder = folder_of(**dict.fromkeys(TABLES, []))
    assert_matches_named_query(JOBS[name](spark, folder), folder, name)
