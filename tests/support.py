"""Helpers for building small test tables and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ticscope.schema import INPUT_TABLES, MODEL_TABLES
from ticscope.statements import load_statement

TABLES = {**INPUT_TABLES, **MODEL_TABLES}


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write dict or positional rows to Parquet using each table's declared schema; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    table = TABLES[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    assert all(row.keys() <= table.columns.keys() for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def sql(folder: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_named_query(folder: str, query_name: str) -> list[dict]:
    """Run a named SQL query in DuckDB and return its rows as dicts."""
    return sql(folder, load_statement(query_name)).to_pylist()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow(result).columns)))


def collect_dicts(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not misalign matching rows."""
    floats = [value for value in row if isinstance(value, float)]
    exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return exact_key, [
        (math.isnan(value), 0.0 if math.isnan(value) else round(value, 6))
        for value in floats
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts, with a 1e-9 tolerance for floats."""
    actual_rows = collect_tuples(result)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the query output."""
    actual = to_arrow(result)
    expected = sql(folder, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_tuples(expected))


def assert_matches_named_query(
    result: DataFrame | pa.Table, folder: str, query_name: str
) -> None:
    assert_matches_sql(result, folder, load_statement(query_name))


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``func`` with the ``name`` parameter of each selected test that uses this fixture.

    The calls run concurrently because tiny jobs would otherwise leave most cores idle.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(func, name)
            for name in (item.callspec.params["name"] for item in dependent_tests)
        }


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group_id)


def samples(**trajectories: Iterable[Sequence]) -> list[dict]:
    """Build telemetry rows from each participant's ``(tic, x, y)`` or ``(tic, x, y, health)`` points."""
    return [
        {
            "tel_id": f"{participant_id}-{i:06}",
            "participant_id": participant_id,
            **dict(zip(("tic", "pos_x", "pos_y", "salud"), point)),
        }
        for participant_id, points in trajectories.items()
        for i, point in enumerate(points)
    ]


def make_solo_games(
    map_by_participant: Mapping[str, str], **game_fields: object
) -> dict[str, list]:
    """Build one game per participant on the given map, reusing the participant ID as the game and player IDs."""
    return {
        "participants": [(name, name, name) for name in map_by_participant],
        "games": [
            {"game_id": name, "map_id": map_id, **game_fields}
            for name, map_id in map_by_participant.items()
        ],
    }
