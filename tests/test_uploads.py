"""Tests for reading uploaded CSV files. The corrupted lines are synthetic."""

import math
import re

import pytest

from tests.support import (
    assert_rows_equal,
    executed_plan,
    collect_dicts,
    collect_tuples,
)
from ticscope.errors import MalformedUploadError
from ticscope.loading.replays import run_replay_runs
from ticscope.loading.staging import (
    FILE_VERDICTS,
    select_accepted_rows,
    validate_files,
    parse_stored_uploads,
    run_telemetry_csv_file_verdicts,
    run_telemetry_csv_ingest,
)
from ticscope.schema import STAGING
from ticscope.sources.tables import read_table
from ticscope.sources.uploads import read_telemetry_csv, read_uploads

VALID_CSV_LINE = "ana,1,E1M2,c,5,1.5,2,0,,,,,,100,0,7"


def test_lines_are_numbered_per_file_regardless_of_partitioning(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    long_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(900)
    ]
    files = {"long": long_file_lines, "a +%20": ["x"], "in/b": ["y", "z"]}
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    uploads_df = read_uploads(spark, str(tmp_path))
    assert_rows_equal(
        uploads_df.select("file_name", "line_no", "player_name"),
        [
            (name, line_no, line or None)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
    )
    for path in ("long", "lo*"):
        assert_rows_equal(
            read_uploads(spark, f"{tmp_path}/{path}").select("file_name").distinct(),
            [("long",)],
        )


def test_validation_and_staging_parse_once_without_shuffling_raw_text(
    spark, awkward, tmp_path
):
    (tmp_path / "a.csv").write_text(f"header\n{VALID_CSV_LINE}")
    for parsed_df in (
        read_uploads(spark, str(tmp_path)),
        parse_stored_uploads(spark, awkward),
    ):
        plan = executed_plan(
            select_accepted_rows(parsed_df, validate_files(parsed_df), ["accepted"])
        )
        assert not re.search("line_text|regexp_extract_all|RLIKE", plan)


def test_staging_rows_round_trip_through_csv(spark, awkward, tmp_path):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else repr(value).replace("inf", "Infinity")

    rows = collect_tuples(read_table(spark, awkward, STAGING))
    (tmp_path / "all.csv").write_text(
        "\n".join(["header", *(",".join(map(format_field, row)) for row in rows)]),
        "utf-8",
    )
    staged_df = read_telemetry_csv(spark, str(tmp_path))
    assert staged_df.schema == STAGING.schema
    assert_rows_equal(staged_df, rows)


def test_parses_quoted_padded_and_empty_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'h\n" a,""b"" ",+1,"",\\," 5 ",-1e2,.5,5.,-nan,-INFINITY,,,,,,'
    )
    (row,) = collect_dicts(read_telemetry_csv(spark, str(tmp_path)))
    assert math.isnan(row.pop("angulo"))
    assert list(row.values()) == [
        ' a,"b" ',
        1,
        "",
        "\\",
        5,
        -100,
        0.5,
        5,
        -math.inf,
        *[None] * 6,
    ]


def test_strict_reader_reports_first_malformed_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            ["header", VALID_CSV_LINE, VALID_CSV_LINE.replace(",5,", ",five,"), "short"]
        )
    )
    with pytest.raises(MalformedUploadError, match="a.csv, line 3"):
        read_telemetry_csv(spark, str(tmp_path))


def test_file_validation_classifies_each_error_type(spark, awkward):
    verdict_counts_df = (
        run_telemetry_csv_file_verdicts(spark, awkward)
        .groupBy("verdict", "first_bad_line")
        .count()
    )
    assert_rows_equal(
        verdict_counts_df,
        [("accepted", None, 3), ("invalid", 3, 5), ("malformed", 3, 21)],
    )


def test_ingest_overwrites_staging_table_and_reports_rejected_files(
    spark, folder_of, warehouse
):
    run_telemetry_csv_ingest(
        spark, folder_of(telemetry_csv=[("old", 2, VALID_CSV_LINE)]), warehouse.root
    )
    lines = [
        ("new", 2, VALID_CSV_LINE),
        ("torn", 2, VALID_CSV_LINE.replace(",5,", ",0,")),
        ("torn", 3, "ana,1"),
    ]
    run_telemetry_csv_ingest(spark, folder_of(telemetry_csv=lines), warehouse.root)
    assert_rows_equal(warehouse.read(STAGING.name).select("file_name"), [("new",)])
    assert_rows_equal(
        warehouse.read(FILE_VERDICTS).select("file_name", "first_malformed_line"),
        [("new", None), ("torn", 3)],
    )


def test_restart_requires_five_non_decreasing_tics_below_previous_tic(spark, folder_of):
    tics_by_file = {
        "replayed": [10, 20, 1, 2, 2, 4, 19],
        "late_line": [10, 20, 15, 30, 40, 50, 60],
        "reaches_it": [10, 20, 1, 2, 3, 4, 20],
        "too_short": [10, 20, 1, 2, 3, 4],
    }
    lines = [
        (name, line_no, f"ana,1,E1M2,c,{tic},{tic},0,0,,,,,,,,")
        for name, tics in tics_by_file.items()
        for line_no, tic in enumerate(tics, 2)
    ]
    runs_df = run_replay_runs(spark, folder_of(telemetry_csv=lines)).drop(
        "player_name", "episode", "map_code"
    )
    expected = [
        ("late_line", 2, 1, 7, 50, 50.0),
        ("reaches_it", 2, 1, 7, 19, 19.0),
        ("too_short", 2, 1, 6, 19, 19.0),
    ]
    assert_rows_equal(
        runs_df,
        [("replayed", 2, 1, 2, 10, 10.0), ("replayed", 4, 2, 5, 18, 18.0), *expected],
    )
