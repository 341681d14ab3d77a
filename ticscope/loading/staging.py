"""Ingestion of uploaded files into the staging table, and its split into loadable and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.operators.constraints import failure_reasons, satisfies_rules
from ticscope.schema import STAGING, UPLOAD_LINES
from ticscope.session import materialize
from ticscope.sources.tables import open_target, read_table
from ticscope.sources.uploads import is_data_line, parse_lines
from ticscope.sources.warehouse import Transaction

LINE_KEY = ["file_name", "line_no"]

FILE_VERDICTS = "upload_verdicts"
LOADABLE = "staging_loadable"
QUARANTINE = "staging_quarantine"

ACCEPTED = "accepted"
INVALID = "invalid"
MALFORMED = "malformed"


def with_source_location(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` to rows read directly from Parquet, unless already set by the upload.

    This distinguishes identical rows without comparing them, which avoids the load's only large shuffle.
    File paths start at the table's folder, so ids are stable regardless of where the data is stored.
    """
    if set(LINE_KEY) <= set(df.columns):
        return df
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^.*/(?={STAGING.name}(\.parquet)?(/|$))", ""
    )
    return df.withColumns(
        {"file_name": relative_path, "line_no": F.col("_metadata.row_index") + 1}
    )


def filter_valid_rows(staging_df: DataFrame) -> DataFrame:
    """Return the staging rows that satisfy every validation rule."""
    return staging_df.where(satisfies_rules(STAGING.rules))


def with_failure_reasons(staging_df: DataFrame) -> DataFrame:
    """Return the staging columns plus ``reasons``: the row's rule violations in column order, or null if valid."""
    return staging_df.select(
        *STAGING.columns, failure_reasons(STAGING.rules_of()).alias("reasons")
    )


def filter_invalid_rows(staging_df: DataFrame) -> DataFrame:
    """Return the staging rows that violate a rule, with their ``reasons``."""
    return with_failure_reasons(staging_df.where(~satisfies_rules(STAGING.rules)))


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each parsed file's data, malformed and unloadable line counts, first bad line numbers and verdict.

    A ``malformed`` file cannot be staged, an ``invalid`` one can be staged but not loaded, and the
    rest are ``accepted``. Every line is validated, so a single pass finds all errors.
    """
    is_malformed = is_data_line() & F.col("malformed")
    is_invalid = is_data_line() & ~F.col("malformed") & ~satisfies_rules(STAGING.rules)
    file_stats = lines.groupBy("file_name").agg(
        F.count_if(is_data_line()).alias("data_lines"),
        F.count_if(is_malformed).alias("malformed_lines"),
        F.count_if(is_invalid).alias("unloadable_lines"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_malformed_line"),
        F.min(F.when(is_malformed | is_invalid, F.col("line_no"))).alias(
            "first_bad_line"
        ),
    )
    verdict = F.when(F.col("malformed_lines") > 0, MALFORMED).when(
        F.col("unloadable_lines") > 0, INVALID
    )
    return file_stats.withColumn("verdict", verdict.otherwise(ACCEPTED))


def select_accepted_rows(
    lines: DataFrame, verdicts: DataFrame, admit: Sequence[str]
) -> DataFrame:
    """Return the staging rows, with file name and line number, from files whose verdict is in ``admit``."""
    rejected_files = verdicts.where(~F.col("verdict").isin(*admit)).select("file_name")
    return (
        lines.where(is_data_line())
        .join(rejected_files, "file_name", "left_anti")
        .drop("malformed")
    )


def stage_uploads(
    txn: Transaction, lines: DataFrame, admit: Sequence[str] = (ACCEPTED, INVALID)
) -> None:
    """Store file verdicts and overwrite staging with the parsed ``lines`` of files whose verdict is in ``admit``."""
    txn.replace({FILE_VERDICTS: validate_files(lines)})
    txn.replace(
        {STAGING.name: select_accepted_rows(lines, txn.read(FILE_VERDICTS), admit)}
    )


def parse_stored_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the uploaded lines table in ``folder``, materializing the result so it is only parsed once."""
    return materialize(parse_lines(read_table(spark, folder, UPLOAD_LINES)))


def run_telemetry_csv_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each uploaded file can be staged and loaded, along with its first bad line."""
    return validate_files(parse_lines(read_table(spark, folder, UPLOAD_LINES))).drop(
        "first_malformed_line"
    )


def run_telemetry_csv_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the typed rows of all well-formed uploads, and return it.

    Rejected files and their first malformed line are recorded in the target's ``upload_verdicts``.
    """
    with open_target(spark, target).change() as txn:
        stage_uploads(txn, parse_stored_uploads(spark, folder))
    return txn.read(STAGING.name)


def run_staging_quarantine(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Split staging into loadable and quarantine tables, and return the quarantined rows with their reasons."""
    with open_target(spark, target).change() as txn:
        txn.clear(LOADABLE, QUARANTINE)
        txn.append_split(
            with_failure_reasons(read_table(spark, folder, STAGING)),
            "reasons",
            LOADABLE,
            QUARANTINE,
        )
    return txn.read(QUARANTINE)
