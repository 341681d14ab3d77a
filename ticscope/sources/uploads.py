"""Read the CSV files uploaded by game loggers and questionnaire forms.

A telemetry file has one header line, and its fields map to the staging columns by position. Spark's
CSV reader does not report line numbers for malformed records, accepts stray quotes, and rejects
padded numbers. Files are therefore read as text, and each line is validated against a regex built
from the declared schema:

* a field either contains no double quotes or is fully quoted with inner quotes doubled;
* an unquoted empty field is null, a quoted one is an empty string, and strings are never trimmed;
* a number may be quoted, signed or padded with spaces, and an integer must fit in 32 bits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ticscope.errors import MalformedUploadError
from ticscope.operators.relational import broadcast_if_small
from ticscope.schema import DOUBLE, INT, SCORE_FEED, STAGING, TEXT
from ticscope.session import materialize
from ticscope.sources.files import Folder

MAX_BROADCAST_BLOCKS = 100_000
BYTES_PER_TASK = 32 * 2**20

_ANY_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_INTEGER = r" *+[+-]?[0-9]++ *+"
_REAL = r" *+[+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|infinity)) *+"
_FIELD_OF_TYPE = {
    TEXT: _ANY_FIELD,
    INT: f'{_INTEGER}|"{_INTEGER}"|',
    DOUBLE: f'{_REAL}|"{_REAL}"|',
}
_DATA_LINE = (
    r"\A"
    + ",".join(f"(?:{_FIELD_OF_TYPE[dtype]})" for dtype in STAGING.columns.values())
    + r"\z"
)


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return ``location`` relative to ``path``, or to its base directory if ``path`` is a file or glob."""
    base_uri = re.sub(r"[^/]*[*?\[{].*", "", Folder(spark, path).uri)
    parts = F.array_remove(F.split("location", "/"), "")
    base_depth = F.least(
        F.lit(len([part for part in base_uri.split("/") if part])), F.size(parts) - 1
    )
    encoded_path = F.array_join(F.slice(parts, base_depth + 1, F.size(parts)), "/")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """List the relative ``file_name``, full ``location`` and ``length`` of each non-empty file under ``path``."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .where("length > 0")
    )
    metadata_df = files_df.selectExpr("_metadata.file_path AS location", "length")
    uploads_df = metadata_df.select(
        _relative_file_name(spark, path).alias("file_name"), "*"
    )
    return materialize(uploads_df.coalesce(spark.sparkContext.defaultParallelism))


def _location_in(locations: Sequence[str]) -> Column:
    """Build a file path filter as one SQL ``IN`` expression, since ``isin`` makes several JVM calls per file."""
    literals = ", ".join(
        "'" + re.sub(r"['\\]", r"\\\g<0>", location) + "'" for location in locations
    )
    return F.expr(f"_metadata.file_path IN ({literals})") if locations else F.lit(False)


def read_uploads(
    spark: SparkSession,
    path: str,
    only: Sequence[str] | None = None,
    length: int | None = None,
) -> DataFrame:
    """Parse the files at ``path`` and add 1-based line numbers, optionally filtering to the locations in ``only``.

    Large files are read in parallel blocks. Each line is parsed once during the scan and its raw text
    is dropped. Line numbers are derived from a running total of the per-block line counts in each file.
    Spark starts one task per few dozen files, however small they are. Pass their total size in bytes
    as ``length`` to size tasks by data volume instead.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True).where(
        F.lit(True) if only is None else _location_in(only)
    )
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("location"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    if length is not None:
        lines_df = lines_df.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(length / BYTES_PER_TASK),
            )
        )
    parsed_df = materialize(parse_lines(lines_df))
    blocks_df = parsed_df.groupBy("location", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("location").orderBy("block"))
    offsets_df = blocks_df.select(
        "location", "block", (last_line_no - F.col("last_serial")).alias("offset")
    )
    offsets_df = materialize(
        offsets_df.withColumn("file_name", _relative_file_name(spark, path))
    )
    lookup_df = broadcast_if_small(offsets_df, MAX_BROADCAST_BLOCKS)
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return parsed_df.join(lookup_df, ["location", "block"]).select(
        "file_name", line_no, *STAGING.columns, "malformed"
    )


def is_data_line() -> Column:
    """Return a predicate that excludes line 1, which is always treated as the header."""
    return F.col("line_no") != 1


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the staging columns and a ``malformed`` flag. Flagged rows have undefined values."""
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    split_df = lines_df.select(
        *passthrough_cols,
        F.col("line_text").rlike(_DATA_LINE).alias("well_formed"),
        F.regexp_extract_all(
            F.concat(F.lit(","), "line_text"), F.lit(f",({_ANY_FIELD})")
        ).alias("fields"),
    )
    fields = {
        name: F.get("fields", position) for position, name in enumerate(STAGING.columns)
    }
    typed_df = split_df.withColumns(
        {
            name: _parse_field(fields[name], dtype)
            for name, dtype in STAGING.columns.items()
        }
    )
    overflows = [
        F.col(name).isNull() & (fields[name] != "")
        for name, dtype in STAGING.columns.items()
        if dtype == INT
    ]
    is_malformed = reduce(Column.__or__, overflows, ~F.col("well_formed"))
    return typed_df.select(
        *passthrough_cols, *STAGING.columns, is_malformed.alias("malformed")
    )


def _parse_field(field: Column, dtype: DataType) -> Column:
    if dtype == TEXT:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).when(field != "", field)
    number = F.btrim(field, F.lit('" ')).try_cast(dtype)
    if dtype == DOUBLE:
        # A signed NaN is the only well-formed double that the cast rejects.
        number = F.coalesce(number, F.lit(float("nan")))
    return F.when(field != "", number)


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at ``path`` as staging rows. Raise ``MalformedUploadError`` for the first malformed line."""
    parsed_df = read_uploads(spark, path).where(is_data_line())
    (first_malformed,) = parsed_df.agg(
        F.min(F.when(F.col("malformed"), F.struct("file_name", "line_no")))
    ).first()
    if first_malformed is not None:
        raise MalformedUploadError(
            f"{first_malformed.file_name}, line {first_malformed.line_no}"
        )
    return parsed_df.select(*STAGING.columns)


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read submitted scores from CSV files with a header, applying the score feed schema by position."""
    return spark.read.csv(
        path, SCORE_FEED.schema, header=True, escape='"', mode="FAILFAST"
    )
