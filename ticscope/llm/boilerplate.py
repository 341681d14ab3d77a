"""Remove boilerplate lines shared by many distinct sites, using only DataFrame functions.

Boilerplate is defined by a line's distinct site count (at least five by default), however often
a single site repeats it. The count is estimated with a HyperLogLog sketch, which stays small even
for very common lines. Exact counts are computed only when the estimate is too close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.corpus import (
    skew_join,
    read_corpus_table,
    row_key,
    unique_column_name,
)
from ticscope.session import materialize

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates more than this many standard errors from the threshold skip the exact count.
MARGIN_STD_ERRORS = 5
_TRIM_CHARS = " \t\r"


def extract_line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line: ``document``, ``position``, hashed ``site`` and ``line_hash``."""
    hashed_site = F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site")
    keyed = docs.select(
        row_key().alias("document"), hashed_site, F.split("text", "\n").alias("lines")
    )
    lines = keyed.select(
        "document", "site", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    return (
        lines.where(trimmed_line != "")
        .withColumn("line_hash", F.unhex(F.md5(trimmed_line)))
        .drop("line")
    )


def find_boilerplate_occurrences(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``lines`` found on at least ``min_sites`` sites, with each line's lowest doc id as ``first_id``."""
    margin = math.ceil(
        MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits) * min_sites
    )
    lines = materialize(lines)
    line_stats = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        F.count("*").alias("occurrences"),
        F.min("document.doc_id").alias("first_id"),
    )
    candidate_stats = materialize(
        line_stats.where(F.col("estimate") >= min_sites - margin)
    )
    candidates = materialize(
        skew_join(lines, candidate_stats, "line_hash", "occurrences")
    )
    above_margin = F.col("estimate") > min_sites + margin
    borderline = candidates.where(~above_margin)
    exact_counts = borderline.groupBy("line_hash", "occurrences").agg(
        F.count_distinct("site").alias("sites")
    )
    verified_hashes = materialize(
        exact_counts.where(F.col("sites") >= min_sites).drop("sites")
    )
    verified = skew_join(
        borderline.drop("occurrences"), verified_hashes, "line_hash", "occurrences"
    )
    return (
        candidates.where(above_margin)
        .unionByName(verified)
        .select("document", "position", "line_hash", "first_id")
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    removed: str = "n_removed",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct values of ``site``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are preserved. With ``keep_first``, the document with the lowest id keeps the line,
    so one copy of an article syndicated across many sites is retained.

    All rows are returned, including duplicates. The column named by ``removed`` holds the number
    of lines removed, and ``n_chars``, if present, is recomputed for modified rows.
    Null text stays null, and text with all lines removed becomes empty. Null sites do not count
    towards the threshold, but their documents are still cleaned.
    """
    boilerplate = find_boilerplate_occurrences(
        extract_line_occurrences(docs, site), min_sites, sketch_bits
    )
    if keep_first:
        boilerplate = boilerplate.where(
            ~F.col("document.doc_id").eqNullSafe(F.col("first_id"))
        )
    key_col, positions_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "positions", "lines")
    )
    removals = (
        boilerplate.groupBy("document")
        .agg(F.collect_set("position"))
        .toDF(key_col, positions_col)
    )
    # Rebalancing lets Spark split skewed join partitions when a row has many duplicates.
    joined = docs.join(removals.hint("rebalance"), row_key() == F.col(key_col), "left")

    unchanged = F.col(positions_col).isNull()
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    cleaned = joined.withColumn(
        lines_col, F.when(~unchanged, F.split("text", "\n"))
    ).withColumns(
        {
            "text": F.when(unchanged, F.col("text")).otherwise(cleaned_text),
            removed: F.zeroifnull(F.array_size(positions_col)),
        }
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(unchanged, F.col("n_chars")).otherwise(length)
        )
    return cleaned.drop(key_col, positions_col, lines_col)


def run_boilerplate_removal(
    spark: SparkSession, folder: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Return each document's text without boilerplate, along with the number of lines removed."""
    cleaned = remove_boilerplate(read_corpus_table(spark, folder), min_sites=min_sites)
    return cleaned.select("doc_id", "text", F.col("n_removed").cast("long"))
