"""Corpus preprocessing pipeline: language filtering, boilerplate removal, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve their input columns, including extra ones, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.boilerplate import remove_boilerplate
from ticscope.llm.byte_pairs import RANK_FILE, BytePairCodec, tokenize
from ticscope.llm.corpus import (
    read_corpus_table,
    resolve_tokenizer_path,
    unique_column_name,
)
from ticscope.llm.decontamination import decontaminate
from ticscope.llm.language import drop_rejected, fit_languages
from ticscope.llm.similarity_join import drop_near_duplicates
from ticscope.session import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that match no language or have no letters.

    Unlabeled documents are kept if their text matches a known language.
    """
    return drop_rejected(docs, fit_languages(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop any documents left blank as a result.

    The first document containing such a line keeps it, so widely reprinted text is not lost entirely.
    Documents with no lines removed, including null and empty ones, pass through unchanged.
    """
    removed_col = unique_column_name(docs, "removed")
    cleaned_df = remove_boilerplate(docs, keep_first=True, removed=removed_col)
    return cleaned_df.where(
        (F.col(removed_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Texts without words are always kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and encode/decode round-trip digests. Null text is treated as empty."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE))
    return tokenize(docs, codec).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under the new directory ``output_dir``.

    The output directory defaults to a scratch path shared by the executors.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
