"""Corpus table readers and relational helpers shared by several operators.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id``
and ``toxic``; ``benchmark`` has ``item_id`` and ``text``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import MissingInputError
from ticscope.operators.relational import broadcast_if_small
from ticscope.session import materialize

# Row keys take about 60 bytes each in a broadcast table.
MAX_BROADCAST_KEYS = 500_000
MAX_HOT_KEYS = 20_000


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a join key of ``doc_id`` and a text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the documents whose row key is (``left_semi``) or is not (``left_anti``) in the single-column ``keys``.

    No text is shuffled as long as ``keys`` is small enough to broadcast.
    """
    key = unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(materialize(keys.toDF(key)), MAX_BROADCAST_KEYS),
        row_key() == F.col(key),
        how,
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``rows`` to a narrow ``lookup`` table whose ``weight_col`` holds the number of ``rows`` per key.

    Keys with more than ``1 / hot_keys`` of the total weight are broadcast, so fewer than ``hot_keys``
    qualify. Only the remaining keys are shuffled. Both inputs are read more than once.
    """
    (total_weight,) = lookup.agg(F.zeroifnull(F.sum(weight_col))).first()
    hot_lookup = lookup.where(F.col(weight_col) > total_weight / hot_keys)
    cold_rows = rows.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot_lookup), key).unionByName(
        cold_rows.join(lookup, key)
    )
