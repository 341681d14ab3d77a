"""Bloom filters that select the candidate rows for an exact operation, so the rest can skip the shuffle.

Each filter is stored as a table of 64-bit words that is small enough to broadcast regardless of
the number of keys. There are no false negatives. More keys raise the false positive rate, which
adds work for the exact operation but does not change its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticscope.session import materialize

WORDS = 2**18
BITS_PER_KEY = 3


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(WORDS))


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def split_by_hash_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``xxhash64`` of ``keys`` may match a ``hash`` in ``hashes``, and the rest."""
    lookup_hash = F.col("hash")
    row_hash = F.xxhash64(*keys)
    bloom = materialize(
        hashes.groupBy(_word(lookup_hash).alias("_word")).agg(
            F.bit_or(_bits(lookup_hash)).alias("_bits")
        )
    )
    joined = rows.withColumn("_hash", row_hash).join(
        F.broadcast(bloom), _word(F.col("_hash")) == F.col("_word"), "left"
    )
    mask = _bits(F.col("_hash"))
    is_candidate = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.where(is_candidate).select(*rows.columns), joined.where(
        ~is_candidate
    ).select(*rows.columns)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates on ``keys`` and rows known to be unique. Only hashes are shuffled."""
    return split_by_hash_filter(
        rows,
        keys,
        rows.groupBy(F.xxhash64(*keys).alias("hash")).count().where("count > 1"),
    )


def split_match_candidates(
    rows: DataFrame, column: str, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``lookup`` on ``column`` and those that definitely do not."""
    value = F.col(column).try_cast(rows.schema[column].dataType)
    return split_by_hash_filter(
        rows, [column], lookup.select(F.xxhash64(value).alias("hash"))
    )
