"""Surrogate keys computed from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticscope.functions.geometry import as_column

# Start and length of the five groups of hexadecimal digits in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def fingerprint(*values: Column | str) -> Column:
    """Return the 32-character MD5 hex digest of a tuple of values.

    Values are length-prefixed and nulls are encoded as empty fields, so ``("a", "bc")``,
    ``("ab", "c")`` and ``("abc", null)`` all hash differently.
    """
    strings = [as_column(value).cast("string") for value in values]
    length_prefixed = [
        F.concat_ws(":", F.octet_length(string).cast("string"), string)
        for string in strings
    ]
    return F.md5(F.concat_ws("|", *length_prefixed))


def deterministic_id(entity_type: str, *natural_key: Column | str) -> Column:
    """Return a UUID-formatted ID derived only from the entity type and natural key.

    IDs are stable across task retries and reruns, and a child row can compute its parent's
    ID without the join that random IDs would require.
    """
    digest = fingerprint(F.lit(entity_type), *natural_key)
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )


def content_hash(seed: int, *columns: str) -> Column:
    """Return a fast 64-bit hash of the columns that is sensitive to which of them are null."""
    return F.xxhash64(
        F.lit(seed),
        *(part for name in columns for part in (F.col(name), F.isnull(name))),
    )


def hash_bucket(num_buckets: Column | int, *values: Column | str) -> Column:
    """Hash the values uniformly and deterministically into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*values), F.lit(num_buckets))
