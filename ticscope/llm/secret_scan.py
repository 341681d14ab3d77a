"""Detect credentials in text using only built-in DataFrame functions.

Three regexes match password assignments, access keys and long hexadecimal strings. Any other long
run of key characters is flagged if it contains a window with high Shannon entropy for its character
class and matches no allow-list pattern. Only positions are shuffled, never the secret values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.llm.corpus import read_corpus_table, row_key, sanitized_text


class CharacterClass(NamedTuple):
    """Entropy threshold for candidates made of ``characters``: ``min_bits`` per character over a sliding ``window``."""

    characters: str
    window: int
    min_bits: float


ENTROPY = "entropy"
# Pattern order breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    ENTROPY: r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_CHARACTERS = 6

# Most specific first: hexadecimal, single-case alphanumeric, then standard and URL-safe Base64.
# Windows must not exceed the minimum candidate length, or short candidates would never be scored.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 20, 3.0),
    CharacterClass("A-Z0-9", 20, 3.5),
    CharacterClass("a-z0-9", 20, 3.5),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.6),
)

# Common false positives: words and paths made of words, numbers and dates, UUIDs,
# integrity hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+|[0-9]{1,4}+(?![A-Za-z0-9])|[/_-])++$",
    r"^[0-9+/_-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxx",
    r"(?i)abcdefgh|01234567",
)

_ASCII_SIZE = 128


def peak_entropy(candidate: Column, window_size: Column) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string, in bits per character; null if too short.

    Each step removes one character and adds another, updating the sum of ``count * ln(count)``
    for only those two. Counts are stored as character codes in a string with one position per
    ASCII character, which is much cheaper to update than an array. The window holds at most 127
    characters and is initially padded with control character 1.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def make_update(code: Column, delta: int, should_measure: Column) -> Column:
        return F.struct(
            code.alias("code"),
            F.lit(delta).alias("by"),
            should_measure.alias("measure"),
        )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def apply_update(acc: Column, update: Column) -> Column:
        count = F.ascii(F.substring(acc.counts, update.code, 1))
        total = acc.total + entropy_term(count + update.by) - entropy_term(count)
        counts = F.overlay(acc.counts, F.char(count + update.by), update.code)
        return make_state(
            counts, total, F.least(acc.least, F.when(update.measure, total))
        )

    entering = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    leaving = F.concat(F.array_repeat(F.lit(1), window_size), entering)
    # Expressions inside a lambda are re-evaluated for every element, so keep ``window_size`` out of lambdas.
    warmup_flags = F.array_repeat(F.lit(True), window_size - 1)
    steps = F.arrays_zip(
        leaving.alias("leaving"),
        entering.alias("entering"),
        warmup_flags.alias("filling"),
    )
    updates = F.transform(
        F.slice(steps, 1, F.length(candidate)),
        lambda step: F.array(
            make_update(step.leaving, -1, F.lit(False)),
            make_update(step.entering, 1, step.filling.isNull()),
        ),
    )
    initial_counts = F.concat(
        F.char(window_size), F.repeat(F.char(F.lit(0)), _ASCII_SIZE - 1)
    )
    initial_state = make_state(
        initial_counts, entropy_term(window_size), F.lit(None).cast("double")
    )
    min_total = F.aggregate(
        F.flatten(updates), initial_state, apply_update, lambda acc: acc.least
    )
    return (F.log(window_size) - min_total / window_size) / math.log(2)


def _is_high_entropy_secret(
    candidate: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def get_class_setting(field: str) -> Column:
        cases = (
            F.when(
                candidate.rlike(f"^[{charset.characters}]+$"), getattr(charset, field)
            )
            for charset in classes
        )
        return F.coalesce(*cases)

    is_allowed = (
        candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
        if allow_list
        else F.lit(False)
    )
    # Round so that floating-point error in the running sum cannot reject a window exactly at the threshold.
    max_entropy = F.round(peak_entropy(candidate, get_class_setting("window")), 6)
    return F.when(~is_allowed, max_entropy >= get_class_setting("min_bits")).eqNullSafe(
        True
    )


def _matches_with_gaps(kind: str) -> Column:
    """Pair each match in the column named by ``kind`` with the number of characters since the previous match."""
    gaps = F.slice(F.split("text", PATTERNS[kind]), 1, F.size(kind))
    return F.zip_with(
        kind,
        F.when(F.size(kind) > 0, gaps).otherwise(F.col(kind)),
        lambda match, gap: F.struct(
            F.lit(kind).alias("kind"), match.alias("match"), F.length(gap).alias("gap")
        ),
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each full text and return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) spans.

    A span covers the full regex match, using zero-based code point offsets with an exclusive end.
    Spans of the same kind never overlap. Spans are sorted by start, then by ``PATTERNS`` order. The
    allow-list applies only to entropy spans. Null or empty text yields an empty array. Rows are
    deduplicated on id (including null ids) and text. Other columns are ignored.
    """
    matches = (
        F.regexp_extract_all("text", F.lit(pattern), 0).alias(kind)
        for kind, pattern in PATTERNS.items()
    )
    extracted = docs.select(
        row_key().alias("document"), sanitized_text().alias("text")
    ).select("*", *matches)
    exploded = extracted.select(
        "document", F.posexplode_outer(F.concat(*map(_matches_with_gaps, PATTERNS)))
    )
    kind, match = F.col("kind"), F.col("match")
    is_secret = (
        F.when(
            kind == "assign",
            F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_CHARACTERS,
        )
        .when(kind == ENTROPY, _is_high_entropy_secret(match, classes, allow_list))
        .otherwise(kind.isNotNull())
    )
    flagged = exploded.select("document", "pos", "col.*").withColumns(
        {"size": F.length(match), "is_secret": is_secret}
    )

    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("document", "kind").orderBy("pos")
    )
    with_offsets = (
        flagged.drop("match").distinct().repartition("document").withColumn("end", end)
    )
    span = F.struct("kind", (F.col("end") - F.col("size")).alias("start"), "end")
    secret_spans = F.collect_list(
        F.when(F.col("is_secret"), F.struct(span.start, "pos", span.alias("span")))
    )
    spans_by_doc = with_offsets.groupBy("document").agg(
        F.sort_array(secret_spans).alias("found")
    )
    return spans_by_doc.select("document.doc_id", F.col("found.span").alias("secrets"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per regex kind, a SHA-256 digest of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    regex_kinds = [kind for kind in PATTERNS if kind != ENTROPY]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )
