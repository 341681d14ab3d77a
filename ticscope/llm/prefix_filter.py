"""Prefix filtering to find the blocks of a large group that may contain texts similar to a given text.

Sort the group's shingles by ascending document frequency. If two sets reach the similarity
``t``, their first shared shingle lies in the first ``1 - t`` of both, their *prefixes*, and in the
first ``(1 - t) / (1 + t)`` of the smaller, its *head* (Xiao et al., 2008). The filter has no false
negatives, yet a text in a long chain of revisions is paired only with its neighbours, and pages that
share only a template produce no candidates.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticscope.llm.shingles import shingle_lists
from ticscope.llm.tasks import make_text_udf
from ticscope.operators.relational import join_aggregated
from ticscope.session import materialize

_BLOCKS_PER_WORD = 64


def _shared_prefix_tokens(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each prefix ``token`` that also occurs in another text of the group, with an ``in_head`` flag."""
    p, q = threshold.as_integer_ratio()
    shingle_udf = make_text_udf(
        texts.sparkSession, partial(shingle_lists, size=shingle_words), "array<long>"
    )
    shingled_texts = materialize(
        texts.select(
            "group", "node", "block", "in_core", shingle_udf("text").alias("shingles")
        )
    )
    tokens = (
        shingled_texts.withColumn("size", F.size("shingles").cast("long"))
        .withColumn("shingle", F.explode("shingles"))
        .select(
            "node",
            "block",
            "in_core",
            "size",
            F.xxhash64("group", "shingle").alias("token"),
        )
    )
    shared_tokens = (
        tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    # Rank by descending frequency so that dropping the unshared tokens does not change any rank.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("token"))
    )
    return (
        join_aggregated(tokens, shared_tokens, ["token"])
        .withColumn("to_end", frequency_rank.cast("long"))
        .where(F.col("to_end") * q >= F.col("size") * p)
        .withColumn("in_head", F.col("to_end") * (q + p) >= F.col("size") * 2 * p)
        .select("node", "block", "in_core", "token", "in_head")
    )


def find_candidate_blocks(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and ``partner`` for each block a text must be compared with. Candidate pairs are symmetric.

    ``texts`` has ``group``, ``node``, ``text``, ``block`` and ``in_core``. Two core texts need no
    comparison. The inverted index stores each token's blocks as bitmaps of 64 blocks per row, so row
    size does not grow with the group.
    """

    def explode_flag_values(include_true: Column) -> Column:
        return F.explode(F.array_distinct(F.array(F.lit(False), include_true)))

    prefixes = materialize(_shared_prefix_tokens(texts, shingle_words, threshold))
    in_head = F.col("in_head")
    join_keys = ["token", "in_core", "heads_only"]
    inverted_index = (
        prefixes.withColumn("heads_only", explode_flag_values(in_head))
        .groupBy(*join_keys, F.expr(f"block DIV {_BLOCKS_PER_WORD}").alias("word"))
        .agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(block % {_BLOCKS_PER_WORD}))")).alias(
                "bits"
            )
        )
    )
    probes = prefixes.select(
        "node",
        "token",
        explode_flag_values(~F.col("in_core")).alias("in_core"),
        (~in_head).alias("heads_only"),
    )
    bitmaps = (
        join_aggregated(probes, inverted_index, join_keys)
        .groupBy("node", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_BLOCKS_PER_WORD - 1)),
        lambda bit: F.bit_get("bits", bit) == 1,
    )
    exploded_bits = bitmaps.withColumn("bit", F.explode(set_bits))
    return exploded_bits.select(
        "node", (F.col("word") * _BLOCKS_PER_WORD + F.col("bit")).alias("partner")
    )
