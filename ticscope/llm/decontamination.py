"""Detect and remove training documents that overlap with a benchmark.

Each task processes its documents one shard at a time and builds a suffix array of the shard's words.
Every suffix of every benchmark item is looked up by binary search, which gives its longest exact
match and, if that is long enough, all its positions. The search does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    struct_array,
)
from ticscope.llm.corpus import (
    read_corpus_table,
    row_key,
    select_documents,
    sanitized_text,
)
from ticscope.llm.suffix_arrays import SEPARATOR, SuffixArray, compute_prefix_ranks
from ticscope.llm.tasks import cache_per_worker, make_text_udf
from ticscope.llm.words import NOT_ALPHANUMERIC, Words, split_words
from ticscope.operators.relational import union_all

WINDOW = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20

_FINDINGS_SCHEMA = (
    "n_words long, spans array<struct<start long, end long>>, item_ids array<string>, "
    "longest struct<words long, start long, item_id string, item_start long>"
)


class BenchmarkBlock:
    """Benchmark items encoded as one sequence of word ids, with a separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        lengths = np.diff(words.offsets)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], SEPARATOR
        )
        self.offsets = lengths_to_offsets(lengths + 1)
        self.item = offsets_to_row_indices(self.offsets)
        window_sizes = np.where(lengths > 0, np.minimum(lengths, window), window)
        self.window = window_sizes[self.item]
        self.shortest_window = window_sizes.min(initial=window)


def _encode_shard(words: Words, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """Encode a shard with the block's vocabulary, returning the symbols and their word indices in the shard.

    A match cannot cross a document boundary or an out-of-vocabulary word. Both become separators,
    and segments shorter than the smallest window are dropped.
    """
    word_ids = (
        pc.index_in(words.values, block.vocabulary).fill_null(SEPARATOR).to_numpy()
    )
    symbols = np.insert(word_ids, words.offsets[1:], SEPARATOR)
    separator_idx = np.flatnonzero(symbols == SEPARATOR)
    lengths = np.diff(separator_idx, prepend=-1) - 1
    fits_window = lengths >= block.shortest_window
    keep_idx = np.append(
        concat_ranges((separator_idx - lengths)[fits_window], lengths[fits_window] + 1),
        separator_idx[-1],
    )
    document_ends = words.offsets[1:] + np.arange(len(words.offsets) - 1)
    return symbols[keep_idx], keep_idx - np.searchsorted(document_ends, keep_idx)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge a shard's overlapping word spans and return one list of document-relative spans per document."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = starts >= np.append(0, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    return list_array(
        np.searchsorted(starts, offsets),
        struct_array(start=starts - doc_starts, end=ends - doc_starts),
    )


def search_shard(texts: pa.Array, block: BenchmarkBlock) -> pa.StructArray:
    """Match each text against the block, returning its word count, matched spans, item ids and longest match."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    symbols, word_idx = _encode_shard(words, block)
    prefix_ranks = compute_prefix_ranks(np.concatenate([symbols, block.symbols]))
    shard_index = SuffixArray(prefix_ranks, np.arange(len(symbols)))
    queries = len(symbols) + np.arange(len(block.symbols))
    matched_idx = np.flatnonzero(
        shard_index.longest_matches(queries)[0] >= block.window
    )

    # Suffixes that start with the same window have the same occurrences, so deduplicate their ranges.
    match_ranges = np.stack(
        [
            *shard_index.occurrences(queries[matched_idx], block.window[matched_idx]),
            block.window[matched_idx],
        ]
    )
    (lo, hi, window_sizes), suffix_to_window = np.unique(
        match_ranges, axis=1, return_inverse=True
    )
    hits = shard_index.suffixes[concat_ranges(lo, hi - lo)]
    window_idx = np.repeat(np.arange(len(lo)), hi - lo)
    starts = word_idx[hits]
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1

    window_docs = (
        pa.table({"window": window_idx, "document": doc_idx})
        .group_by(["window", "document"])
        .aggregate([])
    )
    window_items = pa.table(
        {"window": suffix_to_window.ravel(), "item": block.item[matched_idx]}
    )
    doc_item_pairs = window_docs.join(
        window_items.group_by(["window", "item"]).aggregate([]),
        "window",
        use_threads=False,
    )
    doc_item_pairs = sorted_distinct(
        doc_item_pairs["document"].to_numpy() << 32 | doc_item_pairs["item"].to_numpy()
    )
    item_offsets = np.searchsorted(doc_item_pairs >> 32, np.arange(len(texts) + 1))

    match_lengths, benchmark_pos = SuffixArray(prefix_ranks, queries).longest_matches(
        hits
    )
    best_idx = np.lexsort((starts, -match_lengths, doc_idx))
    best_idx = best_idx[run_start_mask(doc_idx[best_idx])]
    benchmark_pos = benchmark_pos[best_idx] - len(symbols)
    longest = struct_array(
        words=match_lengths[best_idx],
        start=starts[best_idx] - words.offsets[doc_idx[best_idx]],
        item_id=block.item_ids.take(block.item[benchmark_pos]),
        item_start=benchmark_pos - block.offsets[block.item[benchmark_pos]],
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        spans=_merge_spans(starts, starts + window_sizes[window_idx], words.offsets),
        item_ids=list_array(
            item_offsets, block.item_ids.take(doc_item_pairs.astype(np.int32))
        ),
        longest=longest.take(
            pc.index_in(np.arange(len(texts)), pa.array(doc_idx[best_idx]))
        ),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of at most ``block_bytes``, not counting each block's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_blocks = 1
    while True:
        bucket = hash_bucket(num_blocks, "item_id", "text")
        block_sizes = items.groupBy(bucket).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_block_bytes = block_sizes.agg(F.max("load")).first()[0] or 0
        if largest_block_bytes <= block_bytes:
            break
        num_blocks = num_blocks * largest_block_bytes // block_bytes + 1
    for block_id in range(num_blocks):
        yield items.where(bucket == block_id).toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _findings_by_block(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[Column]:
    """Return one column per benchmark block, holding the matches between a row's ``text`` and that block."""
    spark = benchmark.sparkSession

    def build_findings_column(items: pa.Table) -> Column:
        get_block = cache_per_worker(spark, BenchmarkBlock, items, window)
        return make_text_udf(
            spark,
            lambda texts: search_shard(texts, get_block()),
            _FINDINGS_SCHEMA,
            SHARD_BYTES,
        )(sanitized_text())

    return [
        build_findings_column(items)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def make_state(word_count: Column, end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), end.cast("long").alias("end")
        )

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return make_state(acc.words + end - F.greatest(acc.end, span.start), end)

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), add_span).words


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Returns ``doc_id``, its row key ``document``, ``n_words``, ``n_hit`` (the number of words covered
    by any match), the matched ``spans`` (zero-based word offsets, end exclusive), the ``item_ids``
    as sorted strings, and the ``longest`` match with its length and position in both texts, or null
    if there is none. Ties for the longest match are broken arbitrarily.

    Null and empty texts have no words, in either input. An item with a null id still counts as
    contamination but is not listed, and duplicate ids are listed once. Rows with the same id and
    text produce one result row, and other columns are ignored. A benchmark larger than
    ``block_bytes`` takes one pass per block.
    """

    def collect_distinct(field: str) -> Column:
        return F.sort_array(
            F.array_compact(
                F.array_distinct(F.flatten(F.collect_set(f"found.{field}")))
            )
        ).alias(field)

    findings_cols = _findings_by_block(benchmark, window, block_bytes)
    block_findings = union_all(
        docs.select(row_key().alias("document"), findings.alias("found"))
        for findings in findings_cols
    )
    merged = block_findings.groupBy("document").agg(
        F.max("found.n_words").alias("n_words"),
        collect_distinct("spans"),
        collect_distinct("item_ids"),
        F.max("found.longest").alias("longest"),
    )
    return merged.select(
        "document.doc_id", "*", _count_covered_words(F.col("spans")).alias("n_hit")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, preserving columns and duplicates.

    The first benchmark block is applied as a filter, with no shuffle however many rows are dropped.
    Each remaining block finds its matches in a separate pass, so a task needs only one Python worker.
    """
    first_predicate, *other_predicates = (
        F.size(findings.spans) > 0
        for findings in _findings_by_block(benchmark, window, block_bytes)
    )
    if other_predicates:
        contaminated_keys = union_all(
            docs.where(predicate).select(row_key().alias("document"))
            for predicate in other_predicates
        )
        docs = select_documents(docs, contaminated_keys, "left_anti")
    return docs.where(~first_predicate)


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and summarize the matching items."""
    findings = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull("longest.words").alias("longest_match"),
    )
