"""Chosen Path set similarity search, based on Christiani, Pagh and Sivertsen (2018).

Each set is embedded as a fixed number of MinHash tokens. A run starts with all sets in one
bucket. Each bucket samples ``1 / threshold`` token positions on average and, for each position,
partitions its sets by the token value there. A similar pair is therefore expected to share at least
one child bucket, while a dissimilar pair separates quickly. Small buckets are compared by brute
force and large ones are split again. Enough runs execute in parallel to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticscope.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_chunks,
    mix64,
    unpack_lists,
)
from ticscope.llm.shingles import SKETCH_TOKENS, sketches_to_matrix
from ticscope.operators.kernels import label_components
from ticscope.operators.relational import join_aggregated, union_all
from ticscope.session import materialize

# A pair is discarded once its sketch similarity is more than this many standard errors below the threshold.
SKETCH_STD_ERRORS = 4
PATHS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for finding pairs whose Jaccard similarity is at least ``threshold``.

    Bucket sizes are checked after every ``splits_per_pass`` splits, at most ``passes`` times. Buckets
    with up to ``bucket_limit`` sets are compared pairwise. ``recall`` is the probability of finding a
    pair that is exactly at the threshold and reaches the maximum depth; other matches have higher recall.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 256
    splits_per_pass: int = 4
    passes: int = 3

    @property
    def min_shared_tokens(self) -> int:
        expected = SKETCH_TOKENS * self.threshold
        return math.floor(
            expected - SKETCH_STD_ERRORS * math.sqrt(expected * (1 - self.threshold))
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs to reach ``recall``, given the extinction probability of a pair's shared paths."""
        n_shared = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_TOKENS, n) for n in n_shared], float
        )
        pmf = (
            binomial_coeffs
            * self.threshold**n_shared
            * (1 - self.threshold) ** n_shared[::-1]
        )
        min_children, fraction = divmod(1 / self.threshold, 1)
        survival_prob = (n_shared >= max(1, self.min_shared_tokens)).astype(float)
        # All pairs share a run's first split, so assume it produces no extra child.
        for extra_child_prob in [fraction] * (
            self.splits_per_pass * self.passes - 1
        ) + [0]:
            miss_prob = 1 - survival_prob * n_shared / SKETCH_TOKENS
            survival_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob * (1 - miss_prob)
            )
        if pmf @ (survival_prob > 0) <= self.recall:
            raise ValueError(
                f"Sketches of {SKETCH_TOKENS} tokens cannot reach a recall of {self.recall}."
            )
        return next(
            n_runs
            for n_runs in count(1)
            if pmf @ (1 - (1 - survival_prob) ** n_runs) >= self.recall
        )

    def split(self, sketches: pa.Array, buckets: pa.ListArray) -> pa.ListArray:
        """Return each set's buckets after one more pass of splits. A bucket id is the hash of its path."""
        tokens, (paths, offsets) = sketches_to_matrix(sketches), unpack_lists(buckets)
        paths = paths.view(np.uint64)
        rows = offsets_to_row_indices(offsets)
        for _ in range(self.splits_per_pass):
            fanout = (
                1 / self.threshold + mix64(paths + GOLDEN_RATIO_64) / 2.0**64
            ).astype(np.int64)
            child_ids = concat_ranges(np.full_like(fanout, 2), fanout).view(np.uint64)
            hashes = mix64(np.repeat(paths, fanout) + child_ids * GOLDEN_RATIO_64)
            rows = np.repeat(rows, fanout)
            paths = mix64(
                hashes
                + tokens[rows, (hashes % np.uint64(SKETCH_TOKENS)).view(np.int64)]
            )
        return list_array(
            np.searchsorted(rows, np.arange(len(tokens) + 1)), paths.view(np.int64)
        )

    def compare(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Compare sets pairwise within each bucket and return a minimal set of edges connecting similar sets.

        ``members`` must contain complete buckets, sorted by ``path``.
        """
        paths = members["path"].to_numpy()
        tokens = sketches_to_matrix(members["sketch"])
        nodes, node_index = np.unique(members["node"].to_numpy(), return_inverse=True)
        root = np.arange(len(nodes))
        left = np.arange(len(paths))
        bucket_end = np.searchsorted(paths, paths, "right")
        for offset in range(1, (bucket_end - left).max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            unlinked = left[root[node_index[left]] != root[node_index[left + offset]]]
            matches = unlinked[
                np.count_nonzero(tokens[unlinked] == tokens[unlinked + offset], axis=1)
                >= self.min_shared_tokens
            ]
            root = label_components(
                len(nodes),
                root[node_index[matches]],
                root[node_index[matches + offset]],
            )[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch({"a": nodes[root[non_roots]], "b": nodes[non_roots]})


def find_candidate_edges(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return edges ``a``-``b`` connecting every similar pair found in materialized ``node`` and ``sketch`` rows.

    All sets in a bucket that is still oversized at the maximum depth are connected, so hot buckets
    are never dropped. The edges can therefore include false positives.
    """

    def split_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for sketches, buckets in batches:
            for rows in iter_row_chunks(buckets.offsets.to_numpy(), PATHS_PER_CHUNK):
                yield config.split(sketches[rows], buckets[rows])

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            members = pa.concat_batches([*carryover, batch])
            paths = members["path"].to_numpy()
            last_bucket_start = int(np.searchsorted(paths, paths[-1]))
            carryover = [members[last_bucket_start:]]
            yield config.compare(members[:last_bucket_start])
        yield from map(config.compare, carryover)

    def extend_paths(buckets: Column) -> Column:
        return F.arrow_udf(split_buckets, "array<long>")("sketch", buckets).alias(
            "paths"
        )

    sketches = sets.select("node", "sketch")
    is_oversized = F.col("size") > config.bucket_limit
    frontier = sketches.select(
        "node", extend_paths(F.sequence(F.lit(1).cast("long"), F.lit(config.runs)))
    )
    small_buckets = []
    for _ in range(config.passes):
        members = materialize(frontier).select("node", F.explode("paths").alias("path"))
        bucket_stats = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("least")
        )
        assignments = materialize(
            join_aggregated(members, bucket_stats.where("size > 1"), ["path"])
        )
        small_buckets.append(assignments.where(~is_oversized).select("node", "path"))
        if assignments.where(is_oversized).isEmpty():
            break
        oversized_paths = (
            assignments.where(is_oversized)
            .groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
        )
        frontier = oversized_paths.join(sketches, "node").select(
            "node", extend_paths(F.col("paths"))
        )

    candidates = (
        union_all(small_buckets)
        .join(sketches, "node")
        .repartition("path")
        .sortWithinPartitions("path", "node")
    )
    oversized_edges = assignments.where(is_oversized).select(
        F.col("least").alias("a"), F.col("node").alias("b")
    )
    return candidates.mapInArrow(compare_buckets, "a long, b long").unionByName(
        oversized_edges
    )
