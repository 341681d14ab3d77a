"""Count exact Jaccard similarity links within groups of candidate texts, without enumerating pairs.

Each text is reduced to its symmetric difference ``D`` from its group's consensus shingles. For the
threshold ``p / q``, define the slack of a set ``A`` as ``(q - p) |A| - (q + p) |D|``. Two sets reach
the threshold if and only if the sum of their slacks plus ``2 (q + p)`` times the overlap of their
differences is non-negative. The *core* of a group, the texts with non-negative slack, is therefore
a clique and needs no comparisons. Only pairs with a non-core text are compared, in tiles of bounded
size. In groups with many non-core texts, an exact prefix filter prunes the tiles each text is sent to.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_chunks,
    unpack_lists,
)
from ticscope.llm.prefix_filter import find_candidate_blocks
from ticscope.llm.shingles import sets_to_list_array, shingle_sets
from ticscope.llm.tasks import map_text_batches, iter_text_slices
from ticscope.operators.kernels import label_components
from ticscope.operators.relational import join_aggregated
from ticscope.session import materialize

CONSENSUS_SAMPLE_SIZE = 7
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 19
SHINGLES_PER_MATMUL = 2048
# Counting one shingle co-occurrence directly costs as much as this many cells of a matrix product.
CELLS_PER_COOCCURRENCE = 1024
COOCCURRENCES_PER_CHUNK = 1 << 20
# Up to this many non-core blocks, exhaustive comparison is cheaper than prefix filtering. The links are the same.
UNFILTERED_BLOCKS = 8


def _differences(
    members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Replace each member's ``text`` with its ``difference`` and ``slack``.

    The consensus shingles are a majority vote over a sample of the group. They affect performance, not the links.
    """

    def compute_consensus(samples: pa.Array) -> pa.Array:
        def find_majority_shingles(texts: pa.Array) -> np.ndarray:
            shingles, counts = np.unique(
                np.concatenate(shingle_sets(texts, shingle_words)), return_counts=True
            )
            return shingles[2 * counts > len(texts)]

        return sets_to_list_array(
            find_majority_shingles(sample.values) for sample in samples
        )

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        p, q = threshold.as_integer_ratio()
        for batch in batches:
            for rows in map(batch.__getitem__, iter_text_slices(batch["text"])):
                sets = shingle_sets(rows["text"], shingle_words)
                consensus_sets = (
                    shingles.values.to_numpy().view(np.uint64)
                    for shingles in rows["common"]
                )
                differences = [
                    np.setxor1d(shingles, consensus, assume_unique=True)
                    for shingles, consensus in zip(sets, consensus_sets)
                ]
                slack = [
                    (q - p) * len(shingles) - (q + p) * len(difference)
                    for shingles, difference in zip(sets, differences)
                ]
                metadata = rows.select(["group", "node", "copies"])
                yield metadata.append_column("slack", pa.array(slack)).append_column(
                    "difference", sets_to_list_array(differences)
                )

    row_num = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("node"))
    )
    sampled_members = members.withColumn("place", row_num).where(
        F.col("place") <= CONSENSUS_SAMPLE_SIZE
    )
    group_samples = sampled_members.groupBy("group").agg(
        F.collect_list("text").alias("texts")
    )
    group_consensus = group_samples.select(
        "group", F.arrow_udf(compute_consensus, "array<long>")("texts").alias("common")
    )
    output_schema = (
        "group string, node long, copies long, slack long, difference array<long>"
    )
    return map_text_batches(
        join_aggregated(members, group_consensus, ["group"]),
        compute_differences,
        output_schema,
    )


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Elements shared by many pairs are counted by matrix multiplication, and the rest pair by pair.
    """
    (left_values, left_offsets), (right_values, right_offsets) = unpack_lists(
        left
    ), unpack_lists(right)
    unique_values, codes = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_values)])
    left_rows = offsets_to_row_indices(left_offsets)
    right_rows = offsets_to_row_indices(right_offsets)
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(unique_values))
        for side_codes in (left_codes, right_codes)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_frequent = left_counts * right_counts > max(
        1, overlaps.size // CELLS_PER_COOCCURRENCE
    )

    postings = right_rows[np.argsort(right_codes)]
    posting_offsets = lengths_to_offsets(right_counts)
    match_counts = np.where(is_frequent, 0, right_counts)[left_codes]
    for chunk in iter_row_chunks(
        lengths_to_offsets(match_counts), COOCCURRENCES_PER_CHUNK
    ):
        matched_rows = postings[
            concat_ranges(posting_offsets[left_codes[chunk]], match_counts[chunk])
        ]
        np.add.at(
            overlaps.reshape(-1),
            np.repeat(left_rows[chunk] * len(right), match_counts[chunk])
            + matched_rows,
            1,
        )

    code_to_column = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)

    def build_incidence_matrix(
        side_codes: np.ndarray, rows: np.ndarray, num_sets: int, start_col: int
    ) -> np.ndarray:
        width = min(SHINGLES_PER_MATMUL, is_frequent.sum() - start_col)
        columns = code_to_column[side_codes] - start_col
        in_range = (columns >= 0) & (columns < width)
        matrix = np.zeros((num_sets, width), np.float32)
        matrix[rows[in_range], columns[in_range]] = 1
        return matrix

    for start_col in range(0, is_frequent.sum(), SHINGLES_PER_MATMUL):
        left_matrix = build_incidence_matrix(
            left_codes, left_rows, len(left), start_col
        )
        overlaps += (
            left_matrix
            @ build_incidence_matrix(right_codes, right_rows, len(right), start_col).T
        ).astype(np.int64)
    return overlaps


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the texts in the tile's ``low`` block with those in its ``high`` block, which may be the same block."""
    block_ids, slack, copies, nodes = (
        tile[name].to_numpy() for name in ("block", "slack", "copies", "node")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    differences = tile["difference"].combine_chunks()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    overlaps = count_overlaps(differences.take(left), differences.take(right))
    adjacency = (
        slack[left, None]
        + slack[right]
        + 2 * sum(threshold.as_integer_ratio()) * overlaps
        >= 0
    )
    if low == high:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    src_idx, dst_idx = adjacency.nonzero()
    roots = nodes[label_components(len(nodes), left[src_idx], right[dst_idx])]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _in_core() -> Column:
    return F.col("slack") >= 0


def _compute_group_stats(differences: DataFrame, block_texts: int) -> DataFrame:
    """Compute each group's total core copies, minimum core node, and numbers of core and non-core blocks."""

    def count_blocks(condition: Column) -> Column:
        num_shingles = F.sum(F.when(condition, F.size("difference")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_texts, num_shingles / BLOCK_SHINGLES
            )
        )

    return differences.groupBy("group").agg(
        F.sum(F.when(_in_core(), F.col("copies"))).alias("core_copies"),
        F.min(F.when(_in_core(), F.col("node"))).alias("root"),
        count_blocks(~_in_core()).alias("outer_blocks"),
        count_blocks(_in_core()).alias("core_blocks"),
    )


class CandidateGroups:
    """Groups of candidate texts, built from materialized ``members`` with ``group``, ``node``, ``text`` and ``copies``."""

    def __init__(
        self,
        members: DataFrame,
        shingle_words: int,
        threshold: float,
        block_texts: int = BLOCK_TEXTS,
    ):
        self._members = members
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator()
        self._differences = materialize(
            _differences(members, shingle_words, self._threshold)
        )
        self._groups = materialize(_compute_group_stats(self._differences, block_texts))

    def visits(self) -> DataFrame:
        """Return each text's difference and ``block``, replicated for every ``partner`` block it is compared with."""
        outer_blocks = F.col("outer_blocks")
        core_blocks = F.col("core_blocks")
        in_core = _in_core()
        # Non-core blocks are numbered first and pair with every block. Core blocks pair only with non-core blocks.
        block_id = F.when(
            in_core, outer_blocks + hash_bucket(core_blocks, "node")
        ).otherwise(hash_bucket(outer_blocks, "node"))
        all_partners = F.sequence(
            F.lit(0).cast("long"),
            F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
        )

        def assign_blocks(groups: DataFrame) -> DataFrame:
            return self._differences.join(groups, "group").withColumn("block", block_id)

        small_groups = self._groups.where(outer_blocks.between(1, UNFILTERED_BLOCKS))
        large_groups = self._groups.where(outer_blocks > UNFILTERED_BLOCKS)
        assignments = assign_blocks(small_groups).withColumn(
            "partner", F.explode(all_partners)
        )
        if not large_groups.isEmpty():
            texts = self._members.join(
                assign_blocks(large_groups).select(
                    "node", "block", in_core.alias("in_core")
                ),
                "node",
            )
            partners = find_candidate_blocks(
                texts, self._shingle_words, self._threshold
            )
            assignments = assignments.unionByName(
                assign_blocks(large_groups).join(partners, "node")
            )
        return assignments.select(*self._differences.columns, "block", "partner")

    def links(self) -> DataFrame:
        """Return ``node``, ``links`` and ``root``, possibly with multiple rows per node.

        A node's ``links`` sum to the total copies of all other texts similar to it. The node-to-root
        edges have the same connected components as the full similarity graph.
        """
        threshold = self._threshold
        core_members = self._differences.where(_in_core()).join(self._groups, "group")
        core_links = core_members.select(
            "node", (F.col("core_copies") - F.col("copies")).alias("links"), "root"
        )
        tiles = (
            self.visits()
            .withColumns(
                {
                    "low": F.least("block", "partner"),
                    "high": F.greatest("block", "partner"),
                }
            )
            # Grouping by the three columns would let Spark reuse the join's partitioning, putting a whole group in one task.
            .withColumn("tile", F.concat_ws(" ", "group", "low", "high"))
            .groupBy("tile")
        )
        tile_links = tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold), "node long, links long, root long"
        )
        return core_links.unionByName(tile_links)
