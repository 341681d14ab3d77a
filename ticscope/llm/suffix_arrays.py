"""Suffix arrays over word id sequences, with prefix-doubling construction and vectorized search."""

from __future__ import annotations

import numpy as np

from ticscope.llm.arrays import run_start_mask

SEPARATOR = -1


def compute_prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Return rank arrays where level ``k`` ranks all positions by their next ``2 ** k`` symbols.

    The last level has no ties. The sequence must end with ``SEPARATOR``, which never matches any
    symbol, including another separator. Each level sorts only the positions that are still tied.
    """
    size = len(symbols)
    tied = np.arange(size)
    rank = np.zeros(size, np.int32)
    levels = []
    keys = np.where(symbols == SEPARATOR, -1 - tied, symbols)
    while len(tied):
        order = np.argsort(keys)
        tied, is_start, idx = (
            tied[order],
            run_start_mask(keys[order]),
            np.arange(len(tied)),
        )
        old_rank = rank[tied]
        rank = rank.copy()
        rank[tied] = (
            old_rank
            + np.maximum.accumulate(idx * is_start)
            - np.maximum.accumulate(idx * run_start_mask(old_rank))
        )
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        keys = rank[tied].astype(np.int64) * size + rank[tied + (1 << len(levels))]
        levels.append(rank)
    return levels


class SuffixArray:
    """Suffix array over one part of a ranked sequence, queried with suffixes from another part.

    Both parts share the same ranks, so comparing two suffixes is O(1) regardless of common prefix length.
    """

    def __init__(self, levels: list[np.ndarray], positions: np.ndarray):
        self._levels = levels
        self.suffixes = positions[np.argsort(levels[-1][positions])]
        self._ranks = levels[-1][self.suffixes]

    def longest_matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one indexed position of the longest prefix match for each query suffix."""
        insert_idx = np.searchsorted(self._ranks, self._levels[-1][queries])
        left, right = (
            self.suffixes.take(neighbor, mode="clip")
            for neighbor in (insert_idx - 1, insert_idx)
        )
        left_lcp = self._agreement(queries, left)
        right_lcp = self._agreement(queries, right)
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp >= right_lcp, left, right
        )

    def occurrences(
        self, queries: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the range in ``suffixes`` matching each query's first ``lengths`` symbols."""
        insert_idx = np.searchsorted(self._ranks, self._levels[-1][queries])

        def binary_search(
            is_match: bool, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            while (active := low < high).any():
                mid = (low + high) // 2
                go_left = (
                    self._agreement(queries, self.suffixes.take(mid, mode="clip"))
                    >= lengths
                ) == is_match
                low = np.where(active & ~go_left, mid + 1, low)
                high = np.where(go_left, mid, high)
            return low

        ends = np.full_like(insert_idx, len(self.suffixes))
        return binary_search(
            True, np.zeros_like(insert_idx), insert_idx
        ), binary_search(False, insert_idx, ends)

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffixes. The positions must differ."""
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._levels))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length
