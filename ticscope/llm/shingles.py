"""Build shingle sets (hashed word n-grams) and their MinHash sketches from text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from ticscope.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    mix64,
    sorted_distinct,
    unpack_bytes,
)
from ticscope.llm.words import WHITE_SPACE, hash_words, split_words

SKETCH_TOKENS = 128
# Small enough to keep a chunk's shingles in the CPU cache across all hash functions.
SKETCH_CHUNK_BYTES = 1 << 19


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``size``-word shingles and per-text offsets. A shorter text forms one shingle."""
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    padded = np.insert(
        hash_words(words.values), np.repeat(words.offsets[1:], size - 1), 0
    )
    rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    starts = concat_ranges(
        words.offsets[:-1] + (size - 1) * np.arange(len(texts)), shingle_counts
    )
    return mix64(rolling_hashes[starts]), lengths_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    shingles, offsets = hash_shingles(texts, size)
    return [sorted_distinct(hashes) for hashes in np.split(shingles, offsets[1:-1])]


def sets_to_list_array(sets: Iterable[np.ndarray]) -> pa.ListArray:
    sets = list(sets)
    return list_array(
        lengths_to_offsets([len(hashes) for hashes in sets]),
        np.concatenate(sets).view(np.int64),
    )


def shingle_lists(texts: pa.Array, size: int) -> pa.ListArray:
    return sets_to_list_array(shingle_sets(texts, size))


def sketch_texts(texts: pa.Array, size: int) -> pa.Array:
    """Return a MinHash sketch of ``SKETCH_TOKENS`` 16-bit values per text, or empty bytes if it has no words.

    The probability that two sketches match at a given position approximates the texts' Jaccard similarity.
    """
    shingles, offsets = hash_shingles(texts, size)
    shingles = shingles.astype(np.uint32)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(shingles)
    sketches = np.empty((len(starts), SKETCH_TOKENS), "<u2")
    for i, multiplier in enumerate(
        mix64(np.arange(SKETCH_TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        sketches[:, i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return pack_bytes(
        sketches.tobytes(), lengths_to_offsets(has_words * 2 * SKETCH_TOKENS)
    ).cast(pa.binary())


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert non-empty sketches to a matrix with one sketch per row."""
    return unpack_bytes(sketches)[0].view("<u2").reshape(-1, SKETCH_TOKENS)
