"""Character n-gram language models stored as sorted hash arrays, with batched cross-entropy scoring."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ticscope.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    unpack_bytes,
)

SPACE = ord(" ")
GRAMS_PER_PASS = 1 << 20
# Unigrams back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16

# Sorted n-gram hashes, their discounted probabilities, and their backoff weights when used as contexts.
NgramTable = tuple[np.ndarray, np.ndarray, np.ndarray]


@cache
def folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


def iter_distinct_ngrams(
    texts: pa.Array, folding: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extract the n-gram ending at each character of the normalized texts, in chunks of bounded size.

    Yields the distinct n-grams, each character's index into them, and the text offsets within the
    chunk. Each text is left-padded with spaces, and each word is followed by exactly one space.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " ", ""
    )
    data = unpack_bytes(terminated)[0].tobytes()
    codes = folding[np.frombuffer(data.decode().encode("utf-32-le"), "<u4")]
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = lengths_to_offsets(
        row_sums(keep_mask, lengths_to_offsets(pc.utf8_length(terminated).to_numpy()))
    )
    padded = np.insert(codes[keep_mask], np.repeat(offsets[:-1], order - 1), SPACE)
    for chunk_start in range(0, offsets[-1], GRAMS_PER_PASS):
        bounds = offsets.clip(chunk_start, chunk_start + GRAMS_PER_PASS)
        starts = concat_ranges(
            bounds[:-1] + (order - 1) * np.arange(len(texts)), np.diff(bounds)
        )
        windows = sliding_window_view(padded, order)[starts[0] : starts[-1] + 1]
        starts -= starts[0]
        encoded = pa.array(hash_ngrams(windows)[starts]).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        distinct_starts = np.empty(len(encoded.dictionary), np.intp)
        distinct_starts[ngram_indices] = starts
        yield windows[distinct_starts], ngram_indices, bounds - chunk_start


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def iter_ngram_probabilities(
    tables: list[NgramTable], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the interpolated probability of each n-gram's last character given its context."""
    hashes_by_order = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (ngrams[:, -order:], ngrams[:, -order:-1])
        ]
        for order in range(1, ngrams.shape[1] + 1)
    ]
    for keys, discounted_probs, backoff_weights in tables:
        probability = 1 / ALPHABET_SIZE
        for (ngram_hashes, ngram_indices), (
            context_hashes,
            context_indices,
        ) in hashes_by_order:
            backoff_prob = (
                _look_up(keys, backoff_weights, context_hashes, 1.0)[context_indices]
                * probability
            )
            probability = (
                _look_up(keys, discounted_probs, ngram_hashes, 0.0)[ngram_indices]
                + backoff_prob
            )
        yield probability


def compute_cross_entropies(
    texts: pa.Array, tables: list[NgramTable], folding: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (rows) and model (columns), and the normalized text lengths."""
    bits = np.zeros((len(tables), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, ngram_indices, offsets in iter_distinct_ngrams(texts, folding, order):
        lengths += np.diff(offsets)
        for model_bits, probability in zip(
            bits, iter_ngram_probabilities(tables, ngrams)
        ):
            model_bits -= row_sums(np.log2(probability)[ngram_indices], offsets)
    return (bits / np.maximum(lengths, 1)).T, lengths
