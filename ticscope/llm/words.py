"""Vectorised tokenisation and word hashing for text batches, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ticscope.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    mix64,
    unpack_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A flat array of the words of all texts in order, with offsets delimiting each text."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray


def is_any_of(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ASCII ``separators`` and lowercase A-Z. A null text yields no words."""
    data, text_offsets = unpack_bytes(texts)
    data = data.tobytes()
    in_word = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    values = pack_bytes(
        data.translate(_LOWER_CASE, separators), lengths_to_offsets(ends - starts + 1)
    )
    return Words(values, np.searchsorted(starts, text_offsets))


def pack_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each slice of ``data`` into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    data, offsets = unpack_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = (
        pack_uint64_prefixes(data, starts, lengths)
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_word_ids = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
    tail_chunks = pack_uint64_prefixes(
        data, starts[word_ids] + chunk_offsets, lengths[word_ids] - chunk_offsets
    )
    hashes[long_word_ids] += row_sums(
        mix64(tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_chunks),
    )
    return mix64(hashes)
