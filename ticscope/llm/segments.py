"""Cache tokenization results to avoid re-encoding repeated text segments.

Tokens never depend on text across certain boundaries, such as whitespace between words. Texts are
split at those boundaries, and only segments missing from the worker's cache are tokenized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ticscope.llm.arrays import (
    list_array,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    mix64,
    unpack_bytes,
    unpack_lists,
)
from ticscope.llm.words import pack_uint64_prefixes

# Each slot takes 48 bytes including its share of the id buffer, or about 100 MB in total per worker.
CACHE_SLOTS = 1 << 21
IDS_PER_SLOT = 4
MAX_CACHED_SEGMENT_BYTES = 23

ID_LIST_TYPE = pa.list_(pa.int32())


def interleave(
    mask: np.ndarray, if_true: pa.ListArray, if_false: pa.ListArray
) -> pa.ListArray:
    """Merge the results for rows split by ``mask`` back into the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


class SegmentCache:
    """Fixed-size, direct-mapped cache of token ids for short segments. A collision evicts the existing entry.

    Each entry is four integers: three for the segment's bytes and length, and one for the location
    of its ids in the id buffer. The cache is cleared when that buffer is full.
    """

    def __init__(self, num_slots: int):
        self._entries = np.zeros((num_slots, 4), np.uint64)
        self._ids = np.zeros(num_slots * IDS_PER_SLOT, np.int32)
        self._used = 0

    def fetch(
        self, segments: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for distinct, non-empty ``segments``, calling ``encode`` on cache misses."""
        data, offsets = unpack_bytes(segments)
        starts, ends = offsets[:-1], offsets[1:]
        cacheable = ends - starts <= MAX_CACHED_SEGMENT_BYTES
        key = [
            pack_uint64_prefixes(data, pos, ends - pos)
            for pos in (np.minimum(starts + skip, ends) for skip in (0, 8, 16))
        ]
        key[2] |= (ends - starts).view(np.uint64) << np.uint64(56)
        slots = (
            mix64(key[0] ^ mix64(key[1] ^ mix64(key[2])))
            % np.uint64(len(self._entries))
        ).view(np.int64)
        *cached_key, locations = self._entries.take(slots, axis=0).T
        hit = (
            cacheable
            & (cached_key[0] == key[0])
            & (cached_key[1] == key[1])
            & (cached_key[2] == key[2])
        )
        id_starts, id_counts = np.divmod(locations[hit].view(np.int64), 1 << 32)
        cached = list_array(
            lengths_to_offsets(id_counts),
            self._ids[concat_ranges(id_starts, id_counts)],
        )
        encoded = encode(segments.filter(~hit))
        self._store(
            slots[cacheable & ~hit],
            [part[cacheable & ~hit] for part in key],
            encoded.filter(cacheable[~hit]),
        )
        return interleave(hit, cached, encoded)

    def _store(
        self, slots: np.ndarray, key: list[np.ndarray], encoded: pa.ListArray
    ) -> None:
        ids, offsets = unpack_lists(encoded)
        if self._used + len(ids) > len(self._ids):
            self._entries[:], self._used = 0, 0
            return
        self._ids[self._used : self._used + len(ids)] = ids
        locations = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._entries[slots] = np.column_stack([*key, locations.view(np.uint64)])
        self._used += len(ids)


class SegmentEncoder:
    """Encode texts as lists of token ids, treating null text as empty.

    ``find_boundaries`` marks the bytes before which a text can be split without changing its tokens.
    ``encode`` returns the 32-bit token ids for each segment in an array.
    """

    def __init__(
        self,
        find_boundaries: Callable[[bytes], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
        num_slots: int = CACHE_SLOTS,
    ):
        self._safe_cuts = find_boundaries
        self._encode = encode
        self._cache = SegmentCache(num_slots)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = unpack_bytes(texts)
        boundaries = np.append(self._safe_cuts(data.tobytes()), True)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = pack_bytes(data, boundaries).dictionary_encode()
        ids, offsets = unpack_lists(
            self._cache.fetch(segments.dictionary.view(pa.large_string()), self._encode)
        )
        # Arrow's ``take`` is much faster on binary arrays than on list arrays.
        ids, offsets = unpack_bytes(pack_bytes(ids, 4 * offsets).take(segments.indices))
        return list_array(
            offsets[np.searchsorted(boundaries, text_offsets)] // 4, ids.view(np.int32)
        )
