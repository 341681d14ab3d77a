"""Compress a block of token ids with an adaptive context-mixing range coder.

The probability of an id is a weighted sum of three predictions: its running frequency (order 0),
and the ids predicted from the previous id (order 1) and the previous two ids (order 2). The weights
are learned online, separately for each combination of context confidence levels. The model resets
for every block and uses only integers, so blocks decode independently and identically on any machine.

A block is split into lanes of consecutive ids. Each lane has its own coder. All lanes advance in
lockstep and update a shared model, which lets NumPy encode thousands of ids per operation.

Layout, in little-endian 32-bit words: magic number, id count, vocabulary size, CRC-32 of the ids,
word count of each lane, lane data, and CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from ticscope.llm.arrays import lengths_to_offsets, concat_ranges

MAGIC = b"TRC1"
LANE_IDS = 1024
MAX_VOCABULARY = 1 << 18

_HEADER_FORMAT = "<4sIII"
_WEIGHT_BITS = 8
_PAIR_BITS = 17
_PAIR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A state combines each context's confidence (0 to 3) with whether the two predictions agree.
_STATES = 4 * 4 * 2
_STEPS_PER_REWEIGHTING = 8
_STEPS_PER_RECOUNT = 256
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


class ContextMixer:
    """Adaptive model of each lane's next-id distribution, as integer intervals out of ``2 ** bits``.

    Call ``predict`` and then ``observe`` at each step. When decoding, call ``locate`` in between.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._scale_bits = (vocab_size - 1).bit_length() + 4
        self.bits = np.uint64(self._scale_bits + _WEIGHT_BITS)
        self._step = 0
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._rescale_counts()
        # Each slot stores predicted_id * 4 + confidence. Order-2 slots come first, then order-1 slots.
        self._slots = np.zeros((1 << _PAIR_BITS) + vocab_size, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.intp)
        self._last_hash = np.zeros(num_lanes, np.uint32)
        self._credit = np.zeros((3, _STATES), np.int64)
        self._weights = np.ones((2, _STATES), np.int32)

    def predict(self) -> None:
        self._held = self._slots.take(self._contexts)
        self._guesses, self._confidence = self._held >> 2, self._held & 3
        same_prediction = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + same_prediction
        ).astype(np.intp)
        weights = self._weights.take(self._state, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonus = weights << self._scale_bits

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``. A predicted id's interval starts with its bonus."""
        bonus_starts = self._below.take(self._guesses) * self._base_weight
        first_is_greater = self._guesses[0] > self._guesses[1]
        bonus_starts[0] += self._bonus[1] * first_is_greater
        bonus_starts[1] += self._bonus[0] * ~first_is_greater
        bonus_offsets = np.minimum(
            np.maximum(points, bonus_starts) - bonus_starts, self._bonus
        )
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        return self._id_at.take(
            (points - bonus_offsets[0] - bonus_offsets[1]) // self._base_weight,
            mode="clip",
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each id, and update the model."""
        indices = ids.astype(np.intp)
        is_hit = ids == self._guesses
        bonus_offsets = self._bonus * (ids > self._guesses)
        bonus_widths = self._bonus * is_hit
        base_width = self._shares.take(indices) * self._base_weight
        start = (
            self._below.take(indices) * self._base_weight
            + bonus_offsets[0]
            + bonus_offsets[1]
        )
        width = base_width + bonus_widths[0] + bonus_widths[1]

        self._step += 1
        self._revise_guesses(ids, is_hit)
        if self._step % _STEPS_PER_REWEIGHTING == 0:
            self._reweight(np.vstack([bonus_widths, base_width]), width)
        self._uncounted.append(indices)
        if self._step.bit_count() == 1 or self._step % _STEPS_PER_RECOUNT == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._rescale_counts()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _revise_guesses(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss; a miss at zero confidence replaces the prediction."""
        updated = self._held + (
            (is_hit & (self._confidence < 3)).view(np.int8) - (~is_hit).view(np.int8)
        )
        updated += (ids * 4 - updated) * (~is_hit & (self._confidence == 0))
        # When several lanes share a context, the last write wins.
        self._slots[self._contexts.ravel()] = updated.ravel()
        unsigned_ids = ids.view(np.uint32)
        self._contexts[0] = ids + (1 << _PAIR_BITS)
        self._contexts[1] = (
            self._last_hash + unsigned_ids
        ) * _PAIR_HASH_MULTIPLIER >> (32 - _PAIR_BITS)
        self._last_hash = unsigned_ids * _PAIR_HASH_MULTIPLIER

    def _reweight(self, contributions: np.ndarray, width: np.ndarray) -> None:
        """Run one online expectation-maximization step, crediting each order with its share of the interval width."""
        self._credit -= self._credit >> 4
        for credit, responsibility in zip(
            self._credit, (contributions.astype(np.int64) << _WEIGHT_BITS) // width
        ):
            credit += np.bincount(self._state, responsibility, _STATES).astype(np.int64)
        total = self._credit.sum(axis=0) + (4 << _WEIGHT_BITS)
        self._weights = (
            1 + self._credit[:2] * ((1 << _WEIGHT_BITS) - 3) // total
        ).astype(np.int32)

    def _rescale_counts(self) -> None:
        counts = 32 * self._counts + 1
        remaining_mass = (1 << self._scale_bits) - len(counts)
        self._shares = (1 + counts * remaining_mass // counts.sum()).astype(np.int32)
        self._below, self._id_at = (
            lengths_to_offsets(self._shares).astype(np.int32),
            None,
        )


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // LANE_IDS))
    return num_lanes, -(-num_ids // num_lanes)


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress ids in the range ``0 .. vocab_size - 1`` into a self-contained block."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"Ids must lie below the vocabulary size, and that may be at most {MAX_VOCABULARY}."
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids
    model = ContextMixer(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, np.iinfo(np.uint64).max, np.uint64)
    words = np.zeros(num_lanes * (num_steps + 2), np.uint32)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_starts.copy()
    for step_ids in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        model.predict()
        start, width = model.observe(step_ids)
        unit = range_size >> model.bits
        start *= unit
        low += start
        carry_pos = cursor[low < start]
        while len(carry_pos):
            carry_pos -= 1
            words[carry_pos] += 1
            carry_pos = carry_pos[words[carry_pos] == 0]
        range_size = unit * width
        (renorm_lanes,) = (range_size < _WORD).nonzero()
        prev_low = low[renorm_lanes]
        pos = cursor[renorm_lanes]
        words[pos], low[renorm_lanes], cursor[renorm_lanes] = (
            prev_low >> _WORD_BITS,
            prev_low << _WORD_BITS,
            pos + 1,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    words[cursor], words[cursor + 1] = low >> _WORD_BITS, low % _WORD
    sizes = cursor + 2 - lane_starts
    body = np.concatenate(
        [sizes.astype(np.uint32), words[concat_ranges(lane_starts, sizes)]]
    ).astype("<u4", copy=False)
    block = (
        struct.pack(_HEADER_FORMAT, MAGIC, len(ids), vocab_size, ids_crc32(ids))
        + body.tobytes()
    )
    return block + struct.pack("<I", zlib.crc32(block))


def decompress(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises ``ValueError`` if the bytes or the decoded ids fail their checksum."""
    if block[:4] != MAGIC or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]:
        raise ValueError("The token block is damaged: its bytes fail their checksum.")
    _, num_ids, vocab_size, checksum = struct.unpack_from(_HEADER_FORMAT, block)
    num_lanes, num_steps = _lane_shape(num_ids)
    body = np.frombuffer(block, "<u4", offset=struct.calcsize(_HEADER_FORMAT))
    words = body[num_lanes:]
    cursor = lengths_to_offsets(body[:num_lanes])[:-1] + 2
    model = ContextMixer(vocab_size, num_lanes)
    code = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    range_size = np.full(num_lanes, np.iinfo(np.uint64).max, np.uint64)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        unit = range_size >> model.bits
        step_ids[:] = model.locate((code // unit).astype(np.int32))
        start, width = model.observe(step_ids)
        code -= unit * start
        range_size = unit * width
        (renorm_lanes,) = (range_size < _WORD).nonzero()
        pos = cursor[renorm_lanes]
        code[renorm_lanes], cursor[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[pos],
            pos + 1,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    ids = decoded.T.ravel()[:num_ids]
    if ids_crc32(ids) != checksum:
        raise ValueError("The token block is damaged: its ids fail their checksum.")
    return ids
