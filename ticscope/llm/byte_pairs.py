"""Byte-level BPE encoding and decoding using a merge rank file.

Merges are ordered by a priority queue with one bucket of positions per rank and a two-level bitmap
of non-empty buckets. Pre-tokens are never rescanned, so a million-byte pre-token costs about as
much per byte as an ordinary word. Encoding and decoding are both map-only and need no shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.arrays import (
    list_array,
    pack_bytes,
    iter_row_chunks,
    struct_array,
    unpack_bytes,
    unpack_lists,
)
from ticscope.llm.corpus import (
    read_corpus_table,
    resolve_tokenizer_path,
    unique_column_name,
    sanitized_text,
)
from ticscope.llm.segments import SegmentEncoder
from ticscope.llm.tasks import cache_per_worker, make_text_udf
from ticscope.llm.words import WHITE_SPACE, is_any_of

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization the rank files were built with: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 1 << 20
CACHE_SLOTS = 1 << 20
IDS_PER_CHUNK = 1 << 20
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_LETTERS = ascii_letters.encode()
_OTHER_ASCII = bytes(code for code in range(128) if code not in _LETTERS)
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


class RankQueue:
    """Priority queue of merge positions, ordered by lowest rank and then by leftmost position.

    Each leaf is a bitmap of 256 ranks, and ``summary`` has a bit set for each non-empty leaf.
    """

    def __init__(self, ranks: int):
        self.summary = 0
        self._leaves = [0] * (ranks // 256 + 1)
        self._buckets: defaultdict[int, list[int]] = defaultdict(list)

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        self._leaves[rank >> 8] |= 1 << (rank & 255)
        self.summary |= 1 << (rank >> 8)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` entries until the queue is empty, including those pushed during iteration."""
        leaves, buckets = self._leaves, self._buckets
        while summary := self.summary:
            leaf_bit = summary & -summary
            index = leaf_bit.bit_length() - 1
            leaf = leaves[index]
            rank_bit = leaf & -leaf
            rank = (index << 8) + rank_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[index] = leaf ^ rank_bit
                if leaf == rank_bit:
                    self.summary = summary ^ leaf_bit
            yield rank, position


def merge_bytes(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids. ``queue`` is empty on entry and exit.

    Parts form a doubly linked list indexed by their start byte. ``merge_ranks`` holds the current
    rank for merging each part with the next; a queue entry with a different rank is stale.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    get_rank = ranks.get
    push = queue.push
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    merge_ranks = [get_rank(piece[left : left + 2]) for left in range(size - 1)] + [
        None
    ]
    for left, rank in enumerate(merge_ranks):
        if rank is not None:
            push(rank, left)
    for rank, left in queue.drain():
        if merge_ranks[left] != rank:
            continue
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end], merge_ranks[right] = left, None
        rank = merge_ranks[left] = (
            get_rank(piece[left : next_pos[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, left)
        if left:
            left = prev_pos[left]
            rank = merge_ranks[left] = get_rank(piece[left:end])
            if rank is not None:
                push(rank, left)
    ids, left = [], 0
    while left < size:
        ids.append(ranks[piece[left : next_pos[left]]])
        left = next_pos[left]
    return ids


def pre_token_cuts(data: bytes) -> np.ndarray:
    """Return a mask of byte positions where ``SPLIT_PATTERN`` starts a match regardless of wider context.

    These boundaries are before a word's leading space, after its last letter, and after a single line break.
    """
    codes = np.frombuffer(data, np.uint8)
    non_whitespace = ~is_any_of(data, _WHITE_SPACE_LEAD_BYTES)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (codes[:-1] == ord(" ")) & non_whitespace[1:]
    is_boundary[1:] |= (
        is_any_of(data, _LETTERS)[:-1] & is_any_of(data, _OTHER_ASCII)[1:]
    )
    is_boundary[2:] |= (
        is_any_of(data, _VISIBLE_ASCII)[:-2]
        & (codes[1:-1] == ord("\n"))
        & non_whitespace[2:]
    )
    return is_boundary


def text_encoder(ranks: dict[bytes, int]) -> SegmentEncoder:
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    queue = RankQueue(max(ranks.values()) + 1)

    def encode(segments: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            for piece in pre_tokenize(segment):
                ids.fromlist(merge_bytes(piece.encode(), ranks, queue))
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.int32))

    return SegmentEncoder(pre_token_cuts, encode, CACHE_SLOTS)


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )


def _decode_token_ids(token_ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """Look up each id in ``vocabulary`` and concatenate the bytes for each row."""
    ids, offsets = unpack_lists(token_ids)
    data, token_offsets = unpack_bytes(vocabulary.take(ids))
    return pack_bytes(data, token_offsets[offsets]).cast(pa.binary())


def _make_round_trip_fn(
    ranks: dict[bytes, int],
) -> Callable[[pa.Array], pa.StructArray]:
    encode = text_encoder(ranks)
    vocabulary = _token_bytes(ranks)
    id_strings = pa.array(
        [b" %d" % token_id for token_id in range(len(vocabulary))], pa.large_binary()
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return struct_array(
            token_ids=ids,
            ids_sha256=pa.array(
                [
                    sha256(joined_ids[1:]).hexdigest()
                    for joined_ids in _decode_token_ids(ids, id_strings).to_pylist()
                ]
            ),
            decoded_sha256=pa.array(
                [
                    sha256(decoded).hexdigest()
                    for decoded in _decode_token_ids(ids, vocabulary).to_pylist()
                ]
            ),
        )

    return round_trip


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class BytePairCodec:
    """BPE column functions for one vocabulary, which is loaded on the driver and broadcast."""

    def __init__(self, spark: SparkSession, rank_file: str):
        self._spark = spark
        self._ranks = read_ranks(rank_file)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields no ids."""
        get_encoder = cache_per_worker(self._spark, text_encoder, self._ranks)
        return make_text_udf(
            self._spark, lambda texts: get_encoder()(texts), "array<int>", CHUNK_BYTES
        )(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. A null list yields empty bytes; an out-of-range id raises an error."""
        get_vocabulary = cache_per_worker(self._spark, _token_bytes, self._ranks)

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in iter_row_chunks(batch.offsets.to_numpy(), IDS_PER_CHUNK):
                    yield _decode_token_ids(batch[rows], get_vocabulary())

        return F.arrow_udf(decode_ids, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return ``token_ids`` with SHA-256 digests of the space-separated decimal ids and of the decoded bytes.

        Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        get_round_trip = cache_per_worker(self._spark, _make_round_trip_fn, self._ranks)
        schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
        return make_text_udf(
            self._spark, lambda texts: get_round_trip()(texts), schema, CHUNK_BYTES
        )(text)


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``n_tokens`` and the three ``round_trip`` fields, overwriting existing columns with those names.

    Each row, including duplicates, is encoded independently and without truncation. Null text is treated as empty.
    """
    result_col = unique_column_name(docs, "trip")
    new_columns = {
        name: F.col(result_col)[name]
        for name in ("token_ids", "ids_sha256", "decoded_sha256")
    }
    encoded = (
        docs.withColumn(result_col, codec.round_trip(sanitized_text()))
        .withColumns(new_columns)
        .drop(result_col)
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def run_byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and the digests of both results."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE, tokenizers))
    encoded = tokenize(read_corpus_table(spark, folder), codec)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
