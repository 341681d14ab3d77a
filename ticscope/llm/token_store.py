"""Store a tokenized corpus as compressed blocks of token ids, in document order.

A store is a Parquet directory with one file per shard (a range of document ids) and one row per block:

* ``shard`` and ``shard_start``: the shard number and the block's token offset within the shard;
* ``n_ids``, ``doc_ids`` and ``lengths``: block metadata, readable without decoding the payload;
* ``payload``: the range-coded, checksummed token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticscope.llm.arrays import list_array, lengths_to_offsets, unpack_lists
from ticscope.llm.corpus import (
    read_corpus_table,
    resolve_tokenizer_path,
    sanitized_text,
)
from ticscope.llm.range_coder import compress, decompress, ids_crc32
from ticscope.llm.segments import ID_LIST_TYPE, SegmentEncoder, interleave
from ticscope.llm.tasks import map_text_batches, cache_per_worker, iter_text_slices
from ticscope.llm.words import WHITE_SPACE, is_any_of
from ticscope.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 22

BLOCK_SCHEMA = "shard int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_END_OF_CYRILLIC = 0x500
# Payloads are large and already compressed, and readers load an entire row group into memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Mark boundaries before whitespace and between an ASCII or Latin-1 letter and a following period or comma."""
    codes = np.frombuffer(data, np.uint8)
    boundaries = is_any_of(data, WHITE_SPACE).copy()
    is_letter_end = is_any_of(data, ascii_letters.encode()).copy()
    (lead_byte, multiply_sign), (_, divide_sign) = "×".encode(), "÷".encode()
    is_letter_end[1:] |= (
        (codes[:-1] == lead_byte)
        & (codes[1:] != multiply_sign)
        & (codes[1:] != divide_sign)
    )
    boundaries[1:] |= is_letter_end[:-1] & (
        (codes[1:] == ord(".")) | (codes[1:] == ord(","))
    )
    return boundaries


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each non-combining letter that does not split a word to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pre_tokens = {
        letter: pre_tokenize(letter)
        for letter in map(chr, range(_END_OF_CYRILLIC))
        if letter.isalpha()
    }
    return {
        letter: pieces[0] for letter, pieces in pre_tokens.items() if len(pieces) == 1
    }


def text_encoder(definition: str, by_word: bool) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )

    if not by_word:
        return SegmentEncoder(lambda data: np.zeros(len(data), bool), encode_texts)
    char_map = _build_letter_mapping(tokenizer) | {" ": "", "\n": ""}
    tokenize_word = tokenizer.model.tokenize
    translation_table = [
        char_map.get(chr(code), code) for code in range(_END_OF_CYRILLIC)
    ]

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words, normalizing plain-letter words by lookup because the normalizer is slower than the model."""
        is_plain = pc.equal(pc.utf8_ltrim(words, "".join(char_map)), "").to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
            ids += [
                token.id for token in tokenize_word(word.translate(translation_table))
            ]
            offsets.append(len(ids))
        tokenized = list_array(np.array(offsets), np.array(ids, np.int32))
        return interleave(is_plain, tokenized, encode_texts(words.filter(~is_plain)))

    return SegmentEncoder(_find_word_boundaries, encode_words)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole documents into blocks, flushing each block once it holds at least ``block_ids`` tokens."""
    pending, remaining = [], block_ids
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            split_idx = min(
                batch.num_rows, int(np.searchsorted(cumulative_tokens, remaining)) + 1
            )
            pending.append(batch[:split_idx])
            batch = batch[split_idx:]
            remaining = remaining - cumulative_tokens[split_idx - 1]
            if remaining <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining = block_ids
                yield block
    if pending:
        yield pa.concat_batches(pending)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new directory at ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first. Rows with duplicate ids are all kept,
    ordered by text hash. Null or empty text is stored as just ``end_id``. Other columns are ignored,
    and empty input produces an empty store. Documents are never split across blocks.

    ``by_word`` tokenizes each distinct word once, which is many times faster. It is correct only
    for tokenizers that discard whitespace and treat each run of letters as a single pre-token.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    get_encoder = cache_per_worker(docs.sparkSession, text_encoder, definition, by_word)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": get_encoder()(batch["text"][row_slice]),
                }
            )
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        tokens_written = 0
        for block in _pack_blocks(encoded_batches, block_ids):
            ids, offsets = unpack_lists(block["ids"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "shard_start": [tokens_written],
                    "n_ids": [len(ids)],
                    "doc_ids": list_array(
                        np.array([0, block.num_rows]), block["doc_id"]
                    ),
                    "lengths": [np.diff(offsets) + 1],
                    "payload": [compress(ids, vocab_size)],
                }
            )
            tokens_written += len(ids)

    sort_keys = [F.col("doc_id"), F.col("text_hash")]
    df = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.xxhash64("text").alias("text_hash"),
    )
    shards = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    map_text_batches(shards, encode_blocks, BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode every block and verify its checksums. A corrupt block fails the read.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    ``ids_crc32`` and, if ``with_ids`` is true, ``token_ids``.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                ids, lengths = (
                    decompress(block["payload"].as_py()),
                    block["lengths"].values.to_numpy(),
                )
                offsets = lengths_to_offsets(lengths)
                columns = {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": [
                        ids_crc32(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
                yield pa.record_batch(
                    columns
                    | ({"token_ids": list_array(offsets, ids)} if with_ids else {})
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file, so the unpartitioned window and the broadcast are no larger than the directory listing.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"),
    )
    with_offsets = blocks.join(F.broadcast(starts), "shard").withColumn(
        "start", F.col("before") + F.col("shard_start")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", token_ids array<int>" if with_ids else ""
    )
    return with_offsets.select("start", "doc_ids", "lengths", "payload").mapInArrow(
        decode_blocks, schema
    )


def run_token_store(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a compressed token store, then read back each document's offset and checksum."""
    output_path = output_path or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir),
        output_path,
        tokenizer_path,
        END_ID,
        by_word=True,
    )
    return read_token_store(spark, output_path, with_ids=False)
