import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from ticscope.llm import token_store
from ticscope.llm.corpus import resolve_tokenizer_path
from ticscope.llm.range_coder import MAX_VOCABULARY, compress, decompress
from ticscope.llm.token_store import read_token_store, write_token_store


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(token_store.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return token_store.text_encoder(tokenizer.to_str(), by_word=True)


@pytest.mark.parametrize(
    "count, size",
    [(0, 5), (1, 1), (7, 2), (1025, 300), (60_000, 3), (60_000, MAX_VOCABULARY)],
)
def test_blocks_round_trip(count, size):
    ids = np.random.default_rng(count).integers(0, size, count)
    assert np.array_equal(decompress(compress(ids, size)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(0, 16, 200_000)
    order1_ids = np.tile(rng.permutation(997), 200)
    # In this cycle, the next ID is determined by the previous two IDs but not by the previous one alone.
    order2_ids = np.tile(
        [symbol for a in range(30) for b in range(30, 60) for symbol in (a, b)], 110
    )
    for ids, max_bits_per_token in [
        (order0_ids, 4.6),
        (order1_ids, 0.8),
        (order2_ids, 1.0),
    ]:
        block = compress(ids, 50_000)
        assert np.array_equal(decompress(block), ids)
        assert 8 * len(block) / len(ids) < max_bits_per_token


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = compress(np.arange(100), 100)
    for offset in (0, 5, 30, len(block) - 1):
        # Flip one bit to simulate corruption.
        with pytest.raises(ValueError, match="damaged"):
            decompress(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="vocabulary"):
        compress(np.array([100]), 100)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aAs't \n.,~1é́Σİ 漢", max_size=30), max_size=4))
def test_word_encoder_matches_tokenizer_on_random_texts(word_encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_word_encoder_matches_tokenizer_across_code_points(word_encoder, tokenizer):
    text = " ".join(f"{char} a{char}{char}b{char}.," for char in map(chr, range(0x600)))
    assert word_encoder(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, configure, vocabulary, tokenizer
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 20) for seed in range(30)),
    ]
    doc_ids = [None, *range(-5, len(texts) - 6)]
    docs = with_conflicting_columns(
        documents(spark, texts[::-1], ids=doc_ids[::-1]), "shard", "start", "text_hash"
    )
    write_token_store(
        docs, str(tmp_path / "store"), vocabulary, end_id=1, by_word=True, block_ids=100
    )
    assert (
        spark.read.parquet(str(tmp_path / "store"))
        .where("shard > 0 AND shard_start > 0")
        .count()
        > 0
    )
    start = 0
    rows = read_token_store(spark, str(tmp_path / "store")).collect()
    for row, doc_id, text in zip(
        sorted(rows, key=lambda row: row.start), doc_ids, texts, strict=True
    ):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert list(row) == [
            doc_id,
            start,
            len(expected_ids),
            zlib.crc32(struct.pack(f"<{len(expected_ids)}I", *expected_ids)),
            expected_ids,
        ]
        start += len(expected_ids)


def test_round_trips_duplicate_rows_with_bpe_tokenizer_and_detects_corruption(
    spark, tmp_path
):
    vocabulary = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_store(
        documents(spark, ["a  b\n"] * 2, ids=[4, 4]),
        str(tmp_path / "store"),
        vocabulary,
        50_256,
    )
    expected_ids = [*Tokenizer.from_file(vocabulary).encode("a  b\n").ids, 50_256]
    rows = read_token_store(spark, str(tmp_path / "store")).collect()
    assert [(row.start, row.token_ids) for row in rows] == [
        (0, expected_ids),
        (len(expected_ids), expected_ids),
    ]

    # Truncate the payload to simulate corruption.
    truncated_df = spark.read.parquet(str(tmp_path / "store")).withColumn(
        "payload", F.substring("payload", 1, 24)
    )
    truncated_df.write.parquet(str(tmp_path / "cut"))
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, str(tmp_path / "cut")).collect()


def test_empty_input_produces_empty_store(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = token_store.run_token_store(spark, str(tmp_path))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert result_df.collect() == []
