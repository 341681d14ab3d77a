import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from ticscope.llm import byte_pairs
from ticscope.llm.byte_pairs import BytePairCodec, RankQueue, merge_bytes, tokenize
from ticscope.llm.corpus import resolve_tokenizer_path
from ticscope.llm.segments import ID_LIST_TYPE, SegmentEncoder


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(resolve_tokenizer_path(byte_pairs.RANK_FILE))


@pytest.fixture(scope="module")
def expected(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_pairs.text_encoder(ranks)


def test_queue_pops_by_rank_then_position_and_accepts_pushes_while_draining():
    queue = RankQueue(70_000)
    for entry in [(69_999, 0), (256, 9), (256, 2), (255, 7)]:
        queue.push(*entry)
    popped = []
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 5)
    assert popped == [(255, 7), (256, 2), (0, 5), (256, 9), (69_999, 0)]
    assert queue.summary == 0


def test_newly_formed_lower_rank_pair_is_merged_next():
    ranks = {b"a": 10, b"b": 11, b"ab": 5, b"aba": 1}
    assert merge_bytes(b"abab", ranks, RankQueue(12)) == [1, 11]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab'st \n\t\r.,1é  \x85\x1c—漢😀", max_size=30), max_size=4))
def test_segmented_encoding_matches_tiktoken(encoder, expected, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        expected(text) for text in texts
    ]


def test_very_long_pre_tokens(encoder, expected):
    texts = [
        "a" * 30_000,
        "".join(random.Random(1).choices("etaoin", k=30_000)),
        " " * 20_000 + "x",
        "=" * 20_001,
    ]
    assert encoder(pa.array(texts)).to_pylist() == [expected(text) for text in texts]


@pytest.mark.parametrize("slots", [1, 300, 10_000])
def test_segment_encoder_returns_correct_ids_for_any_cache_size(slots):
    def encode_as_bytes(segments):
        return pa.array(
            [list(segment.encode()) for segment in segments.to_pylist()], ID_LIST_TYPE
        )

    similar_segments = " ".join(
        "!" * length + suffix for length in range(30) for suffix in ("?", "?\0", "\x17")
    )
    encode = SegmentEncoder(byte_pairs.pre_token_cuts, encode_as_bytes, slots)
    for text in [similar_segments, *(generate_text(seed, 50) for seed in range(9))] * 2:
        assert encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_edge_case_texts_round_trip(spark, tmp_path, expected):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000) * 250]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = collect_by_id(
        byte_pairs.run_byte_pair_round_trip(spark, str(tmp_path))
    )
    for doc_id, text in enumerate(texts):
        token_ids = expected(text or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        ]
        assert list(rows_by_id[doc_id]) == [doc_id, len(token_ids), *digests]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, expected):
    codec = BytePairCodec(spark, resolve_tokenizer_path(byte_pairs.RANK_FILE))
    docs = with_conflicting_columns(
        documents(spark, ["same"] * 3, ids=[1, 1, None]),
        "token_ids",
        "n_tokens",
        "trip",
    )
    tokenized_df = tokenize(docs, codec)
    assert tokenized_df.columns == [*docs.columns, "ids_sha256", "decoded_sha256"]
    assert [(row.token_ids, row.key) for row in tokenized_df.collect()] == [
        (expected("same"), "mine")
    ] * 3
    assert tokenize(docs.limit(0), codec).collect() == []
    assert bytes(docs.select(codec.decode(codec.encode("text"))).first()[0]) == b"same"
    ids_df = spark.createDataFrame([(None,), ([],), (expected("é"),)], "ids array<int>")
    assert [bytes(row[0]) for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"",
        b"",
        "é".encode(),
    ]
