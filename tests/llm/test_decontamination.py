import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from ticscope.llm import corpus
from ticscope.llm.decontamination import (
    BenchmarkBlock,
    decontaminate,
    find_contamination,
    run_benchmark_contamination,
    search_shard,
)
from ticscope.llm.suffix_arrays import SEPARATOR, SuffixArray, compute_prefix_ranks

BENCHMARK_SCHEMA = "item_id long, text string"
short_text_strategy = st.lists(st.sampled_from("aabc"), max_size=12).map(" ".join)


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_search(text, items, window_size):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        size = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, SEPARATOR]
    suffix_array = SuffixArray(
        compute_prefix_ranks(np.array(symbols)), np.arange(len(symbols))
    )
    assert suffix_array.suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(short_text_strategy, min_size=1, max_size=4),
    st.lists(short_text_strategy, max_size=3),
)
def test_search_shard_matches_brute_force(texts, item_texts):
    items = pa.table(
        {
            "item_id": pa.array("xyz"[: len(item_texts)], pa.string()),
            "text": pa.array(item_texts, pa.string()),
        }
    )
    for text, result in zip(
        texts,
        search_shard(pa.array(texts), BenchmarkBlock(items, 3)).to_pylist(),
        strict=True,
    ):
        hit_positions = [
            position
            for span in result["spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (
            result["n_words"],
            hit_positions,
            result["item_ids"],
        ) == brute_force_search(text, zip("xyz", item_texts), 3)
        if longest := result["longest"]:
            item_words = extract_words(item_texts["xyz".index(longest["item_id"])])
            overlap = commonprefix(
                [
                    extract_words(text)[longest["start"] :],
                    item_words[longest["item_start"] :],
                ]
            )
            longer_items = [
                (0, item_text)
                for item_text in item_texts
                if len(extract_words(item_text)) > max(2, len(overlap))
            ]
            assert (
                len(overlap) == longest["words"]
                and not brute_force_search(
                    text, longer_items, max(3, len(overlap) + 1)
                )[1]
            )
        assert bool(longest) == bool(hit_positions)


def test_finds_long_repetitive_match():
    block = BenchmarkBlock(pa.table({"item_id": ["x"], "text": ["ha " * 20_000]}), 10)
    (result,) = search_shard(pa.array(["so " + "ha " * 100_000]), block).to_pylist()
    assert (result["spans"], result["longest"]["words"]) == (
        [{"start": 1, "end": 100_001}],
        20_000,
    )


def test_edge_cases_match_brute_force_with_single_and_multiple_blocks(spark, tmp_path):
    rng = random.Random(0)
    items = [(i, generate_text(100 + i, 25)) for i in range(12)]
    items += [
        (2, generate_text(99, 12)),
        (20, items[10][1]),
        (None, "X"),
        (21, None),
        (22, "..."),
        (23, "twice, THE same"),
    ] * 2
    excerpts = [
        " ".join(text.split()[3 : 3 + rng.randint(8, 14)]) for _, text in items[:13]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 9)} {' ; '.join(rng.sample(excerpts, 4)).upper()}"
            for n in range(20)
        ),
    ]
    texts.append(f"{generate_text(0, 30_000)} {items[0][1]}")
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    single_block_rows = collect_by_id(run_benchmark_contamination(spark, str(tmp_path)))
    multi_block_rows = collect_by_id(
        find_contamination(docs, benchmark, block_bytes=1000)
    )
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, matched_ids = brute_force_search(text, items, 10)
        digest = sha256(",".join(matched_ids).encode()).hexdigest()
        assert single_block_rows[doc_id][:6] == (
            doc_id,
            n_words,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
        assert (multi_block_rows[doc_id].n_hit, multi_block_rows[doc_id].item_ids) == (
            len(hit_positions),
            matched_ids,
        )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_decontaminate_preserves_clean_rows_and_input_columns(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs = documents(
        spark, ["a quiz", "clean", "clean", "quiz!", None], ids=[1, 1, 1, None, None]
    )
    docs = with_conflicting_columns(docs, "document", "found", "n_hit")
    cleaned_df = decontaminate(
        docs, spark.createDataFrame([(1, "Quiz")], BENCHMARK_SCHEMA)
    )
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["two words"])
    benchmark = spark.createDataFrame([(1, "two")], BENCHMARK_SCHEMA)
    assert_rows_equal(
        find_contamination(docs, benchmark.limit(0)).select("n_words", "n_hit"),
        [(2, 0)],
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_drops_contaminated_rows_for_any_block_size(spark, block_bytes):
    items = [
        (f"item {item}", " ".join(f"i{item}w{word}" for word in range(12)))
        for item in range(6)
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [None, "", "clean", "clean", *(f"before {text} after" for _, text in items)]
    docs = documents(spark, texts, ids=[None, 1, 2, 2, None, 1, 2, 3, 4, 5])
    cleaned_df = decontaminate(docs, benchmark, block_bytes=block_bytes)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(None, None), (1, ""), (2, "clean"), (2, "clean")],
    )


def test_single_block_benchmark_filters_without_shuffle(spark):
    benchmark = spark.createDataFrame(
        [("item", "one two three")], "item_id string, text string"
    )
    plan = (
        decontaminate(documents(spark, ["one two"]), benchmark)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
