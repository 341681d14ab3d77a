import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_named_query, assert_rows_equal
from ticscope.llm.chosen_path import ChosenPathConfig
from ticscope.llm.exact_links import CandidateGroups, count_overlaps
from ticscope.llm.shingles import sketch_texts, sketches_to_matrix
from ticscope.llm.similarity_join import drop_near_duplicates, jaccard_join
from ticscope.llm.words import hash_words


def make_numbered_text(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(2)}"
    return " ".join(words)


def shingles_of(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_word_hash_depends_on_every_byte():
    words = [
        b"a" * length + suffix
        for length in range(40)
        for suffix in (b"b", b"b\0", b"c")
    ]
    words += [b"12345678" + b"a" * 8 + b"b" * 8, b"12345678" + b"b" * 8 + b"a" * 8]
    assert len(set(hash_words(pa.array(words * 2)))) == len(words)


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_pairs_at_threshold_meet_target_recall_at_full_depth(recall):
    config = ChosenPathConfig(recall=recall)
    sketches = sketch_texts(
        pa.array(
            [
                make_numbered_text(pair, count)
                for pair in range(1500)
                for count in (44, 54)
            ]
        ),
        5,
    )
    tokens, buckets = sketches_to_matrix(sketches), pa.array(
        [[*range(1, config.runs + 1)]] * len(sketches)
    )
    assert (tokens[::2] == tokens[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    for _ in range(config.passes):
        buckets = config.split(sketches, buckets)
    paths = [set(bucket_ids) for bucket_ids in buckets.to_pylist()]
    assert np.mean(
        [bool(a & b) for a, b in zip(paths[::2], paths[1::2])]
    ) >= 1 - 1.5 * (1 - recall)
    assert not any(a & b for a, b in zip(paths[1::2], paths[2::2]))


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        assert ChosenPathConfig(recall=1.0).runs


@pytest.mark.parametrize("sizes", [(0, 3), (3, 0), (1, 1), (2, 5), (150, 200)])
def test_counts_overlaps_of_rare_and_frequent_elements(sizes):
    rng = random.Random(3)
    left, right = (
        [{int(rng.paretovariate(0.4)) % 10**6 for _ in range(i % 40)} for i in range(n)]
        for n in sizes
    )
    list_arrays = (
        pa.array(list(map(sorted, side)), pa.list_(pa.int64()))
        for side in (left, right)
    )
    assert count_overlaps(*list_arrays).tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def make_candidate_group(spark, texts, block_texts):
    rows = [("group", node, 1 + node % 3, text) for node, text in enumerate(texts)]
    members_df = spark.createDataFrame(
        rows, "group string, node long, copies long, text string"
    ).coalesce(2)
    return CandidateGroups(members_df, 5, 0.8, block_texts)


def assert_links_match_brute_force(group, texts):
    link_counts = Counter()
    shingle_sets = list(map(shingles_of, texts))
    for row in group.links().collect():
        link_counts[row.node] += row.links
    for node, node_set in enumerate(shingle_sets):
        similar_nodes = [
            other
            for other, other_set in enumerate(shingle_sets)
            if 5 * len(node_set & other_set) >= 4 * len(node_set | other_set)
        ]
        assert link_counts[node] == sum(
            1 + other % 3 for other in similar_nodes if other != node
        )


@pytest.mark.parametrize("block_texts", [16, 2])
def test_link_counts_are_exact_across_tiles_and_core(spark, block_texts):
    texts = [
        apply_random_edits(make_numbered_text("w", 150), node % 6, node)
        for node in range(70)
    ]
    # Two pairs exactly at the Jaccard threshold: a subset and its superset, and two sets of equal size.
    texts += [make_numbered_text("inside", 44), make_numbered_text("inside", 54)]
    texts += [
        f"{make_numbered_text('equal', 44)} {make_numbered_text(variant, 5)}"
        for variant in "ab"
    ]
    assert_links_match_brute_force(
        make_candidate_group(spark, texts, block_texts), texts
    )


def test_revision_chain_compares_only_neighbouring_blocks(spark):
    words = make_numbered_text("w", 3000).split()
    texts = [" ".join(words[5 * node : 5 * node + 94]) for node in range(500)]
    group = make_candidate_group(spark, texts, block_texts=3)
    # Of 167 blocks, a text is compared with at most its own and those of the 17 overlapping texts on each side.
    assert (
        max(
            Counter(
                row.node for row in group.visits().select("node").collect()
            ).values()
        )
        <= 1 + 2 * 17
    )
    assert_links_match_brute_force(group, texts)


def test_pages_that_share_only_a_template_are_not_compared(spark):
    texts = [
        f"{make_numbered_text('template', 84)} {make_numbered_text(page, 12)}"
        for page in range(200)
    ]
    texts.append(f"{texts[0]} again")
    group = make_candidate_group(spark, texts, block_texts=4)
    assert {row.node for row in group.visits().collect()} == {0, 200}
    assert_links_match_brute_force(group, texts)


def test_jaccard_join_matches_sql_with_oversized_buckets(spark, small_study, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_numbered_text("tie", count) for count in (44, 54)),
        *(make_numbered_text("short of it", count) for count in (14, 18)),
        *(make_numbered_text("chain", count).upper() for count in (100, 120, 140, 160)),
        *(
            apply_random_edits(make_numbered_text("crowd", 200), seed % 5, seed)
            for seed in range(80)
        ),
        *(
            f"{make_numbered_text('passage', 60)} {generate_text(seed, 5 + seed)}"
            for seed in range(40)
        ),
        *(
            apply_random_edits(make_numbered_text("long", 40_000), 300, seed)
            for seed in range(2)
        ),
    ]
    study_df = spark.read.parquet(f"{small_study}/documents.parquet")
    documents(spark, texts, ids=range(-len(texts), 0)).union(study_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    joined_df = jaccard_join(
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        search=ChosenPathConfig(bucket_limit=10),
    )
    assert_matches_named_query(joined_df, str(tmp_path), "jaccard_join")


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = make_numbered_text("w", 100)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (2, f"{long_text} more"),
        (None, long_text),
        (4, None),
        (5, ""),
    ]
    rows += [(5, "own"), (6, "OWN")]
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    docs = with_conflicting_columns(
        docs, "document", "node", "digest", "leader", "sketch"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:7])


def test_jaccard_join_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
