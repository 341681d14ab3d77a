import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_named_query, assert_rows_equal
from ticscope.llm.block_search import BlockIndex, quantize, run_nearest_vectors, top_k

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_id, query, vectors, k):
    scores = [
        (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in vectors.items()
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores) if vec_id != query_id][
        :k
    ]


@pytest.mark.parametrize("largest", [1, 100])
def test_pruned_search_matches_brute_force_with_ties(largest):
    rng = np.random.default_rng(largest)
    ids = rng.permutation(300)
    vectors = rng.integers(-largest, largest + 1, (300, 3))
    results = BlockIndex(ids, vectors, block_vectors=4).search(
        ids[:40], vectors[:40], 5
    )
    for query_id, query, neighbours in zip(ids, vectors, results):
        assert list(zip(*neighbours)) == brute_force_top_k(
            query_id, query, dict(zip(ids, vectors)), 5
        )


def test_search_prunes_unrelated_blocks():
    vectors = np.repeat(
        100 * np.eye(20, dtype=int), 64, axis=0
    ) + np.random.default_rng(0).integers(-3, 4, (1280, 20))
    index = BlockIndex(np.arange(1280), vectors)
    list(index.search(np.array([70]), vectors[70:71], 5))
    assert index.scored <= 128


def test_many_shards_and_batches_with_large_weights(spark):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: (rng.integers(-3, 4, 4) * 10 ** (vec_id % 9) + 1).tolist()
        for vec_id in range(-60, 90)
    }
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, weights array<long>"
    ).coalesce(2)
    expected = [
        (query_id, rank, *hit)
        for query_id in range(-60, 90, 5)
        for rank, hit in enumerate(
            brute_force_top_k(query_id, vectors[query_id], vectors, 5), 1
        )
    ]
    assert_rows_equal(
        top_k(
            vectors_df.where("vec_id % 5 = 0"),
            vectors_df,
            shard_vectors=20,
            batch_queries=8,
        ),
        expected,
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = quantize(
        spark.createDataFrame(
            [(0, [1e12]), (1, [1e12]), (2, [-3e38]), (3, [1 / 256])], EMBEDDING_SCHEMA
        )
    )
    expected = [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 256 * int(np.float32(1e12))),
        (0, 3, 2, -(2**63)),
    ]
    assert_rows_equal(top_k(vectors_df.where("vec_id = 0"), vectors_df), expected)


def test_handles_duplicate_ids_conflicting_columns_and_fewer_than_k_rows(spark):
    rows = [
        (0, [1.0]),
        (0, [1.0]),
        (1, [0.5]),
        (1, [-0.001]),
        (2, [-0.001]),
        (None, [9.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDING_SCHEMA), "weights", "shard", "rank"
        )
    )
    query_df = vectors_df.where("vec_id = 0")
    assert_rows_equal(
        top_k(query_df, vectors_df), [(0, 1, 1, 256 * 128), (0, 2, 2, -256)]
    )
    assert (
        top_k(query_df, query_df).collect()
        == top_k(vectors_df.limit(0), vectors_df.limit(0)).collect()
        == []
    )


def test_matches_reference_sql(spark, small_study, tmp_path):
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
        [],
        [3.0, -2.0],
        [0.0] * 64,
    ]
    edge_case_df = spark.createDataFrame(
        [(-50 * (i + 1), vector) for i, vector in enumerate(edge_cases)],
        EMBEDDING_SCHEMA,
    )
    sample_df = spark.read.parquet(f"{small_study}/embeddings.parquet").select(
        *edge_case_df.columns
    )
    sample_df.union(edge_case_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_named_query(
        run_nearest_vectors(spark, str(tmp_path)), str(tmp_path), "nearest_vectors"
    )
