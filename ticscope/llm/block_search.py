"""Exact top-k search by inner product with block-at-a-time pruning.

Each shard of vectors is split into blocks of consecutive ids. Each block stores the maximum weight
per term, where the positive and negative sides of a dimension are separate terms. A query scans
blocks in descending order of score upper bound, scores their vectors, and stops when the next
bound is below its k-th best score. Each (query batch, shard) pair is processed in a task of
bounded size, so neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.llm.arrays import concat_ranges, unpack_lists
from ticscope.llm.corpus import read_corpus_table
from ticscope.session import materialize

BLOCK_VECTORS = 16
SHARD_VECTORS = 16_384
BATCH_QUERIES = 8_192
# Ids are sharded in runs of this length so that adjacent vectors, which tend to be similar, share blocks.
IDS_PER_RUN = 256
QUERIES_PER_MATMUL = 256

_EXACT_BITS = {np.float32: 24, np.float64: 53, np.int64: 63}
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class BlockIndex:
    """Block-max index over vectors sorted by id. ``scored`` counts the vectors scored across all searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_vectors: int = BLOCK_VECTORS
    ):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self.scored = 0
        self._starts = np.arange(0, len(ids), block_vectors)
        self._sizes = np.diff(self._starts, append=len(ids))
        self._term_maxima = np.maximum.reduceat(
            np.hstack([self._vectors, -self._vectors]), self._starts
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``k`` vectors for each query, excluding the query's own id."""
        for start in range(0, len(queries), QUERIES_PER_MATMUL):
            batch = slice(start, start + QUERIES_PER_MATMUL)
            bounds = (
                np.maximum(np.hstack([queries[batch], -queries[batch]]), 0)
                @ self._term_maxima.T
            )
            for query_id, query, query_bounds in zip(
                query_ids[batch], queries[batch], bounds
            ):
                yield self._best(query_id, query, query_bounds, k)

    def _best(
        self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = self._ids[:0], bounds[:0]
        pending, blocks_per_step = np.argsort(-bounds), 1
        while len(pending):
            blocks = pending[:blocks_per_step]
            pending = pending[blocks_per_step:]
            rows = concat_ranges(self._starts[blocks], self._sizes[blocks])
            self.scored += len(rows)
            new_ids = self._ids[rows]
            new_scores = self._vectors.take(rows, axis=0) @ query
            is_candidate = (new_ids != query_id) & (
                new_scores >= scores[-1] if len(ids) == k else True
            )
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            id_order = np.argsort(ids)
            top_indices = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                # Keep blocks whose bound equals the k-th score: they may win the tie with a smaller id.
                pending = pending[bounds[pending] >= scores[-1]]
            blocks_per_step = min(2 * blocks_per_step, 128)
        return ids, scores


def _to_matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = unpack_lists(weights.combine_chunks())
    matrix = np.zeros((len(weights), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes every query-vector inner product exactly."""
    max_product = math.prod(
        max(int(side.max(initial=1)), -int(side.min(initial=0)))
        for side in (queries, vectors)
    )
    score_bound = max_product * vectors.shape[1]
    return next(
        (dtype for dtype, bits in _EXACT_BITS.items() if score_bound < 2**bits), object
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = []
    if queries.num_rows and shard.num_rows:
        width = max(
            pc.max(pc.list_value_length(table["weights"])).as_py()
            for table in (queries, shard)
        )
        query_matrix = _to_matrix(queries["weights"], width)
        shard_matrix = _to_matrix(shard["weights"], width)
        dtype = _select_exact_dtype(query_matrix, shard_matrix)
        query_ids = queries["vec_id"].to_numpy()
        results = BlockIndex(
            shard["vec_id"].to_numpy(), shard_matrix.astype(dtype)
        ).search(query_ids, query_matrix.astype(dtype), k)
        hits = [
            {
                "query_id": query_id,
                "vec_id": vec_id,
                "score": min(max(int(score), _INT64_INFO.min), _INT64_INFO.max),
            }
            for query_id, top_hits in zip(query_ids, results)
            for vec_id, score in zip(*top_hits)
        ]
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and integer ``weights``, computed as ``floor(scale * x)`` per ``embedding`` component.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest weights. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: (F.abs(x.cast("double")) < math.inf).eqNullSafe(True)
    )
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(weights).alias("weights")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_vectors: int = SHARD_VECTORS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs must be in the format returned by ``quantize``. A query never matches its own id,
    and returns fewer than ``k`` rows, possibly none, if there are too few other vectors. Ties are
    broken by the smaller ``vec_id``. Shorter vectors are zero-padded, and weights and scores are
    clamped to the int64 range.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_vectors))
    n_batches = max(1, math.ceil(queries.count() / batch_queries))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    def group_by_tile(df: DataFrame, shard: Column, batch: Column):
        return df.select(
            "vec_id", "weights", shard.alias("shard"), batch.alias("batch")
        ).groupBy("shard", "batch")

    run_id = F.floor(
        F.col("vec_id").cast("decimal(20)") / min(IDS_PER_RUN, shard_vectors)
    )
    grouped_queries = group_by_tile(
        queries, explode_range(n_shards), hash_bucket(n_batches, "vec_id").cast("long")
    )
    grouped_vectors = group_by_tile(
        vectors, hash_bucket(n_shards, run_id).cast("long"), explode_range(n_batches)
    )
    hits = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda batch, shard: _search_shard(batch, shard, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def run_nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by integer inner product for each id divisible by ``query_every``."""
    vectors = materialize(quantize(read_corpus_table(spark, folder, "embeddings")))
    return top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)
