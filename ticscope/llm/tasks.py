"""Run NumPy and Arrow code on executors over size-limited batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.arrays import lengths_to_offsets, iter_row_chunks

Built = TypeVar("Built")

CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured.

    The JVM and each Python worker hold several off-heap copies of a batch. With Spark's default
    batch size, full-text columns use hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to full-text rows."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices covering at most ``chunk_bytes`` of text. An oversized text gets its own slice."""
    return iter_row_chunks(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), chunk_bytes
    )


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that returns one value per text."""
    _limit_arrow_batch_size(spark)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, chunk_bytes):
                yield kernel(texts[row_slice])
            # Workers are reused across tasks and would otherwise retain peak memory that the executor could use.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when its result is filtered.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that tasks can call to obtain ``factory(*args)``.

    ``args`` must be plain data of bounded size. Each Python worker builds the object once and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
