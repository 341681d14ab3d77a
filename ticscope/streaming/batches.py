"""Write a stream to a warehouse with exactly-once micro-batch processing.

Samples can arrive days late and must not be dropped, so a watermark could never evict state from
a state store. State is kept in Parquet tables instead, where it is cheap to store, can be queried,
and is joined with adaptive query execution. Batches are append-only: each row stores its batch ID
in the ``batch`` column, and the current row for a key is the one from the latest batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticscope.errors import MissingInputError, StreamResetError
from ticscope.operators.relational import first_per_group, semi_join_with_pushdown
from ticscope.rules import Table
from ticscope.session import materialize
from ticscope.sources.files import Folder
from ticscope.sources.layouts import clustered
from ticscope.sources.warehouse import Transaction, Snapshot, Warehouse

BATCH_COLUMN = "batch"
MERGE_FAN = 8

_STREAM_ID_PREFIX = "stream id of "
_APPEND_COUNT_PREFIX = "appends to "

# By default, Spark silently ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# Callback that processes one micro-batch, given the transaction, the batch's rows and its ID.
BatchJob = Callable[[Transaction, DataFrame, int], None]


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``<folder>/<table>.parquet``."""
    if not Folder(spark, folder).has(f"{table.name}.parquet"):
        raise MissingInputError(
            f"A stream is read from {table.name}.parquet, which is not in {folder}"
        )
    file_or_dir_glob = f"{folder}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(file_or_dir_glob)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    feed: str,
    job: BatchJob,
    trigger_interval: str | None = None,
    state: Sequence[StateTable] = (),
) -> StreamingQuery:
    """Start a streaming query that applies ``job`` to each micro-batch.

    The query runs at ``trigger_interval`` (e.g. ``"1 minute"``), or with the available-now trigger
    if unset. Each batch ID is committed with its rows, so replays after a restart are idempotent:
    a batch that was already committed is skipped. Tables that a batch appends to are compacted
    incrementally, and those in ``state`` are clustered by key during compaction.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/streams/{feed}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as change:
            change.notes[_STREAM_ID_PREFIX + feed] = _stream_id(
                change, checkpoint, feed, batch_id
            )
            if change.claim(feed, batch_id):
                with compacting(change, state):
                    job(change, batch_df, batch_id)

    _stream_id(warehouse.snapshot(), checkpoint, feed)
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.uri
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def _stream_id(
    tables: Snapshot, checkpoint: Folder, feed: str, batch_id: int | None = None
) -> str | None:
    """Validate the checkpoint against the feed's committed progress and return its query ID, if any."""
    query_id = (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.has("metadata")
        else None
    )
    if feed in tables.progress and (
        query_id is None
        or query_id != tables.notes.get(_STREAM_ID_PREFIX + feed, query_id)
    ):
        raise StreamResetError(
            f"{checkpoint.uri} was lost or replaced; restore it, or load into a new warehouse"
        )
    next_id = tables.progress.get(feed, -1) + 1
    if batch_id not in (None, next_id - 1, next_id):
        raise StreamResetError(
            f"{checkpoint.uri} is at batch {batch_id}, but the warehouse expects batch {next_id}"
        )
    return query_id


def process_available(
    stream_df: DataFrame,
    warehouse: Warehouse,
    feed: str,
    job: BatchJob,
    state: Sequence[StateTable] = (),
) -> Snapshot:
    """Process all data that has arrived since the last run and return the resulting snapshot."""
    start_stream(stream_df, warehouse, feed, job, state=state).awaitTermination()
    snapshot = warehouse.snapshot()
    if feed not in snapshot.progress:
        raise MissingInputError(f"No file has arrived for {feed} yet")
    return snapshot


@contextmanager
def compacting(change: Transaction, state: Sequence[StateTable] = ()) -> Iterator[None]:
    """On exit, run tiered compaction on the tables that the block appended to.

    Every ``MERGE_FAN`` single-batch directories are merged into one, every ``MERGE_FAN`` of those
    are merged again, and so on. Both the directory count and write amplification grow
    logarithmically with the number of batches.
    """
    initial_folders = dict(change.folders)
    yield
    arrange_fns = {table.name: table.arrange for table in state}
    compacted = {}
    for name in [
        name
        for name, folders in change.folders.items()
        if folders != initial_folders.get(name)
    ]:
        num_appends = change.notes[_APPEND_COUNT_PREFIX + name] = (
            change.notes.get(_APPEND_COUNT_PREFIX + name, 0) + 1
        )
        num_folders = 1
        while num_appends % MERGE_FAN == 0:
            num_appends = num_appends // MERGE_FAN
            num_folders = num_folders + MERGE_FAN - 1
        if min(num_folders, len(change.folders[name])) > 1:
            df = change.last_appended(name, num_folders)
            compacted[name] = (
                arrange_fns[name](df) if name in arrange_fns else df.hint("rebalance")
            )
            change.take_back(name, num_folders)
    change.append(compacted)


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))


def append_batch(
    change: Transaction, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Tag each DataFrame with ``batch_id`` and append it to its table."""
    change.append({name: with_batch_id(df, batch_id) for name, df in tables.items()})


@dataclass(frozen=True)
class StateTable:
    """A state table that batches append to and query by ``key``."""

    name: str
    key: Sequence[str]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Cluster rows from multiple batches by key for compaction."""
        return clustered(rows, [*self.key, F.xxhash64(*rows.columns)])


class KeyedTable(StateTable):
    """A state table with upsert semantics: a later batch's row supersedes earlier rows with the same ``key``."""

    def current(self, tables: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered by a semi join with ``among``."""
        df = (
            tables.read(self.name)
            if among is None
            else semi_join_with_pushdown(tables.read(self.name), among)
        )
        is_deduplicated = len(tables.folders[self.name]) <= 1
        return (df if is_deduplicated else self._latest(df)).drop(BATCH_COLUMN)

    def arrange(self, rows: DataFrame) -> DataFrame:
        return clustered(self._latest(rows), self.key)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.key, [F.desc(BATCH_COLUMN)])


class HistoryTable(StateTable):
    """A large append-only table from which each batch reads the rows matching its ``key`` values.

    A much smaller ``index`` table records the first batch ID of each key. The minimum ID across the
    matching keys is pushed down to the Parquet reader, which then skips all older files.
    """

    @property
    def index(self) -> StateTable:
        return StateTable(f"{self.name}_index", self.key)

    def add(self, change: Transaction, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows and return them along with all historical rows for the same keys."""
        append_batch(change, batch_id, {self.name: rows})
        return self.recall(change, change.last_appended(self.name), batch_id)

    def recall(
        self,
        change: Transaction,
        rows: DataFrame,
        batch_id: int,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Index new keys and return ``rows`` along with all historical rows for the same keys.

        Unlike ``add``, the caller decides which new rows to store. If their distinct keys are
        already known, pass them as ``keys_df`` to avoid an extra scan.
        """
        index_name = self.index.name
        key_cols = list(self.key)
        rows = with_batch_id(rows, batch_id)
        keys_df = (
            rows.select(*key_cols).distinct()
            if keys_df is None
            else keys_df.select(*key_cols)
        )
        if index_name not in change:
            append_batch(change, batch_id, {index_name: keys_df})
            return rows
        keys_df = materialize(keys_df)
        existing_keys_df = materialize(
            semi_join_with_pushdown(change.read(index_name), keys_df)
        )
        append_batch(
            change,
            batch_id,
            {index_name: keys_df.join(existing_keys_df, key_cols, "left_anti")},
        )
        (min_batch_id,) = existing_keys_df.agg(F.min(BATCH_COLUMN)).first()
        if min_batch_id is None:
            return rows
        history_df = change.read(self.name).where(
            F.col(BATCH_COLUMN).between(min_batch_id, batch_id - 1)
        )
        return rows.unionByName(
            materialize(
                semi_join_with_pushdown(history_df, existing_keys_df.select(*key_cols))
            )
        )
