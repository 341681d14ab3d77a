"""Versioned Parquet storage with atomic multi-table commits.

Spark commits one output directory at a time, but a load or delete must update several tables
atomically. Each write therefore goes to its own directory under ``data/``, and a numbered manifest
under ``versions/`` lists the directories that make up each table. If a job fails or is stopped
before committing its manifest, none of its writes are visible to readers. Files are never
overwritten or deleted, so a reader can keep using the snapshot it opened.

Version 0 has no manifest and consists of any ``<table>.parquet`` files or directories in the root.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ticscope.errors import ConcurrentWriteError, MissingInputError
from ticscope.model import Model, empty_table
from ticscope.schema import INPUT_TABLES, MODEL_TABLES
from ticscope.session import run_concurrently
from ticscope.sources.files import Folder

# Partition column used to split a single write between two tables.
_ARTIFACTS_FOLDER = "set_aside"

# Matches names generated by ``new_folder``. Anything else under ``data/`` is not managed by the warehouse.
_DATA_FOLDER = re.compile(r"\d+-[0-9a-f]{32}")


@dataclass
class Snapshot:
    """The warehouse tables at a specific version.

    ``progress`` holds the last batch ID applied from each feed, and ``notes`` holds arbitrary job
    metadata that is committed with the data.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    artifacts: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the schema of ``like``, or raise if unset."""
        if name not in self:
            if like is None:
                raise MissingInputError(f"No table {name} in {self.root}")
            return empty_table(self.spark, like.schema)
        schema = StructType.fromJson(self.schemas[name])
        if not self.folders[name]:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self.folders[name])

    @property
    def model(self) -> Model:
        """A point-in-time view of the model tables, isolated from later writes."""
        snapshot = Snapshot(
            self.spark, self.root, self.version, dict(self.folders), dict(self.schemas)
        )
        return Model(
            self.spark,
            {
                name: partial(snapshot.read, name)
                for name in MODEL_TABLES
                if name in self
            },
        )

    def fingerprint(self, name: str) -> str:
        """Return a hash for detecting possible changes to a table without scanning it.

        Managed directories are immutable, so their paths are sufficient. For external paths, the hash
        also covers the file count, total size and modification time.
        """
        data_prefix = f"{self.root}/data/"
        signatures = [
            (
                path.removeprefix(data_prefix)
                if path.startswith(data_prefix)
                else (path, Folder(self.spark, path).state())
            )
            for path in self.folders.get(name, [])
        ]
        return hashlib.sha256(json.dumps(signatures).encode()).hexdigest()

    def new_folder(self, name: str) -> str:
        """Return a unique path for data that a later version may reference."""
        return f"{self.root}/data/{name}/{self.version + 1}-{uuid.uuid4().hex}"

    def manifest(self) -> str:
        """Serialize this version to JSON. Internal paths are relative so the warehouse can be moved or copied."""
        sections = {
            attr: getattr(self, attr)
            for attr in ("folders", "schemas", "artifacts", "progress", "notes")
        }
        return json.dumps(_rebase_manifest(sections, f"{self.root}/", "./"))


def _rebase_manifest(manifest: dict, old_prefix: str, new_prefix: str) -> dict:
    def rebase_path(path: str) -> str:
        return (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )

    folders = {
        name: [rebase_path(path) for path in paths]
        for name, paths in manifest["folders"].items()
    }
    artifacts = {
        name: rebase_path(path) for name, path in manifest["artifacts"].items()
    }
    return {**manifest, "folders": folders, "artifacts": artifacts}


class Transaction(Snapshot):
    """The next, uncommitted version. Its writes are visible only within the transaction until commit."""

    def append(self, tables: Mapping[str, DataFrame], **options: str) -> None:
        """Append to the given tables concurrently, passing ``options`` to the Parquet writer."""
        targets = {name: self.new_folder(name) for name in tables}
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.options(**options).parquet(targets[name]),
            tables,
        )
        for name, df in tables.items():
            self.adopt(name, df.schema, [targets[name]])

    def last_appended(self, name: str, num_appends: int = 1) -> DataFrame:
        """Read only the files written by a table's last ``num_appends`` appends."""
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *self.folders[name][-num_appends:]
        )

    def take_back(self, name: str, num_appends: int) -> None:
        """Roll back a table's last ``num_appends`` appends in the next version."""
        if num_appends and name in self:
            self.folders[name] = self.folders[name][:-num_appends]

    def annotate(self, name: str, column: str, metadata: dict) -> None:
        """Set column metadata describing the table's current data. The next write to the table clears it."""
        schema = StructType.fromJson(self.schemas[name])
        schema[column].metadata = metadata
        self.schemas[name] = schema.jsonValue()

    def new_artifact(self, name: str) -> str:
        """Register and return a new path for an artifact, such as a fitted model, to commit with the tables."""
        self.artifacts[name] = self.new_folder(name)
        return self.artifacts[name]

    def replace(self, tables: Mapping[str, DataFrame], **options: str) -> None:
        """Overwrite the given tables. The new rows may be derived from the existing ones."""
        self.clear(*tables)
        self.append(tables, **options)

    def drop(self, *names: str) -> None:
        """Drop the given tables from the next version."""
        self.folders = {
            name: folders for name, folders in self.folders.items() if name not in names
        }

    def clear(self, *names: str) -> None:
        """Truncate the given tables, ignoring any that do not exist."""
        self.folders.update({name: [] for name in names if name in self})

    def append_split(
        self, df: DataFrame, reason_col: str, accepted_table: str, rejected_table: str
    ) -> None:
        """In one pass, append rows with a null ``reason_col`` to ``accepted_table`` and the rest to ``rejected_table``."""
        target = self.new_folder(accepted_table)
        df.withColumn(
            _ARTIFACTS_FOLDER, F.col(reason_col).isNotNull()
        ).write.partitionBy(_ARTIFACTS_FOLDER).parquet(target)
        output_folder = Folder(self.spark, target)
        for name, schema, partition in (
            (accepted_table, df.drop(reason_col).schema, f"{_ARTIFACTS_FOLDER}=false"),
            (rejected_table, df.schema, f"{_ARTIFACTS_FOLDER}=true"),
        ):
            self.adopt(
                name,
                schema,
                [f"{target}/{partition}"] if output_folder.has(partition) else [],
            )

    def claim(self, feed: str, batch_id: int) -> bool:
        """Mark ``batch_id`` of ``feed`` as applied by this transaction. Return False if it was already applied."""
        if feed in self.progress and batch_id <= self.progress[feed]:
            return False
        self.progress[feed] = batch_id
        return True

    def adopt(self, name: str, schema: StructType, folders: list[str]) -> None:
        """Register existing data directories with a table. Raise ``ValueError`` on a schema mismatch."""
        existing_folders = self.folders.get(name, [])
        if existing_folders and _column_types(schema) != _column_types(
            StructType.fromJson(self.schemas[name])
        ):
            raise ValueError(
                f"The rows added to {name} don't have its columns: {schema.simpleString()}"
            )
        self.folders[name] = [*existing_folders, *folders]
        self.schemas[name] = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        ).jsonValue()


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Warehouse:
    """A directory of versioned tables that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._versions = Folder(spark, f"{self.root}/versions")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.spark, self.root, **self._latest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        change = Transaction(self.spark, self.root, **self._latest())
        initial_manifest = change.manifest()
        yield change
        if change.manifest() == initial_manifest:
            return
        try:
            self._versions.create_text(
                _manifest_name(change.version + 1), change.manifest()
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was published by another job") from exc

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for an external retention job to delete.

        They contain replaced rows and the output of failed jobs. Call only when no writer is running.
        """
        latest = self.snapshot()
        paths = [
            *latest.artifacts.values(),
            *(path for folders in latest.folders.values() for path in folders),
        ]
        referenced = {*paths, *(path.rpartition("/")[0] for path in paths)}
        data_folder = Folder(self.spark, f"{self.root}/data")
        tables = [
            Folder(self.spark, f"{data_folder.uri}/{name}")
            for name in data_folder.names()
        ]
        existing = {
            f"{table.uri}/{name}"
            for table in tables
            for name in table.names()
            if _DATA_FOLDER.fullmatch(name)
        }
        return sorted(existing - referenced)

    def _latest(self) -> dict:
        version = self._latest_version()
        if version > 0:
            manifest = json.loads(self._versions.read_text(_manifest_name(version)))
            return {
                "version": version,
                **_rebase_manifest(manifest, "./", f"{self.root}/"),
            }
        root = Folder(self.spark, self.root)
        tables = [
            table
            for name, table in {**INPUT_TABLES, **MODEL_TABLES}.items()
            if root.has(f"{name}.parquet")
        ]
        return {
            "folders": {
                table.name: [f"{self.root}/{table.name}.parquet"] for table in tables
            },
            "schemas": {table.name: table.schema.jsonValue() for table in tables},
        }

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._versions.has(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
