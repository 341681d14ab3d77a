"""Lightweight file operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._path_type(path))
        self.uri: str = self._path.toString()

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def state(self) -> tuple[int, int, int]:
        """Return the recursive file count, the total size in bytes and the directory's modification time."""
        summary = self._files.getContentSummary(self._path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            self._files.getFileStatus(self._path).getModificationTime(),
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
