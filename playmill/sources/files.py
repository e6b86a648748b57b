"""Helpers for small metadata and marker files on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Never deletes or renames."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def touch(self, name: str) -> None:
        """Create an empty file; fails if it exists."""
        self._system.create(self._to_path(self._root, name), False).close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file; fails if it exists."""
        with closing(
            self._system.create(self._to_path(self._root, name), False)
        ) as stream:
            stream.write(json.dumps(content).encode())

    def read_json(self, name: str) -> Any:
        with closing(self._system.open(self._to_path(self._root, name))) as stream:
            return json.loads(stream.readAllBytes())


def to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the streaming file source rejects file paths."""
    if not Folder(spark, path).is_file():
        return path
    parent, sep, name = path.rpartition("/")
    return f"{parent}{sep}{{{name}}}"
