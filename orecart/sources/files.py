"""File listing and JSON metadata I/O on any file system Spark is configured for (HDFS, S3A, local)."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# Folders created by this process, which are the only ones it may delete.
_owned_folders: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It never reads or writes table rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with this file system's scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def last_matches(self, pattern: str) -> Iterator[str]:
        """Iterate over the paths that match ``pattern`` in descending order, fetching them lazily from the JVM."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def claim(self, folder: str) -> None:
        """Register ``folder`` as owned by this run before creating it. Does nothing if it already exists."""
        if not self.exists(folder):
            _owned_folders.add(self.qualified(folder))

    def remove_own(self, folder: str) -> bool:
        """Delete ``folder`` only if this run created it. Return True if it does not exist afterwards."""
        if self.qualified(folder) in _owned_folders:
            self._system.delete(self._path(folder), True)
            _owned_folders.discard(self.qualified(folder))
        return not self.exists(folder)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> Any:
        """Return the parsed JSON at ``path``, or None if the file is missing or partially written."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write ``value`` to ``path`` as JSON, overwriting any existing file."""
        self.write_bytes(path, json.dumps(value).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically, so a stream watching the folder never reads a partial file."""
        folder, name = posixpath.split(path)
        temp_path = f"{folder}/.{name}"
        self.write_json(temp_path, value)
        self.move(temp_path, path)
