"""Helpers for small metadata files stored alongside the data, on any file system Spark writes to."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a random name that is unique across writers."""
    return uuid.uuid4().hex


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._path_type(self._root, name)

    def _entries(self) -> list[Any]:
        return (
            list(self._files.listStatus(self._root))
            if self._files.exists(self._root)
            else []
        )

    def qualified(self) -> str:
        """Return the fully qualified path, resolved against the file system and working directory."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> str:
        """Create the directory if needed and return its fully qualified URI, which is the same on every node."""
        self._files.mkdirs(self._root)
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the names of the files and subdirectories."""
        return [entry.getPath().getName() for entry in self._entries()]

    def listing(self) -> list[tuple[str, int, int]]:
        """List the name, size and modification time of each entry, sorted by name."""
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in self._entries()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def modified_at(self, name: str) -> float | None:
        """Return the file's modification time in seconds on the file system's clock, or ``None`` if it is missing."""
        try:
            return (
                self._files.getFileStatus(self._child(name)).getModificationTime()
                / 1000
            )
        except Py4JJavaError:
            if self.has(name):
                raise
            return None

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._child(name), True).close()

    def is_plain_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def remove_file(self, name: str) -> None:
        """Delete a file. Callers must only pass files that they named and wrote themselves."""
        self._files.delete(self._child(name), False)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{unique_name()}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            self.remove_file(temp_name)
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class Journal:
    """Append-only log of JSON files, numbered consecutively from 1. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def newest(self) -> tuple[int, Any]:
        """Return the latest number and entry, or ``(0, None)``. Uses exponential search to avoid a directory listing."""
        low, high = 0, 1
        while self._folder.has(_entry_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.has(_entry_name(mid)) else (low, mid)
            )
        return low, self._folder.read_json(_entry_name(low)) if low else None

    def add(self, number: int, entry: Any) -> None:
        """Write the next entry in the sequence. Raises ``FileExistsError`` if a concurrent writer wrote it first."""
        self._folder.create_json(_entry_name(number), entry)


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the files or directory entries at ``paths`` to detect changes."""
    digest = hashlib.sha256()
    for path in paths:
        digest.update(json.dumps([path, Folder(spark, path).listing()]).encode())
    return digest.hexdigest()
