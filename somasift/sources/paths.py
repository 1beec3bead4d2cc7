"""Paths on any file system that Spark supports: HDFS, an object store or the local disk."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper for listing directories and reading or writing small metadata files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Like `uri`, but unescaped, as Spark's readers and writers expect."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a directory."""
        if not self.is_folder():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, text: str, encoding: str = "utf-8") -> None:
        self.write_bytes(text.encode(encoding))

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails without overwriting if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy_to(self, target: SharedPath) -> None:
        """Copy a small file or directory to a new path."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        copy_args = self._file_system, self._path, target._file_system, target._path
        file_util.copy(*copy_args, False, False, self.spark._jsc.hadoopConfiguration())

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value, indent=1) + "\n")

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def make_temporary_child(self, name: str) -> SharedPath:
        """Create a subdirectory that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(str(child))
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, name: str) -> Iterator[SharedPath]:
        """Create a subdirectory that is deleted when the context exits."""
        child = self.make_temporary_child(name)
        try:
            yield child
        finally:
            self._file_system.delete(child._path, True)
