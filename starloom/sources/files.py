"""Metadata operations on any file system that Spark supports. This module never reads or writes table data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def total_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def children(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def rename(self, path: str, target: str) -> None:
        if not self._fs.rename(self._path(path), self._path(target)):
            raise OSError(f"Cannot rename {path} to {target}.")

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder that is deleted on application exit unless removed earlier."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(path)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)
        return ManagedFolder(path, self._fs, hadoop_path)


class ManagedFolder:
    """A folder created by :meth:`FileSystem.new_folder`. The library never deletes any other kind of path."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._fs = fs
        self._handle = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._handle, True)
        self._fs.cancelDeleteOnExit(self._handle)
