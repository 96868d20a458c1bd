"""File and directory operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# The JVM splits larger responses into two TCP packets, and the second waits 40 ms for a delayed ACK of the first.
BYTES_PER_CALL = 4096

# Directories created by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    is_folder: bool


def without_globbing(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    @cached_property
    def _codecs(self):
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)

    def _resolve(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory, sorted by name. A file returns its own entry; a missing path returns an empty list."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        statuses = (
            (status.getPath().toString(), status)
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            FileEntry(entry_path.rpartition("/")[2], entry_path, status.isDirectory())
            for entry_path, status in statuses
        )

    def folders(self, path: str) -> list[FileEntry]:
        return [entry for entry in self.entries(path) if entry.is_folder]

    def data_files(self, path: str) -> list[str]:
        """Recursively list files in name order, skipping hidden entries and markers such as `_SUCCESS`."""
        file_paths = []
        for entry in self.entries(path):
            if not entry.name.startswith(("_", ".")):
                file_paths += (
                    self.data_files(entry.path) if entry.is_folder else [entry.path]
                )
        return file_paths

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below a path."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in directory listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Convert a listed path to the URI format used by `_metadata.file_path`."""
        return self._new_path(path).toUri().toString()

    def new_folder(self, parent: str, prefix: str, remove_at_exit: bool = False) -> str:
        """Create a uniquely named directory, optionally deleting it when the application exits."""
        fs, hadoop_path = self._resolve(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        fs.mkdirs(hadoop_path)
        if remove_at_exit:
            fs.deleteOnExit(hadoop_path)
        self.record_as_own([self.qualified(hadoop_path.toString())])
        return hadoop_path.toString()

    def record_as_own(self, directories: Iterable[str]) -> None:
        """Register directories just created by this process's Spark jobs. Paths must be fully qualified."""
        _owned_folders.update(directories)

    def remove_if_own(self, directory: str) -> bool:
        """Delete a directory if this process created it, and return whether it was deleted."""
        directory = self.qualified(directory)
        if directory not in _owned_folders:
            return False
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)
        _owned_folders.difference_update(
            [
                owned_dir
                for owned_dir in list(_owned_folders)
                if f"{owned_dir}/".startswith(f"{directory}/")
            ]
        )
        return not fs.exists(hadoop_path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the context exits."""
        temp_dir = self.new_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self.remove_if_own(temp_dir)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        fs, destination_path = self._resolve(destination)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(self._new_path(source), destination_path):
            raise OSError(f"could not move {source} to {destination}")

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes of a file's content, decompressing it based on its extension."""
        fs, hadoop_path = self._resolve(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return _read_bytes(stream, num_bytes)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return _read_bytes(stream).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


def _read_bytes(stream, limit: int = sys.maxsize) -> bytes:
    """Read a Java input stream until EOF, up to `limit` bytes."""
    chunks = []
    for offset in range(0, limit, BYTES_PER_CALL):
        chunks.append(stream.readNBytes(min(BYTES_PER_CALL, limit - offset)))
        if len(chunks[-1]) < BYTES_PER_CALL:
            break
    return b"".join(chunks)
