"""File listing and basic I/O through the session's Hadoop file systems (HDFS, S3, local)."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from loanlake.clock import from_micros


@dataclass(frozen=True)
class FileEntry:
    """A file or directory. ``uri`` matches the format of Spark's ``_metadata.file_path``."""

    name: str
    path: str
    uri: str
    is_folder: bool
    modified_at: datetime


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which would otherwise expand it as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._scala = spark._jvm.scala
        self._hadoop = spark._jvm.org.apache.hadoop
        self._as_path = self._hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._location = self._as_path(path)
        self._system = self._location.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._location).toString()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def _statuses(self) -> list:
        return list(self._system.listStatus(self._location)) if self.exists() else []

    def names(self) -> list[str]:
        """Return sorted entry names, fetched as one string to avoid a slow JVM call per entry."""
        if not self.exists():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        listing = self._scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def entries(self) -> list[FileEntry]:
        """List entries sorted by name, skipping hidden ones as Spark does."""
        entries = []
        for status in self._statuses():
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                uri = self._as_path(path).toUri().toString()
                modified_at = from_micros(status.getModificationTime() * 1000)
                entries.append(
                    FileEntry(name, path, uri, status.isDirectory(), modified_at)
                )
        return sorted(entries, key=lambda entry: entry.name)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def first_bytes(self, name: str, num_bytes: int) -> bytes:
        """Read a file's first ``num_bytes``, decompressing if its extension matches a codec."""
        file_path = self._child(name)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(file_path)
        stream = self._system.open(file_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        size = self._system.getFileStatus(self._child(name)).getLen()
        return self.first_bytes(name, size).decode()

    def create(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._location)

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Publish a fully written entry to another directory with an atomic rename."""
        target.create()
        if not self._system.rename(self._child(name), target._child(new_name)):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class TemporaryFolder(Folder):
    """A new, randomly named temporary directory. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/loanlake-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
