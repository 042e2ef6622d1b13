"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str | None = None) -> bool:
        """Return whether this folder exists or, if `name` is given, whether it contains an entry with that name."""
        return (
            self._files.exists(self._hadoop_path(self._root, name))
            if name
            else self._files.isDirectory(self._root)
        )

    def names(self) -> list[str]:
        """List the names of this folder's files and subfolders, sorted and non-recursively."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size_of(self, uri: str) -> int:
        """Return the size in bytes of a file on the same file system."""
        return self._files.getFileStatus(self._hadoop_path(unquote(uri))).getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._root, f".draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another run has written {self.path}/{name} in the meantime"
            )


def get_total_bytes(spark: SparkSession, uris: Sequence[str], at_most: int) -> int:
    """Return the total size in bytes of a table's files, capped at `at_most`."""
    total_bytes = 0
    folder = uris and Folder(spark, unquote(uris[0]))
    for uri in uris:
        total_bytes += folder.size_of(uri)
        if total_bytes >= at_most:
            return at_most
    return total_bytes


class CommitLog:
    """A log of versioned JSON files. Adding a file commits a write, and the highest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version, or 0 if nothing has been committed."""
        matches = (re.fullmatch(r"(\d+)\.json", name) for name in self._folder.names())
        return max((int(match[1]) for match in matches if match), default=0)

    def path(self, version: int) -> str:
        return f"{self._folder.path}/{self._name(version)}"

    def read(self, version: int) -> str:
        return self._folder.read_text(self._name(version))

    def add(self, version: int, text: str) -> None:
        self._folder.create_text(self._name(version), text)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
