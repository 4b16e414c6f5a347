"""Helpers for listing, renaming and small-file I/O on the cluster's file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Its methods never overwrite or delete files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(self._path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self / name))

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._fs.globStatus(self._path(f"{literal_path(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def move(self, name: str, target: str) -> None:
        """Rename a file or folder to `target`, which must be on the same file system and must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(self / name), destination):
            raise OSError(f"cannot move {self / name} to {target}")

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._fs.create(self._path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())
