"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def path_digest(path: str) -> str:
    """Return a short, deterministic hash of a path."""
    return uuid.uuid5(uuid.NAMESPACE_URL, str(path).rstrip("/")).hex


class Folder:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._path_class(path)).toString()

    def _entry(self, name: str):
        return self._path_class(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def create(self, name: str = ".") -> None:
        """Create this directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def settled(self, name: str, initial_text: str) -> str:
        """Read a text file, first creating it with `initial_text` if it does not exist."""
        if not self.has(name):
            self.write_text(name, initial_text)
        return self.read_text(name)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Jobs must only delete ones created in the same run."""
        if not self._files.delete(self._entry(name), True):
            raise OSError(f"Could not remove {self.path_of(name)}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"Could not rename {self.path_of(name)} to {new_name}")
