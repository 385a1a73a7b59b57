"""Lightweight file operations on the session's configured Hadoop file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Container

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString().rstrip("/")

    def child(self, name: str) -> Folder:
        subdir = copy.copy(self)
        subdir.location = f"{self.location}/{name}"
        return subdir

    def exists(self) -> bool:
        return self._files.exists(self._path())

    def names(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path())
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob `pattern`, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError instead of overwriting an existing file."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def create_for_this_process(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on process exit."""
        if self.exists():
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path())
        self._files.deleteOnExit(self._path())

    def draft(self, prefix: str = "") -> OwnedFolder:
        """Return a randomly named subdirectory owned by this process, without creating it."""
        return OwnedFolder(self, prefix)

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")


class OwnedFolder:
    """A subdirectory named and written by this process, and therefore the only kind it may delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.folder = parent.child(prefix + uuid.uuid4().hex)
        self.parts: list[Folder] = []

    def discard_except(self, retained_paths: Container[str]) -> None:
        """Delete this directory except for `retained_paths`, which may include the directory or any of its `parts`."""
        if self.folder.location in retained_paths:
            return
        unused_parts = [
            part for part in self.parts if part.location not in retained_paths
        ]
        for folder in (
            unused_parts if len(unused_parts) < len(self.parts) else [self.folder]
        ):
            folder._files.delete(folder._path(), True)
