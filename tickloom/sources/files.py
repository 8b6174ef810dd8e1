"""File utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def ensure_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return this file's text, creating it from ``default_factory`` if it does not exist."""
        if not self.exists():
            self.create_text(default_factory())
        return self.read_text()


class OwnedFolder(Location):
    """A folder created by this process. These are the only folders it is allowed to delete."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self.ensure_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
