"""Paths on any Hadoop-compatible file system, for directories and small marker files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolved
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size of the file or directory tree in bytes, or 0 if it doesn't exist."""
        file_system, path = self._resolved
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def names(self) -> list[str]:
        """List the directory's entries, excluding the hidden ones that Spark's readers skip."""
        file_system, path = self._resolved
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name for name in names if not name.startswith(("_", ".")) or "=" in name
        )

    def stamp(self) -> tuple[int, int, int]:
        """Return the path's modification time, recursive file count and total size in bytes."""
        file_system, path = self._resolved
        status = file_system.getFileStatus(path)
        summary = file_system.getContentSummary(path)
        return status.getModificationTime(), summary.getFileCount(), summary.getLength()

    def move_to(self, target: Location) -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        (file_system, path), (_, target_path) = self._resolved, target._resolved
        if not file_system.exists(target_path.getParent()):
            file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        file_system, path = self._resolved
        file_system.mkdirs(path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        file_system, path = self._resolved
        if not file_system.exists(path):
            return ""
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        file_system, path = self._resolved
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Yield a unique subdirectory that is deleted on success and kept on failure."""
        work_dir = self / uuid.uuid4().hex
        yield work_dir
        file_system, path = work_dir._resolved
        file_system.delete(path, True)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a unique subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolved
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
