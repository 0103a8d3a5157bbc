"""Lightweight file utilities for any file system accessible to the Spark session."""

from copy import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, fully qualified using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return self._at(self._location.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._path())

    def is_file(self) -> bool:
        return self._files.isFile(self._path())

    def children(self) -> list["SharedPath"]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path())
        )
        return [self / name for name in sorted(names)]

    def usage(self) -> tuple[int, int]:
        """Return the directory's recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path())
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path())

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path(), target._path()):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file in place. Not atomic: an interruption can leave a partial file."""
        stream = self._files.create(self._path(), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{self}.draft")
        temp_path.write_text(text)
        temp_path.move_to(self)

    def remove(self) -> None:
        """Delete the path recursively. Only use on working directories the caller created."""
        self._files.delete(self._path(), True)

    def _at(self, location: str) -> "SharedPath":
        new_path = copy(self)
        new_path._location = location
        return new_path

    def _path(self) -> JavaObject:
        return self._new_path(self._location)
