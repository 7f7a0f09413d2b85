"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, location: str) -> JavaObject:
        """Convert the location to a Hadoop Path."""
        return self._path_class(str(location))

    def absolute(self, location: str) -> str:
        """Return the fully qualified URI of the location."""
        return self.system.makeQualified(self.path(location)).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        return self.system.exists(self.path(location))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def locations(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the files and directories matching a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.system.open(self.path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, content: str) -> None:
        """Write a small UTF-8 file."""
        stream = self.system.create(self.path(location))
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def publish_text(self, location: str, content: str) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self.path(f"{location}.{uuid4().hex}.draft")
        self.write_text(temp_path.toString(), content)
        if self.exists(location) or not self.system.rename(
            temp_path, self.path(location)
        ):
            self.system.delete(temp_path, False)
            raise FileExistsError(location)

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self.system.globStatus(self.path(pattern)) or []
