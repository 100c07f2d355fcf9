"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory and its small text files. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._files.makeQualified(self._path).depth()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's files and subdirectories."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def walk(
        self, should_recurse: Callable[[str], bool]
    ) -> Iterator[tuple[str, int | None]]:
        """Recursively yield each file's relative path and size. Directories skipped by name have size None."""
        stack = [("", self._path)]
        while stack:
            prefix, directory = stack.pop()
            for entry in self._files.listStatus(directory):
                name = (path := entry.getPath()).getName()
                if not entry.isDirectory():
                    yield prefix + name, entry.getLen()
                elif should_recurse(name):
                    stack.append((f"{prefix}{name}/", path))
                else:
                    yield prefix + name, None

    def read(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        if self.holds(name):
            return False
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        return self._files.rename(temp_path, self._new_path(self._path, name))
