"""Minimal metadata operations for any file system Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return `path` as a fully qualified, percent-encoded URI."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def has_match(self, pattern: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def matches(self, pattern: str) -> dict[str, int | None]:
        """Map each path matching the glob `pattern` to its size, or None for a folder."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return {
            s.getPath().toString(): s.getLen() if s.isFile() else None for s in statuses
        }

    def names_in(self, folder: str) -> list[str]:
        """List the names of the entries in `folder`."""
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError instead of overwriting."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class ManagedFolder(FileSystem):
    """A new, uniquely named folder. It is the only kind of path the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        folder = self._hadoop.makeQualified(
            self._path(parent, f"{prefix}-{uuid4().hex}")
        )
        self._hadoop.mkdirs(folder)
        self.path = folder.toString()

    def remove(self) -> None:
        self._hadoop.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._hadoop.deleteOnExit(self._path(self.path))
