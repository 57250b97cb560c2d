"""Folder listings and marker files on any file system accessible to the Spark session."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a table's folder. Handles layout and metadata, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._path_of(path))

    @property
    def uri(self) -> str:
        """The fully qualified, unescaped URI, resolved against the session's default file system."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path_of(self._path, name), False).close()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._path_of(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only for temporary folders created by this application."""
        self._files.deleteOnExit(self._path)
