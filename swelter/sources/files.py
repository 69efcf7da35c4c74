"""Hadoop file system operations that Spark's readers and writers don't provide."""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def has_visible_entries(self, directory: str) -> bool:
        """Return whether the directory has entries Spark would read. Names starting with ``_`` or ``.`` are hidden."""
        return bool(self._system.globStatus(self._path(f"{directory}/[^_.]*")))

    def partition_values(self, directory: str, column: str) -> list[str]:
        """List the values of the ``column=value`` partitions in a directory, which need not exist."""
        entries = self._system.globStatus(self._path(f"{directory}/{column}=*")) or []
        return [entry.getPath().getName().partition("=")[2] for entry in entries]

    def count_numbered(self, directory: str) -> int:
        """Count the entries named 1, 2, 3 and so on, using binary search instead of a directory listing."""
        upper_bound = 1
        while self.exists(f"{directory}/{upper_bound}"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.exists(f"{directory}/{n}"),
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(
                f"{target} exists: is another job writing to the same place?"
            )
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remember(self, path: str, text: str) -> str:
        """Write ``text`` if the file doesn't exist, and return the file's contents."""
        if self.exists(path):
            return self.read_text(path)
        temp_path = f"{path}.{uuid4().hex}"
        self.create_text(temp_path, text)
        self.rename(temp_path, path)
        return text

    @contextmanager
    def temporary_folder(self, path: str) -> Iterator[None]:
        """Create a temporary directory and delete it on exit. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(
                f"{path} exists, so it can't serve as a temporary folder"
            )
        self._system.mkdirs(self._path(path))
        try:
            yield
        finally:
            self._system.delete(self._path(path), True)
