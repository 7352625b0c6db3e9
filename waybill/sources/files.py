"""Directory operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark supports.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._storage = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._storage.exists(self._root):
            return []
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._storage.listStatus(self._root)
        )
        if not paths:
            return []
        # Fetch as one "{path,path}" string: a Py4J call per entry would dominate a large listing.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        names = f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including everything under it."""
        return self._storage.getContentSummary(self._entry(name)).getLength()

    def age_in_name_order(self) -> None:
        """Set the entries' modification times one millisecond apart, in numeric name order."""
        entries = [self._entry(name) for name in sorted(self.names(), key=len)]

        def get_mtimes() -> list[int]:
            return [
                self._storage.getFileStatus(entry).getModificationTime()
                for entry in entries
            ]

        max_mtime = max(get_mtimes(), default=0)
        target_mtimes = list(range(max_mtime - len(entries) + 1, max_mtime + 1))
        for entry, mtime_ms in zip(entries, target_mtimes, strict=True):
            self._storage.setTimes(entry, mtime_ms, -1)
        if get_mtimes() != target_mtimes:
            raise OSError(f"The storage of {self.path} does not let file times be set")

    def is_local(self) -> bool:
        """Return whether the directory is accessed through the local file system."""
        return self._storage.getUri().getScheme() == "file"

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self._storage.mkdirs(self._entry(name)):
            raise OSError(f"Could not create {self.child(name)}")

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return the value stored as a subdirectory name, set to `default_factory()` if absent."""
        if not self.names():
            self.make(default_factory())
        return self.names()[0]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry."""
        if not self._storage.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created, if it exists."""
        self._storage.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)
