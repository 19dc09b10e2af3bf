"""Hadoop FileSystem directory operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._fs.isDirectory(self._root)

    def encloses(self, path: str) -> bool:
        """Return whether a fully qualified path is this directory or one of its descendants."""
        return f"{path}/".startswith(
            f"{self._fs.makeQualified(self._root).toString()}/"
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of the entry names that start with ``prefix``."""
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise OSError if the destination exists or the rename fails."""
        if self.holds(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers should only delete entries they wrote."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)
