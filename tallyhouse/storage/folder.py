"""Small-file operations on any file system that Spark can access."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class Usage(NamedTuple):
    size: int
    files: int


class Folder:
    """A folder on a Hadoop-compatible file system. Paths passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self, name: str) -> str:
        """Create a subfolder and return its path."""
        self._files.mkdirs(self._child(name))
        return self.path(name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, name: str) -> list[str]:
        """List a subfolder's entries, excluding the hidden ones that Spark also ignores."""
        if not self.exists(name):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        )
        return sorted(
            entry_name
            for entry_name in entry_names
            if not entry_name.startswith(("_", "."))
        )

    def usage(self) -> Usage:
        """Return the size in bytes and the file count, excluding Spark's ``_SUCCESS`` marker."""
        summary = self._files.getContentSummary(self._new_path(self.uri))
        return Usage(
            summary.getLength(), summary.getFileCount() - self.exists("_SUCCESS")
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def _child(self, name: str):
        return self._new_path(self.path(name))


class OwnedFolder(Folder):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._new_path(self.uri), True)

    def remove_at_exit(self) -> None:
        """Create the folder now and register it for deletion when the application exits."""
        hadoop_path = self._new_path(self.uri)
        self._files.mkdirs(hadoop_path)
        self._files.deleteOnExit(hadoop_path)
