"""Directory utilities for any file system accessible from the Spark session."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist. Paths resolve exactly as they do in ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including subdirectories. The directory must exist."""
        return self._system.getContentSummary(self._path).getLength()

    def has_file(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def read_file(self, name: str) -> bytes:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, name: str, content: bytes) -> str:
        """Create a file atomically and return its URI."""
        temp_path = self._new_path(self._path, f"_{name}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not create {self.uri}/{name}")
        return f"{self.uri}/{name}"


class OwnedFolder(Folder):
    """A directory created by this instance. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def resolve_worker_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Spark URI to a PyArrow file system and path, since Python workers have no JVM access."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("//")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
