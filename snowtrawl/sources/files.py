"""Directory listing and small text file I/O on any file system that Spark is configured for."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    nr_files: int
    nr_bytes: int


class Folder:
    """A directory on local disk, HDFS or object storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def hadoop_path(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return (
            self.file_system.makeQualified(self.hadoop_path(name))
            .toUri()
            .toASCIIString()
        )

    def qualified(self) -> str:
        """Return the directory's absolute path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path()).toString()

    def exists(self, name: str) -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or ``[]`` if it is missing. Names must not contain commas."""
        parent = self.file_system.makeQualified(self.hadoop_path(subdir))
        if not self.file_system.exists(parent):
            return []
        # Concatenate the paths in the JVM, because fetching entries one by one costs several Py4J calls each.
        statuses = self.file_system.listStatus(parent)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(filter(None, listing[1:-1].replace(f"{parent}/", "").split(",")))

    def usage(self, subdir: str) -> DiskUsage:
        summary = self.file_system.getContentSummary(self.hadoop_path(subdir))
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def create(self, name: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path(name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination's parent directory must exist."""
        if not self.file_system.rename(
            self.hadoop_path(name), self.hadoop_path(new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def read(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
