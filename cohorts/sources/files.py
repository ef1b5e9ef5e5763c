"""File utilities for any file system accessible through the session's Hadoop configuration."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return (
            self._system.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._to_path(self / name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._system.listStatus(self._to_path(self.path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def scanned_file_name(self) -> Column:
        """Return each scanned row's file path relative to this directory, to distinguish files across subdirectories."""
        depth = urlsplit(self.uri).path.rstrip("/").count("/")
        relative_path = F.regexp_extract(
            "_metadata.file_path", f"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(.+)", 1
        )
        encoded_path = F.when(relative_path != "", relative_path).otherwise(
            F.col("_metadata.file_name")
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

    def read(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self / f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._system.rename(
            temp_path, self._to_path(self / name)
        ):
            raise FileExistsError(self / name)
