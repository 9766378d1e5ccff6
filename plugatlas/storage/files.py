"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def full_name(self) -> str:
        """Return the fully qualified path, including scheme and host, which is independent of the session."""
        return self._system.makeQualified(self._handle).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._handle).toUri().getPath()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def modified_millis(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(self._handle).getModificationTime()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, atomically if the file system supports it. Fail if the target exists."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Create this file by renaming a temporary file, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._handle) or []
