"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it atomically with ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a newly written file or folder. The destination must not already exist."""
        if self.has(dst) or not self._system.rename(self._entry(src), self._entry(dst)):
            raise FileExistsError(f"Another run has written {self._entry(dst)}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create a new temporary folder that is deleted recursively on process exit."""
        if self._system.exists(self._path):
            raise FileExistsError(f"{self._path} exists already")
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        self._system.delete(self._path, True)

    def _entry(self, name: str):
        return self._hadoop.Path(self._path, name)
