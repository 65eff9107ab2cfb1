"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from shelfwatch.session import new_shared_path


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists.

        Safety across applications requires a rename that refuses to overwrite, as on HDFS.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_path, text.encode())
        published = not self.exists(path) and self._system.rename(
            self._path(temp_path), self._path(path)
        )
        if not published and not self.exists(path):
            raise OSError(f"cannot create {path}")
        return published


class ScratchFolder(FileSystem):
    """A uniquely named temporary directory under ``parent`` or the shared directory. It can delete only itself."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.path = (
            f"{parent}/_draft-{uuid.uuid4().hex}"
            if parent
            else new_shared_path(spark, "stage")
        )
        super().__init__(spark, self.path)
        self._own = self._path(self.path)

    def remove(self) -> None:
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._own)
