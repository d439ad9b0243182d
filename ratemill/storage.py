"""Directory listings and marker files on any file system that Spark supports."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it. Executor tasks use this to access files."""
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


class Folder:
    """A directory accessed through the session's Hadoop configuration, so any Spark path works."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create(self, subfolder: str = ".") -> None:
        """Create the folder, or the given subfolder, if it does not exist."""
        self._fs.mkdirs(self._child(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str = "") -> None:
        """Write a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        stream = self._fs.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def delete(self, name: str) -> None:
        """Recursively delete a subfolder. Only use this on subfolders created by the current process."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(self._root, name)
