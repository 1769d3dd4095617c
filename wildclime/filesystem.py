"""File system operations that Spark's readers and writers do not provide."""

import json
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the path as an absolute, percent-encoded URI, including the scheme."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        self._hadoop.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._hadoop.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_json(self, path: str, value: Any) -> None:
        self.write_text(path, json.dumps([value]))

    def read_json(self, path: str) -> Any:
        """Return the value saved by `write_json`, or None if the file is missing or incomplete."""
        try:
            return json.loads(self.read_text(path))[0] if self.exists(path) else None
        except (Py4JJavaError, ValueError):
            return None

    def move(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_millis, -1)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created in this run."""
        self._hadoop.delete(self._path(folder), True)
