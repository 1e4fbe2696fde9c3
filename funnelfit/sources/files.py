"""Read and write small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the named file or subdirectory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read(self, name: str) -> dict:
        """Read a JSON document."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, document: dict) -> None:
        """Atomically write a new JSON document by renaming a temporary file."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"another writer has published {self.path}/{name}")


class VersionLog:
    """An append-only log of documents versioned sequentially from 1. The highest is current."""

    def __init__(self, directory: HadoopDirectory, name: str):
        self._folder = directory
        self._name = name
        self._known = 0

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:08d}.json"

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Uses exponential search to avoid listing the directory.
        """
        step = 1
        while step:
            if self._folder.exists(self._file(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, version: int) -> dict:
        """Read the document at the given version."""
        return self._folder.read(self._file(version))

    def write(self, version: int, document: dict) -> None:
        """Commit the next version; fails if another writer has already committed it."""
        self._folder.publish(self._file(version), document)
        self._known = version
