"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """List paths, and read or write the small JSON metadata files for tables and models."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_of(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def modified_at(self, path: str) -> float:
        """Return the modification time in epoch seconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime() / 1000

    def is_plain_folder(self, path: str) -> bool:
        """Return whether `path` is an unpartitioned directory with no streaming metadata log."""
        return self.is_folder(path) and not self.glob(f"{path}/{{*=*,_spark_metadata}}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return matching paths, fetched as a single string to avoid a JVM call per path."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return listing.split("\n")

    def fingerprint(self, path: str) -> str:
        """Return a short hash that changes when files under `path` are added or replaced."""
        fs, hadoop_path = self._locate(path)
        metadata: list[Any] = [path]
        if fs.exists(hadoop_path):
            summary = fs.getContentSummary(hadoop_path)
            metadata += [
                summary.getFileCount(),
                summary.getLength(),
                self.modified_at(path),
            ]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content, indent=1).encode())

    def newest_json(self, directory: str) -> Any:
        """Return the content of the last fully written JSON file in name order, or None."""
        documents = map(
            self.read_json, sorted(self.glob(f"{directory}/*.json"), reverse=True)
        )
        return next(filter(None, documents), None)

    def read_json(self, path: str) -> Any:
        """Return the parsed JSON, or None if the file is missing or only partially written."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()
