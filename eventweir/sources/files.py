"""Utilities for small files and directories on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    @property
    def moves_atomically(self) -> bool:
        """Whether directory renames are atomic. Object stores move files one at a time."""
        return self.path.startswith(("file:", "hdfs:", "viewfs:"))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._entry(pattern)) or ()

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size_bytes(self) -> int:
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in self._matches("")
        )

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        )

    def make(self, name: str) -> None:
        self._system.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def settled(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read a text file, first creating it with the result of `default_factory` if it doesn't exist."""
        if not self.has(name):
            self.create_text(name, default_factory())
        return self.read_text(name)

    def move(self, source: str, target: str) -> None:
        if self.has(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._system.rename(self._entry(source), self._entry(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a path recursively. Callers must only pass names that they generated and wrote in this run."""
        self._system.delete(self._entry(name), True)


def read_document(spark: SparkSession, path: str) -> Any:
    """Parse a configuration file as YAML if its extension is .yaml or .yml, otherwise as JSON."""
    parent, _, name = str(path).rpartition("/")
    text = Folder(spark, parent or ".").read_text(name)
    if not name.endswith((".yaml", ".yml")):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"reading {path} needs PyYAML; install it or give the file as JSON"
        ) from error
    return yaml.safe_load(text)
