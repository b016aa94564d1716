"""Helpers for small JSON files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``base_path``. All paths are strings."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last result of :meth:`matching`, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def listing(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and modification time of every file at or under ``path``."""
        stack = [self._path(path)]
        while stack:
            for status in self._system.listStatus(stack.pop()):
                if status.isDirectory():
                    stack.append(status.getPath())
                else:
                    yield status.getPath().getName(), status.getLen(), status.getModificationTime()

    def digest(self, path: str) -> str:
        """Return a SHA-256 digest of the :meth:`listing` of ``path``, for change detection."""
        return hashlib.sha256(
            json.dumps(sorted(self.listing(path))).encode()
        ).hexdigest()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move_into(self, path: str, target_dir: str) -> None:
        """Move a file into an existing directory, keeping its name."""
        source = self._path(path)
        if not self._system.rename(source, self._path(target_dir, source.getName())):
            raise OSError(f"{path} could not be moved into {target_dir}.")

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Write a new JSON file to a temporary path and rename it, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer has created {path}.")
