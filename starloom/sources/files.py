"""Folder listings and small JSON records on any Hadoop file system (``file:``, ``hdfs:``, ``s3a:``, ...)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write is visible."""


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._to_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else."
            )


class TemporaryFolder(Folder):
    """A uniquely named folder created under ``parent`` and deleted when the application exits.

    It only contains files created by the current run, so it is the only place where the library deletes data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._to_path(self.path))
        self._fs.deleteOnExit(self._to_path(self.path))

    def remove(self, name: str) -> None:
        if ".." in name.split("/"):
            raise ValueError(f"{name} lies outside {self.path}.")
        self._fs.delete(self._child(name), True)


class Journal:
    """An append-only log of JSON records in a folder, numbered from 1. Each append is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest record's sequence number, or 0 if the journal is empty.

        Numbers are contiguous, so an exponential search from the last one seen avoids listing the folder.
        """
        latest, step = self._last_seen, 1
        while step:
            if self._folder.exists(_record_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._last_seen = latest
        return latest

    def read(self, seq_no: int) -> dict[str, Any]:
        return (
            json.loads(self._folder.read_text(_record_name(seq_no))) if seq_no else {}
        )

    def latest(self) -> dict[str, Any]:
        return self.read(self.last_number())

    def records(self) -> list[dict[str, Any]]:
        return [self.read(seq_no) for seq_no in range(1, self.last_number() + 1)]

    def add(self, record: dict[str, Any], after: int | None = None) -> None:
        """Append a record. If ``after`` is given, write record ``after + 1`` and fail if it already exists."""
        seq_no = (self.last_number() if after is None else after) + 1
        self._folder.create_text(_record_name(seq_no), json.dumps(record, default=str))


def _record_name(seq_no: int) -> str:
    return f"{seq_no:010d}.json"
