"""Directory operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=false; length=(\d+);.*?; modification_time=(-?\d+);",
    re.DOTALL,
)


class ListedFile(NamedTuple):
    """A file's path relative to the listed folder, size in bytes and modification time in epoch milliseconds."""

    file_path: str
    length: int
    millis: int


def list_files_recursive(spark: SparkSession, folder: str) -> list[ListedFile]:
    """Recursively list all files in a folder, including hidden files that Spark's readers skip."""
    filesystem, path = _resolve_path(spark, folder)
    statuses = spark._jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(
        filesystem.listFiles(path, True)
    )
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    # Fetch the listing as a single string, since a JVM call for each field would cost a millisecond per file.
    matches = _FILE_STATUS_PATTERN.findall(statuses.toString())
    return [
        ListedFile(file_path.removeprefix(prefix), int(length), int(mtime_ms))
        for file_path, length, mtime_ms in matches
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    filesystem, path = _resolve_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path refers to a single file rather than a folder or glob pattern."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. The subfolder is deleted when the application exits."""
    folder = f"{parent}/emberledger-{uuid.uuid4().hex}"
    filesystem, path = _resolve_path(spark, folder)
    if not filesystem.mkdirs(path):
        raise OSError(f"cannot create a folder in {parent}")
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder of ``parent``. The subfolder is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        filesystem, path = _resolve_path(spark, folder)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
