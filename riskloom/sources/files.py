"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory of part files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a table's size, file count and modification time for change detection, or ``None`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    # Object stores have no directory modification time, so use that of the newest file.
    modification_times = (
        status.getModificationTime()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getLength()} bytes in {summary.getFileCount()} files at {max(modification_times, default=0)}"


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this process has just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read JSON metadata written by :func:`write_note`. Return ``None`` if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
