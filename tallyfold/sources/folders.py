"""Hadoop file system helpers: directory listings, ``_SUCCESS`` markers and scratch directories."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tallyfold.session import get_checkpoint_dir

COMPLETION_MARKER = "_SUCCESS"


def child(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents, if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, child(folder, COMPLETION_MARKER))


def list_complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the version numbers of the committed subdirectories, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(
        int(name)
        for name in names
        if name.isdigit() and is_complete(spark, child(folder, name))
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each non-hidden file under a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def walk(status: Any) -> Iterator[tuple[str, int]]:
        if status.isFile():
            yield status.getPath().getName(), status.getLen()
            return
        for child_status in fs.listStatus(status.getPath()):
            if not child_status.getPath().getName().startswith(("_", ".")):
                yield from walk(child_status)

    for match in fs.globStatus(hadoop_path) or ():
        yield from walk(match)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return child(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
