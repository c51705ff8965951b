"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Recursively list the files Spark would read at a path, keyed by relative name and size.

    The returned paths are escaped because Spark's readers treat paths as glob patterns.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    root = parent(qualify_path(spark, path))
    listing = fs.listFiles(hadoop_path, True)
    data_files = {}
    while listing.hasNext():
        status = listing.next()
        file_path = status.getPath().toString()
        name = file_path.removeprefix(root)
        if not re.search(r"/[._]|\._COPYING_$", name):
            data_files[f"{name} {status.getLen()}"] = re.sub(
                r"[][{}*?\\]", r"\\\g<0>", file_path
            )
    return data_files


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file, failing if the destination already exists."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, to)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"{path} could not be moved to {to}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def make_temporary_folder(spark: SparkSession, inside: str) -> str:
    """Create a randomly named folder that is deleted when the application exits."""
    path = f"{inside.rstrip('/')}/nichescout-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, inside: str) -> Iterator[str]:
    """Yield a folder from `make_temporary_folder` and delete it when the context exits."""
    temp_folder = make_temporary_folder(spark, inside)
    try:
        yield temp_folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_folder)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
