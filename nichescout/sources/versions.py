"""Immutable, versioned output folders.

Every write goes to a new numbered folder, which is committed once Spark writes its `_SUCCESS`
marker. An interrupted job therefore leaves the previous state readable, a job can safely read the
table it is about to replace, and nothing is ever overwritten, renamed or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrameWriter, SparkSession

from nichescout.sources import files

_VERSION_DIGITS = 9
NUMBER_PATTERN = "[0-9]" * _VERSION_DIGITS
_VERSION_GLOB = f"{NUMBER_PATTERN}-*"


def write_version(
    spark: SparkSession, folder: str, writer: DataFrameWriter, kind: str
) -> str:
    """Write the folder's next version and return its path."""
    return fill_version(next_version_path(spark, folder, kind), writer)


def fill_version(path: str, writer: DataFrameWriter) -> str:
    """Write to a path from `next_version_path`. The folder may already exist."""
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer_with_marker.mode("append").save(path)
    return path


def next_version_path(spark: SparkSession, folder: str, kind: str) -> str:
    """Return the next `<number>-<kind>` path after all existing versions, committed or not."""
    versions = files.matching(spark, f"{folder}/{_VERSION_GLOB}")
    next_number = (
        int(files.base_name(versions[-1])[:_VERSION_DIGITS]) + 1 if versions else 1
    )
    return f"{folder}/{next_number:0{_VERSION_DIGITS}d}-{kind}"


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of committed versions, oldest first."""
    return [
        files.parent(path)
        for path in files.matching(spark, f"{folder}/{_VERSION_GLOB}/_SUCCESS")
    ]


def get_version_kind(version: str) -> str:
    """Extract the `kind` from a version's path."""
    return files.base_name(version)[_VERSION_DIGITS + 1 :]
