"""Maintenance jobs over a folder of tables. All writes go to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.maintenance import audits
from nichescout.schemas import STORED_TABLES
from nichescout.sources.scratch import scratch_path
from nichescout.sources.tables import TableFolder, read_table


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each numeric column's range and count of values that overflow a 32-bit integer."""
    return audits.profile_tables(_read_stored_tables(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows, invalid values and conflicting snapshots per table."""
    return audits.check_integrity(_read_stored_tables(spark, folder))


def _read_stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in STORED_TABLES}
