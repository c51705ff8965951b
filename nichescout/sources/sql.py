"""Spark SQL over a folder of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from nichescout.schemas import STORED_TABLES
from nichescout.sources.tables import TableFolder


def run_sql_query(
    spark: SparkSession,
    folder: str,
    query: str,
    params: Mapping[str, object] | None = None,
    table_names: Sequence[str] = (*STORED_TABLES, "opportunity_scores"),
) -> DataFrame:
    """Register each of `table_names` found in the folder as a temporary view and run the query.

    Each `:name` parameter is bound to `params[name]` as a literal, never interpolated as text.
    """
    tables = TableFolder(spark, folder)
    for name in table_names:
        try:
            tables.read(name).createOrReplaceTempView(name)
        except FileNotFoundError:
            # Otherwise the query could read a stale view from an earlier call on another folder.
            spark.catalog.dropTempView(name)
    return spark.sql(query, args=dict(params or {}))
