"""Parquet folders bucketed by `app_id`, so Spark can join and group on it without a shuffle.

Spark keeps bucketing metadata only in its catalog, so an external table is registered temporarily
for each read or write. Dropping the table does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nichescout.sources import files

BUCKET_KEY = "app_id"


def repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Create one partition per bucket, casting the key to bigint as an int hashes differently."""
    typed_df = df.withColumn(BUCKET_KEY, df[BUCKET_KEY].cast("bigint"))
    return typed_df.repartition(n_buckets, BUCKET_KEY)


def write_buckets(df: DataFrame, path: str, n_buckets: int) -> None:
    """Write the output of `repartition_by_bucket` to a new folder, one sorted file per bucket."""
    # The catalog would resolve a relative path against the warehouse directory.
    writer = df.write.format("parquet").option(
        "path", files.qualify_path(df.sparkSession, path)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.bucketBy(n_buckets, BUCKET_KEY).sortBy(BUCKET_KEY).saveAsTable(
            table_name
        )


def read_buckets(
    spark: SparkSession, paths: Sequence[str], schema: str, n_buckets: int
) -> DataFrame:
    """Read sibling folders written by `write_buckets` with the same `n_buckets` as one table."""
    pattern = f"{files.parent(paths[0])}/{{{','.join(map(files.base_name, paths))}}}"
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"nichescout_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
