"""Compact the stored tables after a refresh to optimise them for repeated reads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from nichescout.concurrency import run_concurrently
from nichescout.functions.instants import utc_date
from nichescout.ingest.player_counts import SNAPSHOT_LINEAGE_COLUMNS
from nichescout.schemas import RESPONSE_VERSION_COLUMNS
from nichescout.sources.tables import TableFolder

# Tables joined on app_id, mapped to the metadata columns that each must preserve.
# Player counts are partitioned by day instead, since a single game could heavily skew a bucket.
_BUCKETED_TABLES = {
    "games": RESPONSE_VERSION_COLUMNS,
    "game_financials": {},
    "game_reviews": RESPONSE_VERSION_COLUMNS,
    "game_tags": RESPONSE_VERSION_COLUMNS,
    "game_metadata": {},
}


def compact_tables(
    spark: SparkSession, source: str, target: str, n_buckets: int | None = None
) -> None:
    """Compact each table's versions into one, either bucketed by game or sorted by time.

    Scores, reports and models can then join the bucketed tables without a shuffle, and later loads
    preserve the bucketing. `n_buckets` defaults to the number of shuffle partitions.
    """
    tables = TableFolder(spark, target, seed=source)
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_rewrites = (
        partial(
            tables.replace_in_buckets, name, tables.read(name, extra_columns), n_buckets
        )
        for name, extra_columns in _BUCKETED_TABLES.items()
    )
    snapshots = tables.read("ccu_snapshots", SNAPSHOT_LINEAGE_COLUMNS).orderBy(
        "collected_at", "app_id"
    )
    snapshot_rewrite = partial(
        tables.replace, "ccu_snapshots", snapshots, day=utc_date("collected_at")
    )
    run_concurrently(spark, [*bucketed_rewrites, snapshot_rewrite])
