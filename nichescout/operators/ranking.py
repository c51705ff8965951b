"""Ranking operators that avoid shuffling a whole table into a single partition.

Every `order` must end with a unique key to break ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichescout.sources.scratch import materialize

Order = Sequence[Column | str]


def global_rank(
    df: DataFrame, order: Order, rank_col: str, within: str | None = None
) -> DataFrame:
    """Rank rows 1..n, restarting for each value of the non-null, low-cardinality column `within`.

    Rows are range-partitioned by the full sort key, so even a heavily skewed first column is spread
    across tasks. Each task numbers its own partition. Materializing fixes the partition boundaries,
    and only the partition sizes are then collected to compute each partition's offset.
    """
    group_cols = [within] if within else []
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_range", *group_cols).agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )

    offsets, group_starts, rows_before = {}, {}, 0
    for stats in sorted(partition_stats.collect(), key=lambda row: row["first"]):
        offsets.setdefault(stats["_range"], rows_before + 1 - stats["first"])
        if within:
            group_starts.setdefault(stats[within], rows_before)
        rows_before += stats["size"]

    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    rank = F.expr(f"_serial + array({offsets_sql})[_range]")
    if group_starts:
        rank -= F.create_map(*map(F.lit, chain(*group_starts.items())))[F.col(within)]
    return partitioned.withColumn(rank_col, rank).drop("_range", "_serial")


def with_position(df: DataFrame, order: Order, within: str | None = None) -> DataFrame:
    """Prepend a `position` column with each row's rank by `order`."""
    ranked = global_rank(df, order, "position", within)
    return ranked.select(F.col("position").cast("int"), *df.columns)


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a leading `position` column. Each task emits at most `k` rows."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)
