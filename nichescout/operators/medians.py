"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def describe_groups(df: DataFrame, key: str, value: str, bins: Column) -> DataFrame:
    """Compute `n`, `total`, `maximum` and the exact `median` per key, ignoring null keys and values.

    Spark's built-in `median` collects all distinct values of a group in one task. This instead
    counts each distinct value, uses a histogram over `bins` to locate the one or two median bins,
    and sorts only those. `bins` must be a monotonically non-decreasing expression of the value.
    """
    # Both consumers of the counts reuse one shuffle. A nullable bin would add a null filter to only
    # one branch of the plan, causing Spark to compute everything twice.
    counts = (
        df.filter(F.isnotnull(key) & F.isnotnull(value))
        .groupBy(key, value)
        .agg(F.count("*").alias("copies"))
        .withColumn("bin", F.coalesce(bins, F.lit(0)))
        .repartition(key, "bin")
    )
    histogram = counts.groupBy(key, "bin").agg(
        F.sum("copies").alias("in_bin"),
        F.sum(F.col(value).cast("double") * F.col("copies")).alias("total"),
        F.max(value).alias("maximum"),
    )
    key_window = Window.partitionBy(key)
    median_bins = histogram.withColumns(
        {
            "n": F.sum("in_bin").over(key_window),
            "total": F.sum("total").over(key_window),
            "maximum": F.max("maximum").over(key_window),
            "below": F.sum("in_bin").over(key_window.orderBy("bin")) - F.col("in_bin"),
        }
    ).filter(_contains_median("in_bin"))

    cumulative_count = F.sum("copies").over(
        Window.partitionBy(key, "bin").orderBy(value)
    )
    median_values = (
        counts.join(median_bins, [key, "bin"])
        .withColumn("below", F.col("below") + cumulative_count - F.col("copies"))
        .filter(_contains_median("copies"))
    )
    return median_values.groupBy(key).agg(
        *(F.max(name).alias(name) for name in ("n", "total", "maximum")),
        F.avg(value).alias("median"),
    )


def integer_bins(value: str) -> Column:
    """Assign 32-bit integers to at most 65,536 bins of at most 65,536 distinct values each."""
    return F.shiftright(value, 16)


def relative_bins(value: str) -> Column:
    """Assign bins about 1% wide, for values that span several orders of magnitude."""
    return F.floor(F.asinh(value) * 100)


def _contains_median(count_col: str) -> Column:
    """Check whether a sorted range contains a middle value. One or two adjacent ranges match."""
    return F.col("n").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col(count_col))
    )
