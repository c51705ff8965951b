"""Detect drift between a migrated copy and its source. Migrations never update or delete rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.functions.numbers import finite_or_null
from nichescout.maintenance.migration import Store
from nichescout.schemas import TABLE_KEYS


def reconcile_tables(source: Store, copy: Store) -> DataFrame:
    """Return one row per table and game with differences, treating NaN and infinities as null.

    `n_missing` counts rows only in the source and `n_extra` counts rows only in the copy.
    `changed_columns` is a sorted list of the columns that differ between matched rows. Neither
    store is modified.
    """

    def diff_table(name: str) -> DataFrame:
        diff_fn = _diff_by_app_id if len(TABLE_KEYS[name]) == 1 else _diff_by_row
        diff = diff_fn(
            *(_nullify_non_finite(store.read(name)) for store in (source, copy))
        )
        return diff.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(diff_table, TABLE_KEYS))


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _diff_by_app_id(source: DataFrame, copy: DataFrame) -> DataFrame:
    value_columns = sorted(set(source.columns) - {"app_id"})
    joined = source.select("app_id", F.struct(*value_columns).alias("ours")).join(
        copy.select("app_id", F.struct(*value_columns).alias("theirs")),
        "app_id",
        "full",
    )
    source_row = F.col("ours")
    copy_row = F.col("theirs")
    is_matched = source_row.isNotNull() & copy_row.isNotNull()
    changed_columns = (
        F.when(is_matched & ~source_row[name].eqNullSafe(copy_row[name]), name)
        for name in value_columns
    )
    return joined.filter(~source_row.eqNullSafe(copy_row)).select(
        "app_id",
        copy_row.isNull().cast("bigint").alias("n_missing"),
        source_row.isNull().cast("bigint").alias("n_extra"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )


def _diff_by_row(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Compare the tables as multisets, shuffling on all columns to avoid skew on `app_id`."""
    signed = source.withColumn("sign", F.lit(1)).unionByName(
        copy.withColumn("sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*source.columns).agg(F.sum("sign").alias("surplus"))
    return (
        count_diffs.filter("surplus <> 0")
        .groupBy("app_id")
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS n_missing"),
            F.expr("sum(greatest(-surplus, 0)) AS n_extra"),
            F.array().cast("array<string>").alias("changed_columns"),
        )
    )
