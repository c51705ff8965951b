"""Merge strategies: pure functions that compute a target table's next state from a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Even a hot key shuffles only one row per task."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by `order`. Even a hot key shuffles only one row per task."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    outcome: str | None = None,
) -> DataFrame:
    """Insert rows with new keys and overwrite the `update` columns (default: all) of matched rows.

    Both inputs must have one row per key and are scanned once. Nulls in the batch overwrite
    existing values. If `outcome` is given, a column of that name records whether each row was
    'inserted', 'updated' to different values or left 'unchanged'.
    """
    value_cols = [name for name in target.columns if name not in keys]
    update = value_cols if update is None else update
    old = target.withColumn("_is_stored", F.lit(True)).alias("old")
    new = batch.withColumn("_is_in_batch", F.lit(True)).alias("new")
    is_insert = F.isnull("_is_stored")
    is_in_batch = F.isnotnull("_is_in_batch")

    merged_cols = [
        F.when(is_in_batch if name in update else is_insert, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in value_cols
    ]
    if outcome:
        before = F.struct(*(f"old.{name}" for name in update))
        after = F.struct(*(f"new.{name}" for name in update))
        change_type = F.when(is_insert, "inserted").when(
            is_in_batch & (before != after), "updated"
        )
        merged_cols.append(change_type.otherwise("unchanged").alias(outcome))
    return old.join(new, list(keys), "full").select(*keys, *merged_cols)


def count_outcomes(outcome: str) -> dict[str, Column]:
    """Return aggregate expressions that count the rows for each `upsert` outcome."""
    names = ("inserted", "updated", "unchanged")
    return {name: F.count_if(F.col(outcome) == name) for name in names}


def filter_new_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, using null-safe equality.

    Appending them gives an insert-only, first-write-wins load that rewrites no existing data.
    """
    join_condition = [
        F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) for key in keys
    ]
    return batch.alias("new").join(target.alias("old"), join_condition, "left_anti")


def drop_stale_rows(
    target: DataFrame, batch: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Drop batch rows that are older, by `order`, than the latest target row for their key.

    Target rows with a null in any `order` column are ignored.
    """
    version = F.struct(*order)
    latest = (
        target.dropna(subset=list(order))
        .groupBy(key)
        .agg(F.max(version).alias("_newest"))
    )
    is_stale = F.coalesce(F.col("_newest") > version, F.lit(False))
    return batch.join(latest, key, "left").filter(~is_stale).select(*batch.columns)


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all target rows for the batch's keys with the batch rows, keeping other keys as is.

    The batch is scanned twice, so materialize it first. If it is small, the target is not shuffled.
    """
    unmatched = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return unmatched.unionByName(batch.select(*target.columns)).select(*target.columns)


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    resolve_conflicts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the target and batch rows for each key in the batch using `resolve_conflicts`.

    As in `replace_by_key`, materialize the batch first. Only rows with its keys are shuffled.
    """
    batch_keys = batch.select(*keys).distinct()
    matched = target.join(batch_keys, list(keys), "left_semi")
    candidates = matched.unionByName(batch.select(*target.columns))
    unmatched = target.join(batch_keys, list(keys), "left_anti")
    return unmatched.unionByName(resolve_conflicts(candidates)).select(*target.columns)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*")
