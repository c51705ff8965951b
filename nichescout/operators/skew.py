"""Salted and broadcast joins for skewed data that cannot be pre-aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.sources.scratch import materialize_with_metrics

# With a few fixed-width columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Keys with at least this fraction of the rows are salted. Milder skew is left to adaptive execution.
HOT_KEY_FRACTION = 0.02


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the hashes of up to 1 / `HOT_KEY_FRACTION` keys, including every hot key.

    Makes a single pass over the key column, with at most that many counters per task.
    """
    hashes = rows.select(F.xxhash64(key).alias("hash"))
    return hashes.freqItems(["hash"], HOT_KEY_FRACTION).collect()[0][0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across all tasks.

    The salt is a hash of the `spread_by` column, and only hot keys are replicated in `lookup`.
    Pass `hot` if the hot key hashes are known, or cheaper to find than by rescanning `rows`.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    n_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.when(F.xxhash64(key).isin(list(hot)), n_salts).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), salts_per_key))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


class Lookup:
    """A materialized, counted lookup table of a few fixed-width columns, for joins to large tables.

    It is broadcast if it has at most `MAX_BROADCAST_ROWS` rows, unless broadcast joins are disabled
    for the session. Otherwise both sides are shuffled.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows, metrics = materialize_with_metrics(rows, {"n_rows": F.count("*")})
        self.n_rows: int = metrics["n_rows"]

    def join_to(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join `rows` to this table. Pass `spread_by` to allow salting if `rows` may be skewed."""
        broadcast_enabled = (
            rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        )
        if broadcast_enabled and self.n_rows <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(self.rows), key, how)
        if spread_by:
            return salted_join(rows, self.rows, key, spread_by, how)
        return rows.join(self.rows, key, how)
