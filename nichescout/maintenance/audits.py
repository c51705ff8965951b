"""Data quality checks to run before using or migrating the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.functions.numbers import is_finite
from nichescout.operators.cleaning import profile_numbers


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each numeric column's range and count of values that overflow a 32-bit integer."""
    return _union_reports({name: profile_numbers(df) for name, df in tables.items()})


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked and failed rows per table and integrity check.

    Each table is scanned once for all its checks. A comparison with null is not a failure.
    """
    known_games = tables["games"].select("app_id", F.lit(True).alias("is_known"))
    is_orphan = F.isnull("is_known")

    def join_known_games(df: DataFrame) -> DataFrame:
        return df.join(known_games, "app_id", "left")

    def check_rows(df: DataFrame, **failure_conditions: Column) -> DataFrame:
        return _count_check_results(
            df,
            F.count("*"),
            {
                name: F.count_if(condition)
                for name, condition in failure_conditions.items()
            },
        )

    def check_game_aggregates(
        game_counts: DataFrame, **failure_counts: Column
    ) -> DataFrame:
        failure_counts = {"orphan": F.when(is_orphan, F.col("count")), **failure_counts}
        failure_totals = {name: F.sum(count) for name, count in failure_counts.items()}
        return _count_check_results(
            join_known_games(game_counts), F.sum("count"), failure_totals
        )

    return _union_reports(
        {
            "games": check_rows(
                tables["games"],
                price_invalid=~is_finite("price_usd") | (F.col("price_usd") < 0),
            ),
            "game_financials": check_rows(
                join_known_games(tables["game_financials"]),
                orphan=is_orphan,
                owners_reversed=F.expr("owners_min > owners_max"),
                playtime_negative=F.expr("average_playtime < 0 OR median_playtime < 0"),
            ),
            "game_reviews": check_rows(
                join_known_games(tables["game_reviews"]),
                orphan=is_orphan,
                counts_disagree=F.expr(
                    "bigint(positive_reviews) + negative_reviews <> total_reviews"
                ),
            ),
            "game_tags": check_game_aggregates(
                tables["game_tags"].groupBy("app_id").count()
            ),
            "game_metadata": check_rows(
                join_known_games(tables["game_metadata"]), orphan=is_orphan
            ),
            "ccu_snapshots": check_game_aggregates(
                _count_snapshot_conflicts(tables["ccu_snapshots"]),
                reading_conflict=F.col("contradicted"),
            ),
        }
    )


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-table reports, adding `table_name` as the first column."""
    labelled_reports = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled_reports)


def _count_snapshot_conflicts(snapshots: DataFrame) -> DataFrame:
    """Count each game's total rows and rows with conflicting `ccu` values at the same timestamp."""
    timestamp_counts = snapshots.groupBy("app_id", "collected_at").agg(
        F.count("*").alias("count"),
        F.when(F.min("ccu") != F.max("ccu"), F.count("ccu")).alias("contradicted"),
    )
    return timestamp_counts.groupBy("app_id").agg(
        F.sum("count").alias("count"), F.sum("contradicted").alias("contradicted")
    )


def _count_check_results(
    df: DataFrame, n_checked: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(n_checked).alias("n_checked"),
            F.zeroifnull(n_failed).alias("n_failed"),
        )
        for name, n_failed in failure_counts.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
