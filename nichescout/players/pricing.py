"""Price history from store responses, and the effect of price cuts on player counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.functions.instants import HOUR, to_micros
from nichescout.ingest.player_counts import readings
from nichescout.ingest.store import parse_game_details
from nichescout.operators.skew import Lookup
from nichescout.operators.timelines import with_prior_totals, build_validity_periods
from nichescout.sources.feeds import read_feed
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import TableFolder


def write_price_history(spark: SparkSession, source: str, target: str) -> None:
    """Write `price_history` from all landed store responses."""
    periods = build_price_periods(read_feed(spark, source, "store_responses"))
    TableFolder(spark, target).replace("price_history", periods)


def build_price_periods(store_responses: DataFrame) -> DataFrame:
    """Return one row per game and constant-price period. `games` stores only the latest price."""
    observations = (
        parse_game_details(store_responses)
        .filter(F.isnotnull("price_usd"))
        .groupBy("app_id", "fetched_at")
        .agg(F.max_by("price_usd", "response_id").alias("price_usd"))
    )
    periods = build_validity_periods(observations, "app_id", "fetched_at", "price_usd")
    return periods.withColumnRenamed("previous", "previous_price")


def find_price_cuts(periods: DataFrame) -> DataFrame:
    """Return price decreases, excluding those that made a game free."""
    cuts = periods.filter(
        (F.col("price_usd") > 0) & (F.col("price_usd") < F.col("previous_price"))
    )
    return cuts.select(
        "app_id", F.col("valid_from").alias("cut_at"), "previous_price", "price_usd"
    )


def compute_player_lift(
    cuts: DataFrame, player_responses: DataFrame, window_size: timedelta = 48 * HOUR
) -> DataFrame:
    """Compare reading counts and means in the windows just before and starting at each price cut."""
    cuts = materialize(cuts)
    # Parse polls before the join to avoid shuffling response bodies. Hot games are salted.
    discounted_games = Lookup(cuts.select("app_id").distinct())
    ccu_readings = readings(player_responses)
    matched_readings = discounted_games.join_to(
        ccu_readings, "app_id", "left_semi", spread_by="response_id"
    ).distinct()
    # Edge -1 starts the pre-cut window, 0 is the cut itself, and 1 ends the post-cut window.
    boundaries = cuts.withColumn("edge", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "fetched_at",
        F.timestamp_micros(
            F.unix_micros("cut_at")
            + F.col("edge").cast("bigint") * to_micros(window_size)
        ),
    )

    def sum_between_edges(cumulative_col: str, start_edge: int) -> Column:
        sign = F.when(F.col("edge") == start_edge, -1).when(
            F.col("edge") == start_edge + 1, 1
        )
        return F.sum(sign * F.col(cumulative_col))

    def build_window_aggs(suffix: str, start_edge: int) -> list[Column]:
        count = sum_between_edges("n_earlier", start_edge)
        total = sum_between_edges("sum_earlier", start_edge)
        return [
            count.alias(f"n_{suffix}"),
            F.try_divide(total, count).alias(f"avg_{suffix}"),
        ]

    return (
        with_prior_totals(boundaries, matched_readings, "app_id", "fetched_at", "ccu")
        .groupBy(*cuts.columns)
        .agg(*build_window_aggs("before", -1), *build_window_aggs("after", 0))
        .withColumn("lift", F.try_divide("avg_after", "avg_before"))
    )
