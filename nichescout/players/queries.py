"""Entry points that run the time-series queries on a folder of feeds and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.players import history, pricing
from nichescout.sources.feeds import read_feed
from nichescout.sources.tables import read_table, read_tables, run_into_scratch


def ccu_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily player counts per game, with a seven-day moving average and week-over-week ratio."""
    snapshots = read_table(spark, folder, "ccu_snapshots")
    return history.with_weekly_trend(history.aggregate_daily_players(snapshots))


def observed_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compare retention observed over the full history with the reported ratio used for scoring."""
    tables = read_tables(spark, folder, "games", "game_financials", "ccu_snapshots")
    return history.retention(*tables)


def ccu_collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps longer than two days in each game's player counts."""
    return history.find_collection_gaps(read_table(spark, folder, "ccu_snapshots"))


def active_games_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily activity sketches, and use them to estimate active games per day and trailing week."""
    output_tables = run_into_scratch(history.write_daily_activity, spark, folder)
    return history.estimate_active_games(output_tables.read("daily_activity"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each game's price periods, and return them."""
    return run_into_scratch(pricing.write_price_history, spark, folder).read(
        "price_history"
    )


def price_cut_player_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare player counts in the two days after each price cut with the two days before."""
    periods = pricing.build_price_periods(read_feed(spark, folder, "store_responses"))
    polls = read_feed(spark, folder, "player_responses")
    return pricing.compute_player_lift(pricing.find_price_cuts(periods), polls)
