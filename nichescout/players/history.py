"""Game activity and collection coverage metrics from the stored player counts.

Readings can be heavily skewed towards one game, so nothing here sorts a game's readings in a single
task: they are pre-aggregated by day, time bucket or value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescout.catalogue import filter_by_games, with_financials
from nichescout.functions.instants import HOUR, to_micros, micros_between, utc_date
from nichescout.functions.numbers import safe_divide
from nichescout.operators.medians import describe_groups, integer_bins
from nichescout.operators.timelines import aggregate_event_spans, find_gaps
from nichescout.rules import SKETCH_PRECISION
from nichescout.sources.tables import TableFolder


def aggregate_daily_players(snapshots: DataFrame) -> DataFrame:
    """Return the count, mean and maximum of the readings for each game and UTC day with data."""
    return (
        _drop_null_ccu(snapshots)
        .groupBy("app_id", utc_date("collected_at").alias("reading_day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("ccu").alias("avg_ccu"),
            F.max("ccu").alias("max_ccu"),
        )
    )


def with_weekly_trend(daily_ccu: DataFrame) -> DataFrame:
    """Add the moving average of `avg_ccu` over seven calendar days, and its week-over-week ratio."""
    game_window = Window.partitionBy("app_id").orderBy("day_number")
    ccu_week_ago = F.max("avg_ccu").over(game_window.rangeBetween(-7, -7))
    return daily_ccu.withColumn("day_number", F.unix_date("reading_day")).select(
        *daily_ccu.columns,
        F.avg("avg_ccu").over(game_window.rangeBetween(-6, 0)).alias("moving_avg_7d"),
        F.try_divide("avg_ccu", ccu_week_ago).alias("week_ratio"),
    )


def retention(
    games: DataFrame, financials: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare each game's all-time mean players per owner with its reported peak per owner.

    Readings are deduplicated before aggregation.
    """
    readings = _drop_null_ccu(snapshots).distinct()
    ccu_stats = describe_groups(readings, "app_id", "ccu", integer_bins("ccu"))
    mean = F.col("total") / F.col("n")
    return with_financials(filter_by_games(ccu_stats, games), financials).select(
        "app_id",
        F.col("n").alias("n_readings"),
        mean.alias("avg_ccu"),
        F.col("median").alias("median_ccu"),
        F.col("maximum").alias("max_ccu"),
        safe_divide(mean, "owners_min").alias("observed_ratio"),
        safe_divide("peak_ccu", "owners_min").alias("reported_ratio"),
    )


def find_collection_gaps(
    snapshots: DataFrame, max_gap: timedelta = 48 * HOUR
) -> DataFrame:
    """Return the gaps longer than `max_gap` between consecutive readings of each game."""
    spans = aggregate_event_spans(
        _drop_null_ccu(snapshots), "app_id", "collected_at", max_gap
    )
    gap_hours = micros_between("gap_start", "gap_end") / to_micros(HOUR)
    return find_gaps(spans, "app_id", max_gap).withColumn("gap_hours", gap_hours)


def write_daily_activity(spark: SparkSession, source: str, target: str) -> None:
    """Write `daily_activity`: each day's count of positive readings and an HLL sketch of their games.

    The sketches are fixed-size and mergeable, so the number of active games in any date range can
    be estimated from this table alone.
    """
    tables = TableFolder(spark, target, seed=source)
    active_readings = tables.read("ccu_snapshots").filter(F.col("ccu") > 0)
    daily_activity = active_readings.groupBy(
        utc_date("collected_at").alias("reading_day")
    ).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("app_id", SKETCH_PRECISION).alias("games_sketch"),
    )
    tables.replace("daily_activity", daily_activity)


def estimate_active_games(activity: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct active games for each day in `daily_activity` and its trailing window."""
    window_end_dates = F.sequence(
        "reading_day", F.date_add("reading_day", window_days - 1)
    )
    rolling_estimate = F.hll_sketch_estimate(F.hll_union_agg("games_sketch"))
    rolling_counts = (
        activity.select(
            F.explode(window_end_dates).alias("reading_day"), "games_sketch"
        )
        .groupBy("reading_day")
        .agg(rolling_estimate.alias(f"approx_active_{window_days}d"))
    )
    daily_estimate = F.hll_sketch_estimate("games_sketch").alias("approx_active")
    return activity.select("reading_day", "n_readings", daily_estimate).join(
        rolling_counts, "reading_day"
    )


def _drop_null_ccu(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.isnotnull("ccu"))
