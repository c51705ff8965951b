"""Streaming jobs over player count polls.

Each processes the files added to `source` since its last run. The output depends only on the
polls, not on their arrival order or how they are split across files and runs.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import filter_by_games, with_financials
from nichescout.functions.instants import (
    DAY,
    HOUR,
    to_micros,
    time_bucket_start,
    utc_date,
)
from nichescout.functions.numbers import safe_divide
from nichescout.ingest.player_counts import polls, readings, snapshots
from nichescout.operators.merges import replace_by_key
from nichescout.operators.skew import find_hot_keys
from nichescout.operators.timelines import sessionize, aggregate_event_spans
from nichescout.schemas import RESPONSE_ORDER, COLUMNS, to_ddl
from nichescout.sources.feeds import read_latest_files, stream_feed
from nichescout.sources.tables import DAY_PARTITION, TableFolder
from nichescout.streaming.journal import (
    run_available_now,
    update_daily_summaries,
    update_table_from_stream,
)

FEED = "player_responses"
SNAPSHOT_SINK = "streamed_snapshots"


def stream_snapshots(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Append each reading of a known game exactly once to a time series partitioned by day."""
    games = TableFolder(spark, target, seed=source).read("games")
    # A stream's skew is not known in advance, so salt the hot keys found in the latest files.
    hot_keys = find_hot_keys(read_latest_files(spark, source, FEED), "app_id")
    writer = (
        snapshots(stream_feed(spark, source, FEED, files_per_batch), games, hot_keys)
        .drop("response_id")
        .withColumn(DAY_PARTITION, utc_date("collected_at"))
        .writeStream.format("parquet")
        .partitionBy(DAY_PARTITION)
        .option("path", f"{target}/{SNAPSHOT_SINK}")
    )
    run_available_now(writer, target, SNAPSHOT_SINK)


def read_streamed_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """Read the committed output of `stream_snapshots`, including the `day` partition column."""
    columns = {**COLUMNS["ccu_snapshots"], DAY_PARTITION: "date"}
    return spark.read.schema(to_ddl(columns)).parquet(f"{target}/{SNAPSHOT_SINK}")


def stream_hourly_players(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Maintain `players_hourly`: statistics of deduplicated readings per game and UTC hour."""

    def aggregate_hourly(readings_df: DataFrame) -> DataFrame:
        hour = time_bucket_start("fetched_at", HOUR).alias("hour_start")
        return (
            readings_df.distinct()
            .groupBy("app_id", hour)
            .agg(
                F.count("*").alias("n_readings"),
                F.min("ccu").alias("min_ccu"),
                F.max("ccu").alias("max_ccu"),
                F.avg("ccu").alias("avg_ccu"),
            )
        )

    update_daily_summaries(
        stream_feed(spark, source, FEED, files_per_batch),
        TableFolder(spark, target),
        "players_hourly",
        reduce=readings,
        entry_day=utc_date("fetched_at"),
        summarise=aggregate_hourly,
        summary_day=utc_date("hour_start"),
    )


def stream_tag_audience(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Maintain `tag_audience`: the sum of known games' peak player counts per tag and UTC day."""
    tables = TableFolder(spark, target, seed=source)

    def aggregate_peaks(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("app_id", "reading_day").agg(F.max("ccu").alias("ccu"))

    def aggregate_batch_peaks(batch_df: DataFrame) -> DataFrame:
        return aggregate_peaks(
            readings(batch_df).withColumn("reading_day", utc_date("fetched_at"))
        )

    def aggregate_audience(journal_df: DataFrame) -> DataFrame:
        return (
            filter_by_games(aggregate_peaks(journal_df), tables.read("games"))
            .join(tables.read("game_tags"), "app_id")
            .groupBy("tag", "reading_day")
            .agg(F.count("*").alias("n_games"), F.sum("ccu").alias("audience"))
        )

    update_daily_summaries(
        stream_feed(spark, source, FEED, files_per_batch),
        tables,
        "tag_audience",
        reduce=aggregate_batch_peaks,
        entry_day=F.col("reading_day"),
        summarise=aggregate_audience,
        summary_day=F.col("reading_day"),
    )


def stream_poll_outages(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int | None = None,
    max_gap: timedelta = 3 * HOUR,
) -> None:
    """Maintain `poll_outages`: per-game sessions of failed polls at most `max_gap` apart.

    Failures are pre-aggregated into a few spans per game and day. The spans are sessionized again
    after every run, since one late-arriving failure can merge two sessions of any length.
    """
    tables = TableFolder(spark, target)
    day_aligned_width = timedelta(
        microseconds=math.gcd(to_micros(max_gap), to_micros(DAY))
    )

    def aggregate_failure_spans(failures: DataFrame) -> DataFrame:
        return aggregate_event_spans(
            failures.distinct(), "app_id", "fetched_at", day_aligned_width
        )

    update_daily_summaries(
        stream_feed(spark, source, FEED, files_per_batch),
        tables,
        "poll_failure_spans",
        reduce=lambda batch_df: polls(batch_df).filter(F.isnull("ccu")).drop("ccu"),
        entry_day=utc_date("fetched_at"),
        summarise=aggregate_failure_spans,
        summary_day=utc_date("first_at"),
    )
    outages = sessionize(tables.read("poll_failure_spans"), "app_id", max_gap)
    tables.replace("poll_outages", outages.toDF(*COLUMNS["poll_outages"]))


def stream_live_players(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Maintain `players_live`: latest count, all-time peak and players per owner of known games."""
    tables = TableFolder(spark, target, seed=source)
    # Structs compare by field: max `latest` is the newest reading, min `record` the earliest peak.
    candidates = readings(stream_feed(spark, source, FEED, files_per_batch)).select(
        "app_id",
        F.struct(*RESPONSE_ORDER, "ccu").alias("latest"),
        F.struct(F.bitwise_not("ccu").alias("inverse"), "fetched_at", "ccu").alias(
            "record"
        ),
    )

    def get_latest_and_peak(df: DataFrame) -> DataFrame:
        return df.groupBy("app_id").agg(
            F.max("latest").alias("latest"), F.min("record").alias("record")
        )

    def merge(updates_df: DataFrame) -> DataFrame:
        existing_df = tables.read_or_empty("players_live").drop("live_ratio")
        changed_df = filter_by_games(
            get_latest_and_peak(updates_df), tables.read("games")
        ).select(
            "app_id",
            "latest.ccu",
            "latest.fetched_at",
            "record.ccu",
            "record.fetched_at",
        )
        merged_df = replace_by_key(
            existing_df, changed_df.toDF(*existing_df.columns), ["app_id"]
        )
        return with_financials(merged_df, tables.read("game_financials")).select(
            *existing_df.columns,
            safe_divide("latest_ccu", "owners_min").alias("live_ratio"),
        )

    update_table_from_stream(
        get_latest_and_peak(candidates), tables, "players_live", merge
    )
