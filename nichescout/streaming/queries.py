"""Queries that run a stream over all available input into scratch storage and return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.sources.tables import DAY_PARTITION, run_into_scratch
from nichescout.streaming import catalogue_streams, player_streams


def games_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream store responses into `games` and return the table."""
    return run_into_scratch(catalogue_streams.stream_games, spark, folder).read("games")


def tags_replace_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ownership responses into `game_tags` and return the table."""
    return run_into_scratch(catalogue_streams.stream_tags, spark, folder).read(
        "game_tags"
    )


def reviews_first_write_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review responses into `game_reviews` and return the table."""
    return run_into_scratch(catalogue_streams.stream_reviews, spark, folder).read(
        "game_reviews"
    )


def player_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings of known games into an empty time series and return it."""
    output = run_into_scratch(player_streams.stream_snapshots, spark, folder)
    return player_streams.read_streamed_snapshots(spark, output.root).drop(
        DAY_PARTITION
    )


def players_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly player statistics per game."""
    output = run_into_scratch(player_streams.stream_hourly_players, spark, folder)
    return output.read("players_hourly")


def players_live_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's current player count, all-time peak and live retention."""
    return run_into_scratch(player_streams.stream_live_players, spark, folder).read(
        "players_live"
    )


def poll_outage_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's sessions of failed polls, which explain gaps in its time series."""
    return run_into_scratch(player_streams.stream_poll_outages, spark, folder).read(
        "poll_outages"
    )


def tag_audience_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily player audience per tag."""
    return run_into_scratch(player_streams.stream_tag_audience, spark, folder).read(
        "tag_audience"
    )
