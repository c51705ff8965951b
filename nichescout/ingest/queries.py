"""Ingest jobs and related reports, exposed as queries over a folder of feeds and tables.

Each load writes to a scratch folder and returns its output. The input folder is not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import collect_tag_lists
from nichescout.ingest import (
    discovery,
    metadata,
    monitoring,
    ownership,
    player_counts,
    reviews,
    store,
)
from nichescout.schemas import FEEDS
from nichescout.sources.feeds import read_feed
from nichescout.sources.tables import read_table, read_tables, run_into_scratch


def catalog_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue's apps, filtering out add-ons, demos and tools by name."""
    return discovery.discover_apps(read_feed(spark, folder, "catalog_responses"))


def store_details_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the store responses that describe a game into typed, deduplicated rows."""
    return store.parse_game_details(
        read_feed(spark, folder, "store_responses")
    ).distinct()


def store_ingest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the discovered apps that a store load saves as games and those it ignores."""
    responses = read_feed(spark, folder, "store_responses")
    return store.count_ingest_outcomes(
        store.build_store_requests(catalog_discovery(spark, folder), responses)
    )


def store_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `games` after loading the store responses."""
    return run_into_scratch(store.load_games, spark, folder).read("games")


def ownership_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's financials and sorted tags after loading the ownership responses."""
    tables = run_into_scratch(ownership.load_ownership, spark, folder)
    joined = tables.read("game_financials").join(
        collect_tag_lists(tables.read("game_tags")), "app_id", "full"
    )
    return joined.withColumn("tags", F.coalesce("tags", F.array()))


def financials_refresh_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed `game_financials` with each row's upsert outcome."""
    tables = run_into_scratch(ownership.refresh_financials, spark, folder)
    return tables.read("game_financials", extra=ownership.REFRESH_OUTCOME)


def reviews_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `game_reviews` after loading the review responses."""
    return run_into_scratch(reviews.load_reviews, spark, folder).read("game_reviews")


def player_counts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `ccu_snapshots` after appending the polled player counts."""
    return run_into_scratch(player_counts.load_player_counts, spark, folder).read(
        "ccu_snapshots"
    )


def metadata_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `game_metadata` after matching the pending games by name."""
    return run_into_scratch(metadata.load_metadata, spark, folder).read("game_metadata")


def metadata_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the games that still need a metadata lookup."""
    return metadata.find_games_pending_enrichment(
        *read_tables(spark, folder, "games", "game_metadata")
    )


def metadata_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's metadata name match, flagging likely mismatches."""
    responses = read_feed(spark, folder, "metadata_responses")
    return metadata.audit_name_matches(read_table(spark, folder, "games"), responses)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each game has usable data in the ownership, review and player feeds."""
    feeds = ("ownership_responses", "review_responses", "player_responses")
    return monitoring.compute_feed_coverage(
        read_table(spark, folder, "games"),
        *(read_feed(spark, folder, name) for name in feeds),
    )


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report redeliveries, missing bodies and malformed JSON per feed and day."""
    return monitoring.compute_daily_feed_health(
        {name: read_feed(spark, folder, name) for name in FEEDS}
    )


def feed_parser_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's response bodies that exceed the JSON parser's length or nesting limits."""
    return monitoring.count_parser_rejections(
        {name: read_feed(spark, folder, name) for name in FEEDS}
    )
