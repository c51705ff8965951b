"""Streams that incrementally update `games`, `game_tags` and `game_reviews`.

Each processes the files added to `source` since its last run and produces the same table as the
batch load, regardless of how the responses are split across files and runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nichescout.catalogue import filter_by_games
from nichescout.ingest import discovery, ownership, reviews, store
from nichescout.operators.merges import earliest_per_key, latest_per_key, merge_by_key
from nichescout.schemas import RESPONSE_ORDER, RESPONSE_VERSION_COLUMNS
from nichescout.sources.feeds import read_feed, stream_feed
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import TableFolder
from nichescout.streaming.journal import update_table_from_stream

_latest_per_game = partial(latest_per_key, keys=["app_id"], order=RESPONSE_ORDER)
_earliest_per_game = partial(earliest_per_key, keys=["app_id"], order=RESPONSE_ORDER)


def stream_games(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Upsert new store responses into `games`.

    Each row stores its response version, so a late-arriving older response cannot overwrite it.
    Seed rows have a null version, which sorts first, so any response overwrites them.
    """
    tables = TableFolder(spark, target, seed=source)
    pages = read_feed(spark, source, "catalog_responses")
    apps = materialize(discovery.discover_apps(pages).select("app_id"))

    def merge(updates_df: DataFrame) -> DataFrame:
        existing_df = store.nullify_non_finite_prices(
            tables.read("games", extra=RESPONSE_VERSION_COLUMNS)
        )
        return merge_by_key(existing_df, updates_df, ["app_id"], _latest_per_game)

    update_table_from_stream(
        stream_feed(spark, source, "store_responses", files_per_batch),
        tables,
        "games",
        merge,
        reduce=lambda batch_df: store.get_latest_games(
            store.build_store_requests(apps, batch_df)
        ),
    )


def stream_reviews(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Merge new review totals into `game_reviews`, keeping each game's earliest response.

    Each row stores its response version, so a late-arriving earlier response replaces it. Seed
    rows have a null version, which sorts first, so they are never replaced.
    """
    tables = TableFolder(spark, target, seed=source)

    def merge(updates_df: DataFrame) -> DataFrame:
        existing_df = reviews.nullify_non_finite_ratings(
            tables.read("game_reviews", extra=RESPONSE_VERSION_COLUMNS)
        )
        matched_df = filter_by_games(updates_df, tables.read("games"))
        return merge_by_key(existing_df, matched_df, ["app_id"], _earliest_per_game)

    responses = stream_feed(spark, source, "review_responses", files_per_batch)
    update_table_from_stream(
        responses, tables, "game_reviews", merge, reduce=reviews.earliest_reviews
    )


def stream_tags(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> None:
    """Replace tag sets in `game_tags` as newer ownership responses arrive.

    The streaming state holds each game's latest tag set, so every emitted set is up to date.
    """
    tables = TableFolder(spark, target, seed=source)
    responses = stream_feed(spark, source, "ownership_responses", files_per_batch)
    tag_sets = ownership.parse_ownership_responses(responses).select(
        "app_id", *RESPONSE_ORDER, "tags"
    )

    def merge(updates_df: DataFrame) -> DataFrame:
        latest_df = filter_by_games(_latest_per_game(updates_df), tables.read("games"))
        return ownership.replace_tag_sets(tables.read("game_tags"), latest_df)

    update_table_from_stream(
        _latest_per_game(tag_sets.dropna(subset="tags")), tables, "game_tags", merge
    )
