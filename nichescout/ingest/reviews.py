"""Ingest review counts and the percentage of positive reviews into `game_reviews`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import find_unmatched_games
from nichescout.functions.numbers import (
    finite_or_null,
    format_fixed,
    is_finite,
    safe_divide,
)
from nichescout.operators.merges import earliest_per_key
from nichescout.operators.skew import Lookup
from nichescout.schemas import RESPONSE_ORDER
from nichescout.sources.deliveries import read_next_batch
from nichescout.sources.feeds import decode
from nichescout.sources.payloads import REVIEW_RESPONSE_FIELDS
from nichescout.sources.tables import TableFolder

log = logging.getLogger(__name__)


def load_reviews(
    spark: SparkSession, source: str, target: str, provisional: bool = False
) -> dict[str, int]:
    """Append review totals from newly landed responses for games that have none yet.

    Existing rows are rewritten only if they are seeded from another folder, or if any has a NaN
    or infinite rating, which is replaced with null.
    """
    tables = TableFolder(spark, target, seed=source)
    existing = tables.read("game_reviews")
    batch = read_next_batch(
        tables, source, "review_responses", "game_reviews", provisional=provisional
    )
    new_rows = new_reviews(existing, batch.answers, tables.read("games"))
    skip_rewrite = (
        tables.has("game_reviews")
        and existing.filter(~is_finite("positive_pct")).isEmpty()
    )
    cleaned = None if skip_rewrite else nullify_non_finite_ratings(existing)
    n_added = tables.append("game_reviews", new_rows, to=cleaned, receipt=batch.receipt)
    log.info("Added reviews of %d games", n_added)
    return {"reviews_added": n_added}


def new_reviews(
    existing: DataFrame, responses: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the rows to add to `game_reviews`, parsing only responses for games not yet in it."""
    pending_games = Lookup(find_unmatched_games(games, existing).select("app_id"))
    pending_responses = pending_games.join_to(
        responses, "app_id", "left_semi", spread_by="response_id"
    )
    return earliest_reviews(pending_responses).drop(*RESPONSE_ORDER)


def nullify_non_finite_ratings(reviews: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratings with null."""
    return reviews.withColumn("positive_pct", finite_or_null("positive_pct"))


def earliest_reviews(responses: DataFrame) -> DataFrame:
    """Return each game's earliest valid response, with `positive_pct` rounded to two decimals."""
    earliest = earliest_per_key(
        parse_review_responses(responses), ["app_id"], RESPONSE_ORDER
    )
    positive_pct = safe_divide("positive_reviews", "total_reviews") * 100
    return earliest.select(
        "app_id",
        "total_reviews",
        "positive_reviews",
        "negative_reviews",
        format_fixed(positive_pct, 2).cast("double").alias("positive_pct"),
        "review_score_desc",
        *RESPONSE_ORDER,
    )


def parse_review_responses(responses: DataFrame) -> DataFrame:
    """Parse valid responses into typed rows, keeping duplicates. Missing counts default to 0."""
    valid_responses = decode(responses, REVIEW_RESPONSE_FIELDS).filter(
        has_review_summary()
    )
    return valid_responses.drop("success", "has_summary")


def has_review_summary() -> Column:
    """Return whether a decoded review response is successful and contains a summary."""
    return (F.col("success") == 1) & F.col("has_summary")
