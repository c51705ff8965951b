"""Tag and review momentum from raw feeds. The loads keep one response per game, losing these signals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import filter_by_games, collect_tag_sets
from nichescout.functions.instants import DAY, to_micros, micros_between
from nichescout.functions.numbers import safe_divide
from nichescout.ingest.ownership import build_ownership_batch
from nichescout.ingest.reviews import has_review_summary
from nichescout.schemas import RESPONSE_ORDER
from nichescout.sources.feeds import decode
from nichescout.sources.payloads import REPORTED_REVIEW_TOTAL_FIELDS


def count_tag_changes(
    games: DataFrame, tags: DataFrame, ownership_responses: DataFrame
) -> DataFrame:
    """Count the games that keep, gain and lose each tag when their tag sets are next replaced.

    Only games with both a stored and an incoming tag set are compared, since a game's initial tags
    do not indicate a change in player preferences.
    """
    incoming_tags = build_ownership_batch(ownership_responses, games).selectExpr(
        "app_id", "tags AS landed"
    )
    memberships = (
        collect_tag_sets(tags)
        .join(incoming_tags, "app_id")
        .select(
            F.explode(F.array_union("tags", "landed")).alias("tag"), "tags", "landed"
        )
    )
    had_tag, has_tag = (
        F.array_contains(col_name, F.col("tag")) for col_name in ("tags", "landed")
    )
    return memberships.groupBy("tag").agg(
        F.count_if(had_tag & has_tag).alias("n_kept"),
        F.count_if(~had_tag).alias("n_gained"),
        F.count_if(~has_tag).alias("n_lost"),
        safe_divide(
            F.count_if(has_tag) - F.count_if(had_tag), F.count_if(had_tag)
        ).alias("growth"),
    )


def compute_review_velocity(
    games: DataFrame, review_responses: DataFrame, min_span: timedelta = DAY
) -> DataFrame:
    """Compute new reviews per day, a proxy for current sales, from a game's first and last responses.

    Only responses with a review total are used, and a game needs two at least `min_span` apart.
    Deleted reviews can make the rate negative.
    """
    response = F.struct(*RESPONSE_ORDER, "total_reviews")
    decoded = decode(review_responses, REPORTED_REVIEW_TOTAL_FIELDS)
    valid_responses = decoded.filter(
        has_review_summary() & F.isnotnull("total_reviews")
    )
    first_and_last = valid_responses.groupBy("app_id").agg(
        F.min(response).alias("first"), F.max(response).alias("last")
    )
    span_micros = micros_between("first.fetched_at", "last.fetched_at")
    review_delta = F.expr("bigint(last.total_reviews) - first.total_reviews")
    return filter_by_games(
        first_and_last.filter(span_micros >= to_micros(min_span)), games
    ).select(
        "app_id",
        F.col("first.fetched_at").alias("first_at"),
        F.col("last.fetched_at").alias("last_at"),
        "last.total_reviews",
        review_delta.alias("new_reviews"),
        safe_divide(review_delta, span_micros / to_micros(DAY)).alias(
            "reviews_per_day"
        ),
    )
