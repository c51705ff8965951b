"""Coverage and data quality metrics for the ingestion feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.functions.instants import utc_date
from nichescout.ingest.player_counts import polls
from nichescout.ingest.reviews import has_review_summary
from nichescout.schemas import FEED_REQUESTS
from nichescout.sources.feeds import decode, may_exceed_parser_limits
from nichescout.sources.payloads import (
    COMMON_RESPONSE_FIELDS,
    OWNERSHIP_RESPONSE_FIELDS,
    REVIEW_RESPONSE_FIELDS,
)


def compute_feed_coverage(
    games: DataFrame,
    ownership_responses: DataFrame,
    review_responses: DataFrame,
    player_responses: DataFrame,
) -> DataFrame:
    """Label each game per feed: 'data' if any response is usable, else 'no_data' or 'not_fetched'."""
    feeds = {
        "ownership_status": (
            decode(ownership_responses, OWNERSHIP_RESPONSE_FIELDS),
            F.col("has_content"),
        ),
        "review_status": (
            decode(review_responses, REVIEW_RESPONSE_FIELDS),
            has_review_summary(),
        ),
        "player_status": (polls(player_responses), F.isnotnull("ccu")),
    }
    coverage = games.select("app_id", "name")
    for column, (responses, is_usable) in feeds.items():
        status = F.when(F.bool_or(is_usable), "data").otherwise("no_data")
        coverage = coverage.join(
            responses.groupBy("app_id").agg(status.alias(column)), "app_id", "left"
        )
    return coverage.fillna("not_fetched", list(feeds))


def compute_daily_feed_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct responses and requests, and unusable bodies per feed and UTC day.

    Rows are aggregated in stages (by response, request, then day), and bodies are never shuffled.
    """
    group_keys = ["feed", "fetch_day"]
    decoded = reduce(
        DataFrame.unionByName, (_decode_deliveries(*feed) for feed in feeds.items())
    )
    response_counts = decoded.groupBy(*decoded.columns).count()
    request_counts = response_counts.groupBy(*group_keys, "request").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_responses"),
        F.count_if(~F.col("has_body")).alias("n_no_body"),
        F.count_if(F.col("has_body") & ~F.col("is_well_formed")).alias("n_malformed"),
    )

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    return request_counts.groupBy(*group_keys).agg(
        sum_column("n_rows"),
        sum_column("n_responses"),
        F.count("*").alias("n_requests"),
        sum_column("n_no_body"),
        sum_column("n_malformed"),
    )


def count_parser_rejections(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report each feed's row count, maximum body size and bodies that may exceed parser limits.

    `n_extreme` counts bodies near a parser limit, and `n_refused` the subset that failed to parse.
    Loads treat those as malformed, so investigate any nonzero count, starting at `first_refused_id`.
    """

    def aggregate_feed(feed_name: str, responses: DataFrame) -> DataFrame:
        flagged = responses.withColumns(
            {
                "n_bytes": F.octet_length("body"),
                "is_extreme": may_exceed_parser_limits(),
            }
        ).withColumn("body", F.when(F.col("is_extreme"), F.col("body")))
        is_rejected = F.col("is_extreme") & ~F.col("is_well_formed")
        return decode(flagged, COMMON_RESPONSE_FIELDS).agg(
            F.lit(feed_name).alias("feed"),
            F.count("*").alias("n_rows"),
            F.max("n_bytes").cast("bigint").alias("max_body_bytes"),
            F.count_if("is_extreme").alias("n_extreme"),
            F.count_if(is_rejected).alias("n_refused"),
            F.min(F.when(is_rejected, F.col("response_id"))).alias("first_refused_id"),
        )

    return reduce(DataFrame.union, (aggregate_feed(*feed) for feed in feeds.items()))


def _decode_deliveries(feed_name: str, responses: DataFrame) -> DataFrame:
    request_column, _ = FEED_REQUESTS[feed_name]
    flagged = responses.withColumn(
        "has_body", F.coalesce(F.col("body") != "", F.lit(False))
    )
    return decode(flagged, COMMON_RESPONSE_FIELDS).select(
        F.lit(feed_name).alias("feed"),
        utc_date("fetched_at").alias("fetch_day"),
        F.col(request_column).cast("string").alias("request"),
        "response_id",
        "has_body",
        "is_well_formed",
    )
