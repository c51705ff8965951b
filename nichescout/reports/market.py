"""Catalogue-wide KPIs, engine market shares and publisher summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import (
    is_paid,
    net_revenue,
    paid,
    released_in,
    with_financials,
    with_reviews,
)
from nichescout.rules import MARKET_YEARS
from nichescout.sources.scratch import materialize


def compute_market_kpis(games: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row with game, indie game and tag assignment counts, and the mean paid-game price."""
    totals = games.agg(
        F.count("*").alias("n_games"),
        F.count_if("is_indie").alias("n_indie"),
        F.avg(F.when(is_paid(), F.col("price_usd"))).alias("avg_price"),
    )
    return totals.withColumn("n_tag_rows", tags.agg(F.count("*")).scalar())


def compute_engine_shares(
    games: DataFrame, metadata: DataFrame, years: tuple[int, int] = MARKET_YEARS
) -> DataFrame:
    """Return each engine's yearly count and share of paid releases, excluding unknown engines."""
    releases = released_in(paid(games), years).join(
        metadata.dropna(subset="engine"), "app_id"
    )
    counts = materialize(
        releases.groupBy("release_year", "engine").agg(
            F.count("*").alias("n_games"), F.count_if("is_indie").alias("n_indie")
        )
    )
    yearly_totals = counts.groupBy("release_year").agg(
        F.sum("n_games").alias("n_in_year")
    )
    return counts.join(F.broadcast(yearly_totals), "release_year").select(
        *counts.columns, (F.col("n_games") / F.col("n_in_year")).alias("year_share")
    )


def summarise_publishers(
    games: DataFrame, financials: DataFrame, reviews: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each publisher's game and developer counts, revenue, mean rating and most-owned game."""
    games_with_publisher = games.join(metadata.dropna(subset="publisher"), "app_id")
    # Break ties by smallest id. Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    top_game_sort_key = F.struct("owners_min", F.bitwise_not("app_id"))
    return (
        with_reviews(with_financials(games_with_publisher, financials), reviews)
        .groupBy("publisher")
        .agg(
            F.count("*").alias("n_games"),
            F.count_distinct("developer").alias("n_developers"),
            F.coalesce(F.sum(net_revenue()), F.lit(0.0)).alias("total_revenue"),
            F.avg("positive_pct").alias("avg_rating"),
            F.max_by("app_id", top_game_sort_key).alias("top_app_id"),
        )
    )
