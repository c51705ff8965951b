"""Base views over the stored tables, used by scoring, reports and models.

The join key is `app_id`, which is unique in every table except `game_tags`. No join uses a
broadcast hint: both sides grow with the catalogue, so Spark decides from size statistics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.functions.numbers import finite_or_null, is_finite
from nichescout.rules import NET_REVENUE_SHARE
from nichescout.sources.scratch import materialize

# Input tables for the analysis table and the ranking respectively, in argument order.
FIGURE_TABLES = ("games", "game_financials", "game_reviews")
MARKET_TABLES = (*FIGURE_TABLES, "game_tags")

TAG_SEPARATOR = ", "


def is_paid() -> Column:
    """Check whether a game has a finite, positive price, ignoring the store's `is_free` flag."""
    return (F.col("price_usd") > 0) & is_finite("price_usd")


def paid(games: DataFrame) -> DataFrame:
    """Return the games with a finite, positive price."""
    return games.filter(is_paid())


def released_in(games: DataFrame, year_range: tuple[int, int]) -> DataFrame:
    """Filter games to an inclusive range of release years and add `release_year`."""
    start_year, end_year = year_range
    in_range = F.col("release_date").between(
        date(start_year, 1, 1), date(end_year, 12, 31)
    )
    return games.filter(in_range).withColumn("release_year", F.year("release_date"))


def filter_by_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the rows whose `app_id` appears in `games`."""
    return df.join(games, "app_id", "left_semi")


def find_unmatched_games(games: DataFrame, df: DataFrame) -> DataFrame:
    """Return the games with no matching `app_id` in `df`."""
    return games.join(df, "app_id", "left_anti")


def with_financials(games: DataFrame, financials: DataFrame) -> DataFrame:
    """Left join ownership metrics onto games, leaving nulls where there is no match."""
    return games.join(financials, "app_id", "left")


def with_reviews(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join review metrics onto games, replacing a non-finite `positive_pct` with null."""
    return games.join(
        reviews.withColumn("positive_pct", finite_or_null("positive_pct")),
        "app_id",
        "left",
    )


def build_analysis_table(
    games: DataFrame, financials: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join ownership and review metrics onto all games with a finite price, including free ones."""
    priced_games = games.filter(is_finite("price_usd")).drop(
        "short_description", "collected_at"
    )
    return with_reviews(with_financials(priced_games, financials), reviews)


def build_tag_facts(games: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per paid game and tag, with the game's columns.

    Tags take about a byte per row on disk, and Spark overestimates the size of joined games.
    Without the sort-merge hint it would broadcast the side with far more rows.
    """
    return tags.hint("merge").join(paid(games), "app_id")


def collect_tag_lists(tags: DataFrame) -> DataFrame:
    """Collect a `tags` array for each tagged `app_id`, sorted by code point."""
    return tags.groupBy("app_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))


def collect_tag_sets(tags: DataFrame) -> DataFrame:
    """Like `collect_tag_lists`, but deduplicated so that set operations tolerate duplicate rows."""
    return collect_tag_lists(tags).withColumn("tags", F.array_distinct("tags"))


def drop_rare_tags(tags: DataFrame, min_games: int) -> DataFrame:
    """Keep the rows whose tag appears on at least `min_games` games.

    The frequent tags are materialized first so Spark knows whether they are few enough to broadcast.
    """
    frequent_tags = tags.groupBy("tag").count().filter(F.col("count") >= min_games)
    return tags.join(materialize(frequent_tags.select("tag")), "tag", "left_semi")


def with_tags(games: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """Add `tags` from `collect_tag_lists` or `collect_tag_sets`, empty for untagged games."""
    joined = games.join(tag_lists, "app_id", "left")
    return joined.withColumn("tags", F.coalesce("tags", F.array()))


def tag_string() -> Column:
    """Format the `tags` array as a single string for display."""
    return F.array_join("tags", TAG_SEPARATOR)


def net_revenue(
    owners_column: str = "owners_min", share: float = NET_REVENUE_SHARE
) -> Column:
    """Estimate a studio's net revenue from owner count and price; null if either is unknown."""
    return finite_or_null(F.col(owners_column) * F.col("price_usd") * share)
