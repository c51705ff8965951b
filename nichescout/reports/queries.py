"""Entry points that run the market reports on a folder of tables with default thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout import catalogue
from nichescout.reports import market, momentum, niches, prices, revenue, trends
from nichescout.sources.feeds import read_feed
from nichescout.sources.sql import run_sql_query
from nichescout.sources.tables import read_table, read_tables

RECENT_GAMES_WITH_TAG = """
    SELECT app_id, name, price_usd, total_reviews
    FROM games
    JOIN game_tags USING (app_id)
    LEFT JOIN game_reviews USING (app_id)
    WHERE tag = :tag
      AND release_date >= :released_from
      AND price_usd >= :min_price AND abs(price_usd) < double('infinity')
"""


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue's top-level KPIs."""
    return market.compute_market_kpis(*read_tables(spark, folder, "games", "game_tags"))


def engine_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's share of paid releases per year."""
    return market.compute_engine_shares(
        *read_tables(spark, folder, "games", "game_metadata")
    )


def publisher_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's portfolio size, revenue, mean rating and most-owned title."""
    return market.summarise_publishers(
        *read_tables(spark, folder, *catalogue.FIGURE_TABLES, "game_metadata")
    )


def tags_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's tags as a sorted array and as a delimited string."""
    return catalogue.collect_tag_lists(_read_tags(spark, folder)).select(
        "app_id",
        F.size("tags").alias("n_tags"),
        "tags",
        catalogue.tag_string().alias("tag_string"),
    )


def frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags common enough to use as filters."""
    return niches.find_common_tags(_read_tags(spark, folder))


def tag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid game count and mean price, owners, rating and playtime per tag."""
    return niches.rank_by_game_count(_build_tag_summary(spark, folder))


def tag_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most common and the 20 best-rated tags."""
    return niches.build_leaderboards(
        _read_games_with_reviews(spark, folder), _read_tags(spark, folder)
    )


def niche_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's game count and rating alongside the market benchmark rating."""
    return niches.benchmark_niches(_build_tag_summary(spark, folder))


def niche_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-rated, low-competition tags, formatted for export."""
    return niches.format_niches(
        niches.find_ideal_niches(_build_tag_summary(spark, folder))
    )


def tag_developers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct developer count per tag."""
    tables = read_tables(spark, folder, "games", "game_tags", "game_metadata")
    return niches.estimate_developer_counts(*tables)


def critic_player_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean difference between player ratings and critic scores per tag."""
    return niches.compute_critic_player_gaps(
        _read_games_with_reviews(spark, folder), _read_tags(spark, folder)
    )


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced game with its price band."""
    return prices.assign_price_bands(_read_analysis_table(spark, folder))


def price_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the six price bands."""
    return prices.summarise_price_bands(_read_analysis_table(spark, folder))


def price_rating_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price and rating of each paid game."""
    return prices.select_price_rating_points(_read_games_with_reviews(spark, folder))


def best_price_band_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price band with the highest mean owners for each tag."""
    return prices.best_band_per_tag(
        _read_games_with_financials(spark, folder), _read_tags(spark, folder)
    )


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid release counts and performance metrics by year."""
    return trends.summarise_releases_by_year(_read_analysis_table(spark, folder))


def tag_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid release counts per tag and year."""
    return trends.rank_tags_per_year(_build_tag_year_counts(spark, folder))


def top_tags_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten tags with the most paid releases in each year."""
    return trends.get_top_tags_per_year(_build_tag_year_counts(spark, folder))


def leading_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 tags with the most paid releases in recent years."""
    return trends.get_top_tags_overall(_build_tag_year_counts(spark, folder))


def tag_trend_series(
    spark: SparkSession, folder: str, tags: Sequence[str] | None = None
) -> DataFrame:
    """Return yearly release counts for the given tags, defaulting to the top six."""
    return trends.build_trend_series(_build_tag_year_counts(spark, folder), tags)


def tag_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's year-over-year release growth and share of yearly releases."""
    return trends.compute_yearly_growth(
        *read_tables(spark, folder, "games", "game_tags")
    )


def indie_genre_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimated revenue of indie games per genre."""
    return revenue.summarise_indie_genre_revenue(
        _read_games_with_financials(spark, folder),
        read_table(spark, folder, "game_metadata"),
    )


def niche_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's revenue concentration as a top-five share and a Herfindahl index."""
    return revenue.compute_concentration(
        _read_games_with_financials(spark, folder), _read_tags(spark, folder)
    )


def tag_revenue_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate 25th, 50th and 90th revenue percentiles per tag."""
    return revenue.estimate_revenue_quantiles(
        _read_games_with_financials(spark, folder), _read_tags(spark, folder)
    )


def review_based_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate owners and revenue from review counts and compare with the reported owners."""
    return revenue.estimate_revenue_from_reviews(_read_analysis_table(spark, folder))


def tag_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Count tag additions and removals in the responses landed since the last load."""
    games, tags = read_tables(spark, folder, "games", "game_tags")
    return momentum.count_tag_changes(
        games, tags, read_feed(spark, folder, "ownership_responses")
    )


def review_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's new reviews per day, as a proxy for current sales."""
    responses = read_feed(spark, folder, "review_responses")
    return momentum.compute_review_velocity(
        read_table(spark, folder, "games"), responses
    )


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    tag: str = "Point & Click",
    released_from: date = date(2018, 1, 1),
    min_price: float = 5,
) -> DataFrame:
    """Query games by tag, earliest release date and minimum price using parameterised SQL."""
    params = {"tag": tag, "released_from": released_from, "min_price": min_price}
    return run_sql_query(spark, folder, RECENT_GAMES_WITH_TAG, params)


def _read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_tags")


def _read_games_with_financials(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.with_financials(
        *read_tables(spark, folder, "games", "game_financials")
    )


def _read_games_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.with_reviews(*read_tables(spark, folder, "games", "game_reviews"))


def _read_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.build_analysis_table(
        *read_tables(spark, folder, *catalogue.FIGURE_TABLES)
    )


def _build_tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return niches.summarise_tags(
        _read_analysis_table(spark, folder), _read_tags(spark, folder)
    )


def _build_tag_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.count_by_tag_and_year(
        *read_tables(spark, folder, "games", "game_tags")
    )
