"""Yearly trends in paid releases, overall and per tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import paid, released_in
from nichescout.operators.ranking import top_k, top_k_per_group, with_position
from nichescout.reports.niches import aggregate_by_tag
from nichescout.rules import MARKET_YEARS, TREND_YEARS
from nichescout.sources.scratch import materialize


def summarise_releases_by_year(
    game_metrics: DataFrame, year_range: tuple[int, int] = MARKET_YEARS
) -> DataFrame:
    """Aggregate release count, price, rating, owners and indie count of paid games by year."""
    return (
        released_in(paid(game_metrics), year_range)
        .groupBy("release_year")
        .agg(
            F.count("*").alias("n_releases"),
            F.avg("price_usd").alias("avg_price"),
            F.avg("positive_pct").alias("avg_rating"),
            F.avg("owners_min").alias("avg_owners"),
            F.try_sum("owners_min").alias("total_owners"),
            F.count_if("is_indie").alias("n_indie"),
        )
    )


def count_by_tag_and_year(
    games: DataFrame,
    tags: DataFrame,
    year_range: tuple[int, int] = TREND_YEARS,
    min_games: int = 5,
) -> DataFrame:
    """Count paid releases per year and tag, dropping groups with fewer than `min_games`."""
    grouped = tags.join(released_in(paid(games), year_range), "app_id").groupBy(
        "release_year", "tag"
    )
    return grouped.agg(F.count("*").alias("n_games")).filter(
        F.col("n_games") >= min_games
    )


def rank_tags_per_year(tag_year_counts: DataFrame) -> DataFrame:
    """Add each tag's `position` within its year to the output of `count_by_tag_and_year`."""
    ranked = with_position(
        tag_year_counts, [F.desc("n_games"), "tag"], within="release_year"
    )
    return ranked.select(*tag_year_counts.columns, "position")


def get_top_tags_per_year(tag_year_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tags by release count for each year."""
    top_tags = top_k_per_group(
        tag_year_counts, ["release_year"], [F.desc("n_games"), "tag"], k
    )
    return top_tags.select("release_year", "position", "tag", "n_games")


def get_top_tags_overall(tag_year_counts: DataFrame, k: int = 30) -> DataFrame:
    """Return the top `k` tags by total releases in the output of `count_by_tag_and_year`."""
    totals = tag_year_counts.groupBy("tag").agg(F.sum("n_games").alias("n_games"))
    return top_k(totals, [F.desc("n_games"), "tag"], k)


def build_trend_series(
    tag_year_counts: DataFrame, tags: Sequence[str] | None = None, k: int = 6
) -> DataFrame:
    """Return yearly release counts for the given tags, defaulting to the overall top `k`."""
    if tags is None:
        tag_year_counts = materialize(tag_year_counts)
        selected_counts = tag_year_counts.join(
            F.broadcast(get_top_tags_overall(tag_year_counts, k)), "tag", "left_semi"
        )
    else:
        selected_counts = tag_year_counts.filter(F.col("tag").isin(*tags))
    return selected_counts.select("tag", "release_year", "n_games")


def compute_yearly_growth(
    games: DataFrame, tags: DataFrame, year_range: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Compute each tag's releases, year-over-year growth and share for every year after the first.

    Yearly counts are aggregated into one array per tag, so empty years need no gap filling.
    """
    start_year, end_year = year_range
    releases = released_in(paid(games), year_range)
    count_exprs = [
        F.count_if(F.col("release_year") == year)
        for year in range(start_year, end_year + 1)
    ]
    tag_series = aggregate_by_tag(releases, tags, F.array(*count_exprs).alias("counts"))
    counts_with_lag = tag_series.select(
        "tag",
        "counts",
        F.posexplode(F.slice("counts", 2, end_year - start_year)).alias(
            "before", "n_games"
        ),
    ).withColumns(
        {
            "release_year": F.col("before") + (start_year + 1),
            "n_previous": F.get("counts", "before"),
        }
    )
    yearly_totals = releases.groupBy("release_year").agg(
        F.count("*").alias("n_in_year")
    )
    return counts_with_lag.join(
        F.broadcast(yearly_totals), "release_year", "left"
    ).select(
        "tag",
        "release_year",
        "n_games",
        "n_previous",
        F.try_divide(F.col("n_games") - F.col("n_previous"), "n_previous").alias(
            "growth"
        ),
        F.try_divide("n_games", "n_in_year").alias("year_share"),
    )
