"""Estimated revenue by genre and tag, its concentration, and a review-based cross-check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import net_revenue, paid, build_tag_facts
from nichescout.functions.numbers import safe_divide
from nichescout.operators.medians import describe_groups, relative_bins
from nichescout.operators.ranking import top_k_per_group
from nichescout.reports.niches import aggregate_by_tag
from nichescout.rules import OWNERS_PER_REVIEW

# Revenue quantiles representing low, median and high performers.
REVENUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def summarise_indie_genre_revenue(
    games_with_financials: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute the total and exact median revenue of paid indie games per genre."""
    indie_games = (
        _paid_games_with_revenue(games_with_financials)
        .filter("is_indie")
        .join(metadata, "app_id")
    )
    genre_revenue = indie_games.select(
        F.explode(F.array_distinct("genres")).alias("genre"), "revenue"
    )
    genre_stats = describe_groups(
        genre_revenue.dropna(subset="genre"),
        "genre",
        "revenue",
        relative_bins("revenue"),
    )
    return genre_stats.select("genre", "n", "total", "median").toDF(
        "genre", "n_games", "total_revenue", "median_revenue"
    )


def compute_concentration(
    games_with_financials: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute total revenue, the top five games' share and the Herfindahl index `hhi` per tag."""
    games = games_with_financials.withColumn(
        "revenue", F.coalesce(net_revenue(), F.lit(0.0))
    )
    revenue = F.col("revenue")
    agg_exprs = F.sum(revenue).alias("total_revenue"), F.sum(revenue * revenue).alias(
        "squares"
    )
    totals = aggregate_by_tag(games, tags, *agg_exprs)
    top_games = top_k_per_group(
        build_tag_facts(games, tags), ["tag"], [revenue.desc()], 5
    )
    top_game_totals = top_games.groupBy("tag").agg(F.sum(revenue).alias("hit_revenue"))
    return totals.join(top_game_totals, "tag").select(
        "tag",
        "n_games",
        "total_revenue",
        safe_divide("hit_revenue", "total_revenue").alias("top5_share"),
        safe_divide(safe_divide("squares", "total_revenue"), "total_revenue").alias(
            "hhi"
        ),
    )


def estimate_revenue_quantiles(
    games_with_financials: DataFrame,
    tags: DataFrame,
    quantiles: Mapping[str, float] = REVENUE_QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate revenue quantiles per tag from mergeable sketches, within `rank_error` in rank."""
    estimates = F.percentile_approx(
        "revenue", list(quantiles.values()), round(1 / rank_error)
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregate_by_tag(
        _paid_games_with_revenue(games_with_financials), tags, *quantile_columns
    )


def estimate_revenue_from_reviews(
    game_metrics: DataFrame,
    multipliers: Sequence[tuple[int, int, int]] = OWNERS_PER_REVIEW,
) -> DataFrame:
    """Estimate owner and revenue ranges for each paid game from its review count.

    `agrees` is true if the estimated and reported owner ranges overlap, null if none is reported.
    """
    review_count = F.col("total_reviews").cast("bigint")
    owners_range = F.coalesce(
        *(
            F.when(
                review_count >= min_reviews,
                F.array(review_count * low, review_count * high),
            )
            for min_reviews, low, high in sorted(multipliers, reverse=True)
        )
    )
    games = paid(game_metrics).filter(F.col("total_reviews") > 0)
    has_reported_range = F.isnotnull("owners_min") & F.isnotnull("owners_max")
    ranges_overlap = F.expr("owners_low <= owners_max AND owners_high >= owners_min")
    return games.withColumns(
        {"owners_low": owners_range[0], "owners_high": owners_range[1]}
    ).select(
        "app_id",
        "owners_low",
        "owners_high",
        net_revenue("owners_low").alias("revenue_low"),
        net_revenue("owners_high").alias("revenue_high"),
        F.when(has_reported_range, ranges_overlap).alias("agrees"),
    )


def _paid_games_with_revenue(games_with_financials: DataFrame) -> DataFrame:
    return (
        paid(games_with_financials)
        .filter(F.isnotnull("owners_min"))
        .withColumn("revenue", net_revenue())
    )
