"""Competition and performance reports that treat each tag as a market niche.

The tag key is skewed, as a few tags appear on most games. Every report here partially aggregates
before shuffling by tag, so a hot key costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import build_tag_facts
from nichescout.functions.numbers import round_for_comparison, format_dollars, percent
from nichescout.operators.ranking import top_k, with_position
from nichescout.rules import (
    MIN_GAMES_PER_TAG,
    SKETCH_PRECISION,
    LOW_COMPETITION_QUANTILE,
)
from nichescout.sources.scratch import materialize, materialize_with_metrics


def aggregate_by_tag(
    games: DataFrame,
    tags: DataFrame,
    *agg_exprs: Column,
    min_games: int = MIN_GAMES_PER_TAG,
) -> DataFrame:
    """Compute `n_games` and `agg_exprs` over paid games for tags with at least `min_games`."""
    tag_stats = (
        build_tag_facts(games, tags)
        .groupBy("tag")
        .agg(F.count("*").alias("n_games"), *agg_exprs)
    )
    return tag_stats.filter(F.col("n_games") >= min_games)


def summarise_tags(
    game_metrics: DataFrame, tags: DataFrame, min_games: int = MIN_GAMES_PER_TAG
) -> DataFrame:
    """Compute the paid game count and mean price, owners, rating and playtime per tag.

    A playtime of 0 means that none was reported, so it is excluded from the mean.
    """
    avg_playtime = F.avg(F.nullif("median_playtime", F.lit(0)))
    return aggregate_by_tag(
        game_metrics,
        tags,
        F.avg("price_usd").alias("avg_price"),
        F.avg("owners_min").alias("avg_owners"),
        F.avg("positive_pct").alias("avg_rating"),
        F.when(avg_playtime < 0, 0.0).otherwise(avg_playtime).alias("avg_playtime"),
        min_games=min_games,
    )


def rank_by_game_count(tag_counts: DataFrame) -> DataFrame:
    """Add a `position` column that ranks tags by descending game count."""
    return with_position(tag_counts, _game_count_order())


def find_common_tags(tags: DataFrame, min_games: int = MIN_GAMES_PER_TAG) -> DataFrame:
    """Rank tags common enough to use as filters, counting free, unpriced and unknown games too."""
    tag_counts = tags.groupBy("tag").agg(F.count("*").alias("n_games"))
    return rank_by_game_count(tag_counts.filter(F.col("n_games") >= min_games))


def build_leaderboards(
    games_with_reviews: DataFrame, tags: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` 'most_common' and top `k` 'best_rated' tags among paid games."""
    candidates = materialize(
        aggregate_by_tag(
            games_with_reviews, tags, F.avg("positive_pct").alias("avg_rating")
        )
    )
    most_common, best_rated = (
        top_k(candidates, order, k).select(F.lit(board).alias("board"), "*")
        for board, order in (
            ("most_common", _game_count_order()),
            ("best_rated", _rating_order()),
        )
    )
    return most_common.unionByName(best_rated)


def benchmark_niches(tag_summary: DataFrame) -> DataFrame:
    """Return tags with ownership data, adding their unweighted mean rating as a benchmark."""
    niches, metrics = materialize_with_metrics(
        _select_niches(tag_summary), {"rating": F.avg("avg_rating")}
    )
    return niches.withColumn(
        "benchmark_rating", F.lit(metrics["rating"]).cast("double")
    )


def find_ideal_niches(
    tag_summary: DataFrame, competition_quantile: float = LOW_COMPETITION_QUANTILE
) -> DataFrame:
    """Rank tags that meet the benchmark rating and are within `competition_quantile` by game count.

    The exact percentile keeps one entry per distinct count, and k distinct counts need k^2/2 tag
    rows, so its aggregation state stays small regardless of the number of tags.
    """
    niches, metrics = materialize_with_metrics(
        _select_niches(tag_summary),
        {
            "rating": F.avg("avg_rating"),
            "crowding": F.percentile("n_games", competition_quantile),
        },
    )
    meets_benchmark = round_for_comparison("avg_rating") >= round_for_comparison(
        F.lit(metrics["rating"])
    )
    has_low_competition = F.col("n_games") <= round_for_comparison(
        F.lit(metrics["crowding"])
    )
    return with_position(
        niches.filter(meets_benchmark & has_low_competition), _rating_order()
    )


def format_niches(niches: DataFrame) -> DataFrame:
    """Add the rating, owners and price as text for export."""
    return niches.withColumns(
        {
            "rating_text": percent("avg_rating"),
            "owners_text": F.format_number("avg_owners", 0),
            "price_text": format_dollars("avg_price"),
        }
    )


def rank_by_opportunity(scored_games: DataFrame, tags: DataFrame) -> DataFrame:
    """Rank tags by mean opportunity score, with mean complexity, mean revenue and indie share."""
    tag_scores = aggregate_by_tag(
        scored_games,
        tags,
        F.avg("opportunity_score").alias("avg_score"),
        F.avg("complexity_score").alias("avg_complexity"),
        F.avg("revenue_estimate").alias("avg_revenue"),
        (F.count_if("is_indie") / F.count("*")).alias("indie_share"),
    )
    return with_position(tag_scores, [round_for_comparison("avg_score").desc(), "tag"])


def compute_critic_player_gaps(
    games_with_reviews: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute the mean of player rating minus critic score per tag, over games that have both."""
    return aggregate_by_tag(
        games_with_reviews.dropna(subset=["metacritic_score", "positive_pct"]),
        tags,
        F.avg("metacritic_score").alias("avg_critic_score"),
        F.avg("positive_pct").alias("avg_rating"),
        F.avg(F.col("positive_pct") - F.col("metacritic_score")).alias("avg_gap"),
    )


def estimate_developer_counts(
    games: DataFrame, tags: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Estimate the distinct developers of paid games per tag with a fixed-size HLL sketch."""
    # Hash the names because the sketch ignores empty strings.
    developer_hash = F.when(F.isnotnull("developer"), F.xxhash64("developer"))
    games_with_developer = games.join(
        metadata.select("app_id", developer_hash.alias("studio")), "app_id", "left"
    )
    approx_developers = F.hll_sketch_estimate(
        F.hll_sketch_agg("studio", SKETCH_PRECISION)
    )
    return aggregate_by_tag(
        games_with_developer, tags, approx_developers.alias("approx_developers")
    )


def _select_niches(tag_summary: DataFrame) -> DataFrame:
    return tag_summary.dropna(subset="avg_owners").drop("avg_playtime")


def _game_count_order() -> list[Column]:
    return [F.desc("n_games"), F.asc("tag")]


def _rating_order() -> list[Column]:
    return [round_for_comparison("avg_rating").desc_nulls_last(), F.asc("tag")]
