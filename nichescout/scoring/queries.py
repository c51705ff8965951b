"""Scoring queries over a table folder, using the default rules."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import (
    FIGURE_TABLES,
    MARKET_TABLES,
    build_analysis_table,
    collect_tag_lists,
    with_tags,
)
from nichescout.reports.niches import rank_by_opportunity
from nichescout.scoring import browsing, features, jobs, scores
from nichescout.scoring.browsing import MATCH_MODES, RankingFilter
from nichescout.sources.scratch import materialize, scratch_path
from nichescout.sources.tables import read_table, read_tables

# Single-player RPGs that a small indie team could build.
SOLO_RPG_SEARCH = RankingFilter(
    indie_only=True, score_range=(10, 100), tags=("Singleplayer", "RPG")
)


def catalog_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return every priced game with its ownership and review metrics."""
    return build_analysis_table(*read_tables(spark, folder, *FIGURE_TABLES))


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the games dropped by each eligibility filter before scoring."""
    return features.build_eligibility_funnel(
        *read_tables(spark, folder, "games", "game_reviews", "game_tags")
    )


def complexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's production complexity (1 to 10) and the underlying tag counts."""
    games, tags = read_tables(spark, folder, "games", "game_tags")
    tag_counts = features.with_tag_counts(games.select("app_id"), tags)
    return features.complexity_score(tag_counts).drop("n_blocked")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible game's metrics, min-max scaled to 0-100, and its raw score."""
    scaled_columns = [f"{metric}_norm" for metric in features.METRICS]
    return _build_scores(spark, folder).select("app_id", *scaled_columns, "raw_score")


def opportunity_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job and return the stored ranking."""
    target = scratch_path(spark, "scoring")
    jobs.run_scoring(spark, folder, target)
    return read_table(spark, target, jobs.SCORE_TABLE).select(*scores.RANKING_COLUMNS)


def top_opportunities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top `k` games by opportunity score."""
    return scores.get_top_opportunities(_build_scores(spark, folder), k)


def ranking_with_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ranking, with each game's tags sorted and joined into one string."""
    tags = read_table(spark, folder, "game_tags")
    return browsing.with_tag_strings(_build_ranking(spark, folder), tags)


def ranking_tag_search(
    spark: SparkSession,
    folder: str,
    wanted: RankingFilter = SOLO_RPG_SEARCH,
    page_size: int = 25,
) -> DataFrame:
    """Search the ranking and return the first page of results for each tag match mode."""
    tags = read_table(spark, folder, "game_tags")
    candidates = browsing.filter_ranking(_build_ranking(spark, folder), wanted).select(
        "rank", "app_id", "name", "complexity_score", "opportunity_score"
    )
    tagged_candidates = materialize(
        with_tags(candidates, collect_tag_lists(tags)).select(
            *candidates.columns, "tags"
        )
    )

    def build_page(mode: str) -> DataFrame:
        matches = browsing.filter_by_all_tags(
            tagged_candidates, replace(wanted, match=mode)
        )
        first_page = browsing.get_first_page(matches, page_size)
        return first_page.select(F.lit(mode).alias("match_mode"), "*")

    return reduce(DataFrame.unionByName, map(build_page, MATCH_MODES))


def ranking_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ranked games within the default complexity limit and return the report."""
    return jobs.export_ranking(spark, folder, scratch_path(spark, "ranking"))


def top_games_per_tag(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the `k` highest-ranked games for each tag."""
    tags = read_table(spark, folder, "game_tags")
    return browsing.get_top_games_per_tag(_build_ranking(spark, folder), tags, k)


def niche_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tags by mean opportunity score to find the niches with the best return on effort."""
    return rank_by_opportunity(
        _build_scores(spark, folder), read_table(spark, folder, "game_tags")
    )


def score_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank games under four weight scenarios to measure how stable their ranks are."""
    return scores.rank_under_scenarios(_build_scores(spark, folder))


def _build_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores.score_games(*read_tables(spark, folder, *MARKET_TABLES))


def _build_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return scores.rank_games(_build_scores(spark, folder))
