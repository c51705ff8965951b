"""Mining queries over a folder of tables, using the default thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.catalogue import MARKET_TABLES
from nichescout.mining import combinations, networks
from nichescout.scoring.scores import get_top_opportunities, score_games
from nichescout.sources.tables import read_table, read_tables


def tag_pair_niches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game count, lift and mean rating of each two-tag niche."""
    return combinations.find_tag_pairs(
        *read_tables(spark, folder, "games", "game_reviews", "game_tags")
    )


def frequent_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent tag combinations with at least 1% support among tagged paid games."""
    return combinations.find_frequent_tag_sets(
        *read_tables(spark, folder, "games", "game_tags")
    )


def tag_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's PageRank in the co-occurrence graph, a measure of how mainstream it is."""
    return networks.compute_tag_pagerank(read_table(spark, folder, "game_tags"))


def opportunity_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tagged game's similarity to the top 20 opportunities."""
    games, financials, reviews, tags = read_tables(spark, folder, *MARKET_TABLES)
    seeds = get_top_opportunities(score_games(games, financials, reviews, tags))
    return networks.score_lookalikes(games, tags, seeds)


def studio_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group connected developers and publishers to separate independent studios from networks."""
    return networks.find_company_groups(read_table(spark, folder, "game_metadata"))
