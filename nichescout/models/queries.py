"""Queries that fit and apply the models using a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.catalogue import FIGURE_TABLES
from nichescout.models import forecast, hits, regressions, tagging
from nichescout.sources.tables import read_table, read_tables


def owners_from_reviews_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each reviewed game's owners from its review count, even if none are reported."""
    return regressions.estimate_owners_from_reviews(
        *read_tables(spark, folder, *FIGURE_TABLES)
    )


def tag_rating_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tag's effect on a game's rating, controlling for other tags."""
    tables = read_tables(spark, folder, "games", "game_reviews", "game_tags")
    return regressions.estimate_rating_effects(*tables)


def hit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on older games and predict each recent game's probability of reaching 50,000 owners."""
    tables = read_tables(spark, folder, "games", "game_financials", "game_tags")
    return hits.predict_hit_probabilities(*tables)


def tag_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest five tags for each new or untagged game from its description and metadata."""
    metadata, tags = read_tables(spark, folder, "game_metadata", "game_tags")
    return tagging.suggest_tags(read_table(spark, folder, "games"), metadata, tags)


def players_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's forecast and actual daily player counts for the last stored week."""
    return forecast.backtest(read_table(spark, folder, "ccu_snapshots"))
