"""Game performance reports by price band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import paid, build_tag_facts
from nichescout.rules import MIN_GAMES_PER_TAG, PriceBands


def assign_price_bands(
    game_metrics: DataFrame, bands: PriceBands = PriceBands()
) -> DataFrame:
    """Return each priced game with its performance metrics and `price_band`."""
    return game_metrics.select(
        "app_id",
        "name",
        "price_usd",
        "is_indie",
        "owners_min",
        "median_playtime",
        "positive_pct",
        "total_reviews",
        _band_label(_band_order(bands), bands),
    )


def summarise_price_bands(
    game_metrics: DataFrame, bands: PriceBands = PriceBands()
) -> DataFrame:
    """Compute the game count and mean owners, rating and reviews per band (null if empty)."""
    band_stats = game_metrics.groupBy(_band_order(bands).alias("band_order")).agg(
        F.count("*").alias("n_games"),
        F.avg("owners_min").alias("avg_owners"),
        F.avg("positive_pct").alias("avg_rating"),
        F.avg("total_reviews").alias("avg_reviews"),
    )
    order = F.col("id").cast("int")
    all_bands = game_metrics.sparkSession.range(
        1, len(bands.labels) + 1, numPartitions=1
    ).select(order.alias("band_order"), _band_label(order, bands))
    return all_bands.join(F.broadcast(band_stats), "band_order", "left")


def select_price_rating_points(games_with_reviews: DataFrame) -> DataFrame:
    """Select the price, rating and review count of each paid game."""
    return paid(games_with_reviews).select(
        "app_id", "name", "price_usd", "positive_pct", "total_reviews", "is_indie"
    )


def best_band_per_tag(
    games_with_financials: DataFrame,
    tags: DataFrame,
    bands: PriceBands = PriceBands(),
    min_games: int = MIN_GAMES_PER_TAG,
) -> DataFrame:
    """Return the band with the highest mean owners per tag, breaking ties by lower price.

    Only bands with at least `min_games` of the tag's games are eligible; `n_bands` counts them.
    """
    games_with_band = games_with_financials.dropna(subset="owners_min").withColumn(
        "band_order", _band_order(bands)
    )
    candidates = (
        build_tag_facts(games_with_band, tags)
        .groupBy("tag", "band_order")
        .agg(F.count("*").alias("n_games"), F.avg("owners_min").alias("avg_owners"))
        .filter(F.col("n_games") >= min_games)
    )
    sort_key = F.struct("avg_owners", -F.col("band_order"))
    best_band = F.max_by(F.struct("band_order", "n_games", "avg_owners"), sort_key)
    best_per_tag = candidates.groupBy("tag").agg(
        best_band.alias("best"), F.count("*").alias("n_bands")
    )
    return best_per_tag.select(
        "tag",
        _band_label(F.col("best.band_order"), bands),
        "best.n_games",
        "best.avg_owners",
        "n_bands",
    )


def _band_order(bands: PriceBands) -> Column:
    price = F.col("price_usd")
    order = F.when(price == 0, 1)
    for band_index, (upper_bound, _) in enumerate(bands.ceilings, start=2):
        order = order.when(price <= upper_bound, band_index)
    return order.otherwise(len(bands.labels))


def _band_label(order: Column, bands: PriceBands) -> Column:
    return F.element_at(F.lit(bands.labels), order).alias("price_band")
