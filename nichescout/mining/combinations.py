"""Mine co-occurring tag pairs and frequent tag sets to find sub-niches and common combinations."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import (
    filter_by_games,
    paid,
    collect_tag_sets,
    with_reviews,
    drop_rare_tags,
)
from nichescout.operators.cooccurrence import count_cooccurrences
from nichescout.operators.itemsets import find_frequent_itemsets
from nichescout.rules import MIN_GAMES_PER_TAG
from nichescout.sources.scratch import materialize, materialize_with_metrics


def find_tag_pairs(
    games: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    min_games: int = MIN_GAMES_PER_TAG,
) -> DataFrame:
    """Return tag pairs shared by at least `min_games` paid games, with game count and mean rating.

    `lift` is the ratio of observed co-occurrences to those expected if the tags were independent.
    """
    ratings = with_reviews(paid(games), reviews).select(
        "app_id",
        F.isnotnull("positive_pct").alias("is_rated"),
        F.zeroifnull("positive_pct").alias("rating"),
    )
    tag_sets = collect_tag_sets(drop_rare_tags(tags, min_games)).join(ratings, "app_id")
    cooccurrences = count_cooccurrences(
        tag_sets, "tags", weights=["is_rated", "rating"]
    )
    pairs = materialize(cooccurrences.filter(F.col("n") >= min_games))
    tag_counts = pairs.filter("item = partner").select("item", "n")
    n_tagged = (
        filter_by_games(tags.select("app_id").distinct(), paid(games))
        .agg(F.count("*"))
        .scalar()
    )
    return (
        pairs.filter("item < partner")
        .join(tag_counts.toDF("item", "n_a"), "item")
        .join(tag_counts.toDF("partner", "n_b"), "partner")
        .select(
            F.col("item").alias("tag_a"),
            F.col("partner").alias("tag_b"),
            F.col("n").alias("n_games"),
            (F.expr("double(n)") * n_tagged / F.expr("double(n_a) * n_b")).alias(
                "lift"
            ),
            F.try_divide("rating", "is_rated").alias("avg_rating"),
        )
    )


def find_frequent_tag_sets(
    games: DataFrame,
    tags: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_games: int = MIN_GAMES_PER_TAG,
) -> DataFrame:
    """Return frequent itemsets of two or more tags among tagged paid games.

    An itemset must meet both the `min_games` and `min_support` thresholds.
    """
    tag_sets, metrics = materialize_with_metrics(
        filter_by_games(collect_tag_sets(tags), paid(games)), {"n": F.count("*")}
    )
    min_count = max(min_games, math.ceil(metrics["n"] * min_support))
    return find_frequent_itemsets(
        tag_sets, "app_id", "tags", metrics["n"], min_count
    ).select(
        F.col("itemset").alias("tags"),
        F.size("itemset").alias("set_size"),
        F.col("n").alias("n_games"),
        F.try_divide("n", F.lit(metrics["n"])).alias("support"),
    )
