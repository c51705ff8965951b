"""Linear models fitted exactly from sufficient statistics over all training games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import (
    paid,
    collect_tag_sets,
    with_financials,
    with_reviews,
    with_tags,
    drop_rare_tags,
)
from nichescout.operators.cooccurrence import count_cooccurrences
from nichescout.operators.linear_systems import solve
from nichescout.rules import MIN_GAMES_PER_TAG
from nichescout.sources.scratch import materialize

# The intercept is a constant feature. Tags are prefixed so that none can collide with its name.
_INTERCEPT, _TAG_PREFIX = "", "#"


def estimate_owners_from_reviews(
    games: DataFrame, financials: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Estimate each reviewed game's owners as a power law of its review count.

    Fits a log-log least-squares regression, using the midpoint of the reported owner range as the
    target. Indie games are fitted separately. Results are null for a segment that cannot be fitted.
    """
    reviewed = games.join(reviews.filter("total_reviews > 0"), "app_id").select(
        "app_id",
        F.when(F.col("is_indie"), "indie").otherwise("other").alias("segment"),
        F.log("total_reviews").alias("x"),
    )
    training = (
        with_financials(reviewed, financials)
        .filter("owners_min >= 0 AND owners_max > 0")
        .withColumn("y", F.expr("ln((double(owners_min) + owners_max) / 2)"))
    )
    has_variance = F.min("x") < F.max("x")
    coefficients = training.groupBy("segment").agg(
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_variance, F.regr_slope("y", "x")).alias("slope"),
    )
    return reviewed.join(F.broadcast(coefficients), "segment", "left").selectExpr(
        "app_id",
        "segment",
        "intercept",
        "slope",
        "exp(intercept + slope * x) AS estimated_owners",
    )


def estimate_rating_effects(
    games: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    penalty: float = 10,
    min_reviews: int = 10,
    min_games: int = MIN_GAMES_PER_TAG,
) -> DataFrame:
    """Estimate each tag's effect on a paid game's rating, controlling for co-occurring tags.

    Fits a ridge regression with an unpenalised intercept. Because the features are binary, the
    normal equations can be built from tag co-occurrence counts in a single pass over the games.
    """
    training = with_reviews(paid(games), reviews).filter(
        (F.col("total_reviews") >= min_reviews) & F.isnotnull("positive_pct")
    )
    prefixed_tags = F.transform("tags", lambda tag: F.concat(F.lit(_TAG_PREFIX), tag))
    tagged = with_tags(training, collect_tag_sets(drop_rare_tags(tags, min_games)))
    baskets = tagged.withColumn("features", F.array_prepend(prefixed_tags, _INTERCEPT))
    pairs = materialize(
        count_cooccurrences(baskets, "features", weights=["positive_pct"])
    )

    is_diagonal = F.col("item") == F.col("partner")
    is_tag = F.col("item") != _INTERCEPT
    features = pairs.filter(is_diagonal & (~is_tag | (F.col("n") >= min_games))).select(
        "item", "n"
    )
    ridge_term = F.when(is_diagonal & is_tag, float(penalty)).otherwise(0.0)
    coefficients = solve(
        pairs.join(features.select("item"), "item", "left_semi")
        .join(features.selectExpr("item AS partner"), "partner", "left_semi")
        .withColumns(
            {"coefficient": F.col("n") + ridge_term, "constant": F.col("positive_pct")}
        )
    )
    return (
        features.filter(is_tag)
        .join(coefficients, "item")
        .select(
            F.substr("item", F.lit(len(_TAG_PREFIX) + 1)).alias("tag"),
            F.col("n").alias("n_games"),
            F.col("value").alias("effect"),
            coefficients.filter(~is_tag).select("value").scalar().alias("intercept"),
        )
    )
