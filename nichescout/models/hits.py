"""Predict which recent games will reach a large audience."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import paid, collect_tag_sets, with_financials, with_tags
from nichescout.operators.clustering import WHOLE_VOCABULARY
from nichescout.rules import HIT_OWNERS, RECENT_FROM
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import materialize_with_metrics

# Strength of the L2 prior that shrinks coefficients towards 0, in units of training examples.
PRIOR_STRENGTH = 5.0


def predict_hit_probabilities(
    games: DataFrame,
    financials: DataFrame,
    tags: DataFrame,
    recent_from: date = RECENT_FROM,
    hit_owners: int = HIT_OWNERS,
) -> DataFrame:
    """Return each recent paid game's probability of reaching `hit_owners`, and its label if known.

    Trains a logistic regression on tags, price and indie flag, using only older games. If the
    training set lacks either class, every game gets the Laplace-smoothed base rate instead.
    """
    dated_games = with_financials(
        paid(games).filter(F.isnotnull("release_date")), financials
    )
    is_training = ~F.col("is_recent") & F.isnotnull("is_hit")
    examples, train_counts = materialize_with_metrics(
        with_tags(dated_games, collect_tag_sets(tags)).select(
            "app_id",
            "tags",
            F.log1p("price_usd").alias("log_price"),
            F.zeroifnull(F.col("is_indie").cast("int")).alias("indie"),
            (F.col("owners_min") >= hit_owners).alias("is_hit"),
            (F.col("release_date") >= recent_from).alias("is_recent"),
        ),
        {
            "games": F.count_if(is_training),
            "hits": F.count_if(is_training & F.col("is_hit")),
        },
    )
    recent_games = examples.filter("is_recent")
    if train_counts["hits"] in (0, train_counts["games"]):
        base_rate = (train_counts["hits"] + 1) / (train_counts["games"] + 2)
        return recent_games.select(
            "app_id", "is_hit", F.lit(base_rate).alias("hit_probability")
        )

    stages = [
        CountVectorizer(
            inputCol="tags",
            outputCol="has_tag",
            binary=True,
            vocabSize=WHOLE_VOCABULARY,
        ),
        VectorAssembler(
            inputCols=["has_tag", "log_price", "indie"], outputCol="features"
        ),
        LogisticRegression(
            regParam=PRIOR_STRENGTH / train_counts["games"],
            standardization=False,
            tol=1e-4,
        ),
    ]
    train_df = examples.filter(is_training).withColumn(
        "label", F.col("is_hit").cast("double")
    )
    vectoriser, _, model = Pipeline(stages=stages).fit(train_df).stages
    return _predict(recent_games, vectoriser.vocabulary, model)


def _predict(
    games: DataFrame, vocabulary: list[str], model: LogisticRegressionModel
) -> DataFrame:
    """Compute hit probabilities by joining the model coefficients to each game's tags.

    `model.transform` would serialize the training summary, and with it the Spark session, into the
    tasks. In Spark 4.1 that fails once the session has observed any metrics.
    """
    *tag_weights, price_weight, indie_weight = model.coefficients.toArray().tolist()
    weights = create_dataframe(
        games.sparkSession, zip(vocabulary, tag_weights), "tag string, weight double"
    )
    log_odds = (
        model.intercept
        + price_weight * F.col("log_price")
        + indie_weight * F.col("indie")
        + F.zeroifnull(F.sum("weight"))
    )
    return (
        games.withColumn("tag", F.explode_outer("tags"))
        .join(weights, "tag", "left")
        .groupBy("app_id", "is_hit", "log_price", "indie")
        .agg((1 / (1 + F.exp(-log_odds))).alias("hit_probability"))
        .drop("log_price", "indie")
    )
