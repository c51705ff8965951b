"""Tag suggestions for games that are too new to have reliable tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import collect_tag_sets, with_tags
from nichescout.functions.text import content_words
from nichescout.operators.cooccurrence import count_cooccurrences
from nichescout.operators.ranking import top_k_per_group
from nichescout.operators.skew import salted_join
from nichescout.rules import RECENT_FROM
from nichescout.sources.scratch import materialize, materialize_with_metrics

# Pseudocount of negative examples added to each rule to lower the confidence of rare features.
SMOOTHING = 3


def suggest_tags(
    games: DataFrame,
    metadata: DataFrame,
    tags: DataFrame,
    k: int = 5,
    recent_from: date = RECENT_FROM,
) -> DataFrame:
    """Train on older, tagged games and return the top `k` tags for all remaining games.

    Features are description words, genres, themes, modes and the developer. Each association rule
    estimates P(tag | feature), and a tag is scored by its highest-confidence rule. The `k` most
    frequent tags are candidates for every game at their prior probability, so rules scoring below
    all of those priors cannot affect the result and are pruned.
    """
    enriched = with_tags(games.join(metadata, "app_id", "left"), collect_tag_sets(tags))
    is_training = (F.col("release_date") < recent_from) & (F.size("tags") > 0)
    examples, metrics = materialize_with_metrics(
        enriched.select(
            "app_id",
            _feature_tokens().alias("clues"),
            F.when(is_training, F.col("tags")).alias("tags"),
        ),
        {"games": F.count("tags")},
    )
    training = examples.filter(F.isnotnull("tags"))
    unlabelled = examples.filter(F.isnull("tags"))

    def count_values(array_col: str, alias: str) -> DataFrame:
        return training.select(F.explode(array_col).alias(alias)).groupBy(alias).count()

    top_tags = (
        count_values("tags", "tag").orderBy(F.desc("count"), "tag").limit(k).collect()
    )
    priors = {tag: count / metrics["games"] for tag, count in top_tags}
    rules = materialize(
        count_cooccurrences(training, "tags", partners="clues")
        .toDF("tag", "clue", "n")
        .join(count_values("clues", "clue"), "clue")
        .select(
            "clue",
            "tag",
            (F.col("n") / (F.col("count") + SMOOTHING)).alias("likelihood"),
        )
        .filter(F.col("likelihood") > min(priors.values(), default=0.0))
    )

    features = unlabelled.select("app_id", F.explode("clues").alias("clue"))
    rule_scores = salted_join(features, rules, "clue", spread_by="app_id").drop("clue")
    prior_map = F.map_from_arrays(F.lit(list(priors)), F.lit(list(priors.values())))
    prior_scores = unlabelled.select(
        "app_id", F.explode(prior_map.cast("map<string, double>"))
    )
    candidates = rule_scores.union(prior_scores)
    best_scores = candidates.groupBy("app_id", "tag").agg(
        F.max("likelihood").alias("best")
    )
    suggestions = top_k_per_group(best_scores, ["app_id"], [F.desc("best"), "tag"], k)
    return suggestions.select("app_id", "position", "tag")


def _feature_tokens() -> Column:
    def add_prefix(prefix: str, values: Column | str) -> Column:
        non_null = F.coalesce(F.array_compact(values), F.array())
        return F.transform(
            non_null, lambda value: F.concat(F.lit(f"{prefix}: "), value)
        )

    return F.array_distinct(
        F.concat(
            content_words("short_description"),
            add_prefix("genre", "genres"),
            add_prefix("theme", "themes"),
            add_prefix("mode", "game_modes"),
            add_prefix("developer", F.array("developer")),
        )
    )
