"""Compute opportunity scores and rank games by them.

Scores are relative: each metric is min-max scaled across all eligible games, as is the weighted
sum. A new minimum or maximum changes every score, so scoring always recomputes the full catalogue.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichescout.functions.numbers import round_for_comparison
from nichescout.operators.ranking import global_rank, top_k
from nichescout.operators.scaling import minmax_scale, minmax_scale_exprs
from nichescout.rules import WEIGHT_SCENARIOS, ScoringRules, Weights
from nichescout.schemas import COLUMNS
from nichescout.scoring.features import METRICS, build_eligible_features

RANKING_COLUMNS = [
    name for name in COLUMNS["opportunity_scores"] if name != "collected_at"
]
_FEATURE_COLUMNS = [
    name for name in RANKING_COLUMNS if name not in ("opportunity_score", "rank")
]


def score_games(
    games: DataFrame,
    financials: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Return eligible games with their `<metric>_norm` values, `raw_score` and `opportunity_score`.

    The tables are joined once; the result is a plain scan that is cheap to reuse.
    """
    features = build_eligible_features(games, financials, reviews, tags, rules)
    scaled = minmax_scale(features.select(*_FEATURE_COLUMNS), METRICS)
    weighted = scaled.withColumn("raw_score", _raw_score(rules.weights))
    [score] = minmax_scale_exprs(weighted, ["raw_score"])
    return weighted.withColumn("opportunity_score", score)


def rank_games(scored: DataFrame) -> DataFrame:
    """Rank scored games from 1 to n, breaking ties by lower complexity, then higher rating."""
    return _with_rank(scored.select(*_FEATURE_COLUMNS, "opportunity_score"))


def get_top_opportunities(scored: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` games by score without computing the full ranking."""
    projected = scored.select(
        "app_id",
        "name",
        "price_usd",
        "revenue_estimate",
        "positive_pct",
        "complexity_score",
        "opportunity_score",
    )
    return top_k(
        projected, [round_for_comparison("opportunity_score").desc(), "app_id"], k
    )


def rank_under_scenarios(
    scored: DataFrame, scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS
) -> DataFrame:
    """Return each game's score and rank per weight scenario, and its rank spread across them.

    A small `rank_spread` means the game's rank is insensitive to the choice of weights. All
    scenarios share one scan for their min and max values, and one sort.
    """
    raw_scores = {
        f"raw_{index}": _raw_score(weights)
        for index, weights in enumerate(scenarios.values())
    }
    weighted = scored.withColumns(raw_scores)
    scenario_scores = [
        F.struct(F.lit(name).alias("scenario"), score.alias("opportunity_score"))
        for name, score in zip(
            scenarios, minmax_scale_exprs(weighted, list(raw_scores))
        )
    ]
    rescored = weighted.select(
        "app_id",
        "complexity_score",
        "positive_pct",
        "revenue_per_review",
        F.inline(F.array(*scenario_scores)),
    )
    game_window = Window.partitionBy("app_id")
    rank_spread = F.max("rank").over(game_window) - F.min("rank").over(game_window)
    return _with_rank(rescored, within="scenario").select(
        "scenario",
        "app_id",
        "opportunity_score",
        "rank",
        rank_spread.alias("rank_spread"),
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two rankings and label games 'entered', 'left', 'up', 'down' or 'same'."""

    def prefix_columns(ranking: DataFrame, prefix: str) -> DataFrame:
        return ranking.select("app_id", "rank", "opportunity_score").toDF(
            "app_id", f"{prefix}_rank", f"{prefix}_score"
        )

    places_gained = F.col("old_rank") - F.col("new_rank")
    movement = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .when(places_gained > 0, "up")
        .when(places_gained < 0, "down")
        .otherwise("same")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "app_id", "full")
        .select(
            "app_id",
            "old_rank",
            "new_rank",
            "old_score",
            "new_score",
            movement.alias("movement"),
            places_gained.alias("places_gained"),
        )
    )


def _raw_score(weights: Weights) -> Column:
    terms = (
        F.col(f"{metric}_norm") * weight for metric, weight in asdict(weights).items()
    )
    return reduce(add, terms) / F.greatest("complexity_score", F.lit(1.0))


def _with_rank(scored: DataFrame, within: str | None = None) -> DataFrame:
    sort_keys = [
        round_for_comparison("opportunity_score").desc(),
        round_for_comparison("complexity_score"),
        round_for_comparison("positive_pct").desc(),
        round_for_comparison("revenue_per_review").desc(),
        "app_id",
    ]
    return global_rank(scored, sort_keys, "rank", within)
