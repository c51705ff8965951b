"""Eligibility filters and revenue, retention and complexity features for scoring games."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate, chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import build_analysis_table, net_revenue, with_reviews
from nichescout.functions.numbers import is_finite, safe_divide
from nichescout.rules import ScoringRules

METRICS = (
    "revenue_estimate",
    "revenue_per_review",
    "positive_pct",
    "ccu_to_owners_ratio",
)


def build_eligible_features(
    games: DataFrame,
    financials: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Return eligible games with their complexity and metrics, filling missing metrics with 0."""
    return (
        build_analysis_table(games, financials, reviews)
        .transform(quality_filter, rules)
        .transform(with_tag_counts, tags, rules)
        .transform(exclude_tagged)
        .transform(complexity_score, rules)
        .transform(revenue_estimate, rules.revenue_share)
        .transform(revenue_per_review)
        .transform(retention_ratio)
        .fillna(0.0, list(METRICS))
    )


def quality_filter(games: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Keep games that meet the minimum price and review count needed for reliable metrics."""
    for check in _quality_checks(rules).values():
        games = games.filter(check)
    return games


def with_tag_counts(
    games: DataFrame, tags: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add per-game tag counts: `n_blocked` and one `n_<tier>` column per effort tier.

    Tags are scanned once for both the content filter and the complexity score, and aggregated to
    one row per game before the join.
    """
    tag_groups = {f"n_{tier.name}": tier.tags for tier in rules.effort_tiers}
    tag_groups["n_blocked"] = rules.blocked_tags
    tag_counts = (
        tags.filter(F.col("tag").isin(*chain(*tag_groups.values())))
        .groupBy("app_id")
        .agg(
            *(
                F.count_if(F.col("tag").isin(*group)).alias(name)
                for name, group in tag_groups.items()
            )
        )
    )
    return games.join(tag_counts, "app_id", "left").fillna(0, list(tag_groups))


def exclude_tagged(counted: DataFrame) -> DataFrame:
    """Drop games with a blocked tag. Expects the output of `with_tag_counts`."""
    return counted.filter(_has_no_blocked_tag())


def complexity_score(
    counted: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add a production effort score from weighted tag counts. Only the final sum is clamped."""
    total = F.lit(float(rules.base_complexity))
    for tier in rules.effort_tiers:
        total += F.col(f"n_{tier.name}") * float(tier.weight)
    min_score, max_score = (F.lit(float(bound)) for bound in rules.complexity_range)
    return counted.withColumn(
        "complexity_score", F.greatest(min_score, F.least(max_score, total))
    )


def revenue_estimate(games: DataFrame, share: float) -> DataFrame:
    """Add a conservative revenue estimate from the owner range's lower bound, or 0 if missing."""
    return games.withColumn(
        "revenue_estimate", F.coalesce(net_revenue(share=share), F.lit(0.0))
    )


def revenue_per_review(games: DataFrame) -> DataFrame:
    """Add revenue divided by review count, so games do not rank highly on audience size alone."""
    return games.withColumn(
        "revenue_per_review", safe_divide("revenue_estimate", "total_reviews")
    )


def retention_ratio(games: DataFrame) -> DataFrame:
    """Add the ratio of peak concurrent users to owners. It is not capped at 1."""
    return games.withColumn(
        "ccu_to_owners_ratio", safe_divide("peak_ccu", "owners_min")
    )


def build_eligibility_funnel(
    games: DataFrame,
    reviews: DataFrame,
    tags: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Return dropped and remaining game counts for each filter in order, using a single pass."""
    checks = _quality_checks(rules) | {"not_adult": _has_no_blocked_tag()}
    remaining_counts = [
        F.count("*"),
        *map(F.count_if, accumulate(checks.values(), and_)),
    ]
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("filter_name"),
            (remaining_counts[step - 1] - remaining_counts[step]).alias("n_dropped"),
            remaining_counts[step].alias("n_left"),
        )
        for step, name in enumerate(checks, start=1)
    ]
    games_with_counts = with_tag_counts(
        with_reviews(games, reviews), tags, replace(rules, effort_tiers=())
    )
    return games_with_counts.agg(F.array(*steps).alias("steps")).select(
        F.inline("steps")
    )


def _quality_checks(rules: ScoringRules) -> dict[str, Column]:
    price = F.col("price_usd")
    return {
        "priced": is_finite(price),
        "paid": price > 0,
        "min_price": price >= rules.min_price,
        "min_reviews": F.col("total_reviews") >= rules.min_reviews,
    }


def _has_no_blocked_tag() -> Column:
    return F.col("n_blocked") == 0
