"""Search, pagination and formatting for the ranking."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import (
    build_tag_facts,
    collect_tag_lists,
    tag_string,
    with_tags,
)
from nichescout.functions.numbers import (
    round_for_comparison,
    format_dollars,
    format_fixed,
    percent,
    format_compact_dollars,
)
from nichescout.operators.ranking import top_k_per_group

MATCH_MODES = ("substring", "exact")


@dataclass(frozen=True)
class RankingFilter:
    """Filter criteria for the ranking. All bounds are inclusive.

    A game must match every entry in `tags`. In 'substring' mode a tag matches anywhere in the
    game's tag string, so 'RPG' also matches 'MMORPG'; in 'exact' mode it must equal a whole tag.
    """

    indie_only: bool = False
    max_complexity: float = 6
    score_range: tuple[float, float] = (0, 100)
    tags: tuple[str, ...] = ()
    match: Literal["substring", "exact"] = "substring"

    def __post_init__(self) -> None:
        if self.match not in MATCH_MODES:
            raise ValueError(f"match must be one of {MATCH_MODES}, not {self.match!r}.")


def search_ranking(
    ranking: DataFrame, tags: DataFrame, criteria: RankingFilter
) -> DataFrame:
    """Return matching games with their tag strings. Original ranks are kept and may have gaps."""
    return filter_by_all_tags(
        with_tags(filter_ranking(ranking, criteria), collect_tag_lists(tags)), criteria
    )


def filter_ranking(ranking: DataFrame, criteria: RankingFilter) -> DataFrame:
    """Apply the complexity, score and indie filters, which need no tag data."""
    filtered = ranking.filter(
        (F.col("complexity_score") <= criteria.max_complexity)
        & round_for_comparison("opportunity_score").between(*criteria.score_range)
    )
    return filtered.filter("is_indie") if criteria.indie_only else filtered


def filter_by_all_tags(
    games_with_tags: DataFrame, criteria: RankingFilter
) -> DataFrame:
    """Keep games that match every tag in `criteria`, then convert the `tags` array to a string."""
    for tag in criteria.tags:
        is_exact = criteria.match == "exact"
        games_with_tags = games_with_tags.filter(
            F.array_contains("tags", tag) if is_exact else tag_string().contains(tag)
        )
    return games_with_tags.withColumn("tags", tag_string())


def with_tag_strings(ranking: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each game's tags to the ranking as a single string, empty for untagged games."""
    return with_tags(ranking, collect_tag_lists(tags)).withColumn("tags", tag_string())


def get_first_page(matches: DataFrame, page_size: int = 25) -> DataFrame:
    """Return the top `page_size` matches by rank, with the overall count in `total_matches`."""
    total_matches = matches.agg(F.count("*")).scalar()
    return (
        matches.orderBy("rank")
        .limit(page_size)
        .withColumn("total_matches", total_matches)
    )


def format_ranking(matches: DataFrame) -> DataFrame:
    """Select the display columns and format them for export."""
    return matches.select(
        "rank",
        "name",
        format_dollars("price_usd").alias("price"),
        format_compact_dollars("revenue_estimate").alias("revenue"),
        percent("positive_pct").alias("rating"),
        "complexity_score",
        format_fixed(round_for_comparison("opportunity_score"), 1).alias("score"),
        "tags",
    )


def get_top_games_per_tag(ranking: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` games by rank for each tag, with the tag's count of ranked games."""
    tag_facts = build_tag_facts(ranking, tags).select("tag", "app_id", "rank")
    tag_counts = tag_facts.groupBy("tag").agg(F.count("*").alias("n_scored"))
    return (
        top_k_per_group(tag_facts, ["tag"], ["rank"], k)
        .join(tag_counts, "tag")
        .join(ranking.select("app_id", "name", "opportunity_score"), "app_id")
        .select(
            "tag", "position", "app_id", "name", "rank", "opportunity_score", "n_scored"
        )
    )
