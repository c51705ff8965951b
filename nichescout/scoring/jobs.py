"""Jobs that write the ranking."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import MARKET_TABLES
from nichescout.concurrency import run_concurrently
from nichescout.operators.merges import count_outcomes, upsert
from nichescout.operators.ranking import global_rank
from nichescout.rules import ScoringRules
from nichescout.scoring.browsing import RankingFilter, format_ranking, search_ranking
from nichescout.scoring.scores import rank_games, score_games
from nichescout.sources.csv_files import write_csv
from nichescout.sources.scratch import materialize, observe_metrics
from nichescout.sources.tables import TableFolder, read_tables

log = logging.getLogger(__name__)

SCORE_TABLE = "opportunity_scores"
SCORED_CSV = "scored_games_csv"

# Columns that an upsert updates for previously scored games; the rest keep their original values.
RESCORED_COLUMNS = (
    "opportunity_score",
    "complexity_score",
    "revenue_estimate",
    "revenue_per_review",
    "ccu_to_owners_ratio",
    "rank",
    "collected_at",
)


def run_scoring(
    spark: SparkSession,
    source: str,
    target: str,
    rules: ScoringRules = ScoringRules(),
    at: datetime | None = None,
    merge: bool = False,
) -> dict[str, int]:
    """Score the catalogue, then write the ranking table and a CSV of the scaled metrics.

    The new ranking is timestamped with `at` (default: now) and overwrites the stored one, or is
    upserted by `merge_scores` if `merge` is set. Returns the eligible count and any merge counts.
    """
    tables = TableFolder(spark, target, seed=source)
    scored = score_games(*map(tables.read, MARKET_TABLES), rules)

    def write_table() -> dict[str, int]:
        if merge:
            return merge_scores(tables, rank_games(scored), at)
        tables.replace(SCORE_TABLE, _with_collected_at(rank_games(scored), at))
        return {}

    merge_counts, n_eligible = run_concurrently(
        spark, [write_table, lambda: write_csv(scored, f"{target}/{SCORED_CSV}")]
    )
    log.info("%d games passed the filters and were scored", n_eligible)
    return {"eligible": n_eligible, **merge_counts}


def merge_scores(
    tables: TableFolder, ranking: DataFrame, at: datetime | None = None
) -> dict[str, int]:
    """Upsert a ranking into the score table; return 'inserted', 'updated' and 'unchanged' counts.

    Only `RESCORED_COLUMNS` are updated for existing games. Games that are no longer eligible keep
    their last scores, so the merged table can contain duplicate ranks.
    """
    existing = tables.read_or_empty(SCORE_TABLE)
    merged, observation = observe_metrics(
        upsert(
            existing,
            _with_collected_at(ranking, at),
            ["app_id"],
            RESCORED_COLUMNS,
            outcome="outcome",
        ),
        count_outcomes("outcome"),
    )
    tables.replace(SCORE_TABLE, merged.drop("outcome"))
    log.info("Merged scores: %s", observation.get)
    return observation.get


def serve_ranking(
    spark: SparkSession,
    folder: str,
    ranking_filter: RankingFilter = RankingFilter(),
    page_size: int | None = None,
) -> DataFrame:
    """Return matching rows from the score table without rescoring, optionally just the first page.

    Each row includes its `position` among the matches, its `tags` and `total_matches`. Merged
    scores include games that are no longer eligible, so ranks can repeat; ties sort by `app_id`.
    """
    scores, tags = read_tables(spark, folder, SCORE_TABLE, "game_tags")
    matches = global_rank(
        search_ranking(scores, tags, ranking_filter), ["rank", "app_id"], "position"
    )
    total_matches = matches.agg(F.count("*")).scalar().alias("total_matches")
    page = (
        matches if page_size is None else matches.filter(F.col("position") <= page_size)
    )
    return page.select("position", *scores.columns, "tags", total_matches)


def export_ranking(
    spark: SparkSession,
    source: str,
    target: str,
    ranking_filter: RankingFilter = RankingFilter(),
    rows: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Write matching games to CSV in rank order, optionally limited to `rows`, and return them.

    Scores are recomputed unless `stored` is set, in which case they are read from the score table.
    """
    if stored:
        matches = serve_ranking(spark, source, ranking_filter, rows)
    else:
        games, financials, reviews, tags = read_tables(spark, source, *MARKET_TABLES)
        ranking = rank_games(score_games(games, financials, reviews, tags))
        matches = search_ranking(ranking, tags, ranking_filter)
        if rows is not None:
            matches = matches.orderBy("rank").limit(rows)
    report = materialize(format_ranking(matches))
    n_written = write_csv(report.orderBy("rank"), target)
    log.info("Exported %d ranked games", n_written)
    return report


def _with_collected_at(ranking: DataFrame, at: datetime | None) -> DataFrame:
    return ranking.withColumn("collected_at", F.lit(at or datetime.now(UTC)))
