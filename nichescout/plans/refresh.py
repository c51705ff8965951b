"""The full refresh pipeline: run the five loads on the landed feeds, then rebuild the ranking."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nichescout.catalogue import MARKET_TABLES
from nichescout.concurrency import run_concurrently
from nichescout.ingest import metadata, ownership, player_counts, reviews, store
from nichescout.scoring.jobs import run_scoring
from nichescout.scoring.scores import compare_rankings, rank_games, score_games
from nichescout.sources.feeds import read_feed
from nichescout.sources.scratch import materialize, scratch_scope
from nichescout.sources.tables import read_tables

log = logging.getLogger(__name__)

Stage = Callable[..., Mapping[str, int]]

# Load games first, so that new or renamed games are enriched in the same refresh.
STAGES: Mapping[str, Stage] = {
    "games": store.load_games,
    "ownership": ownership.load_ownership,
    "reviews": reviews.load_reviews,
    "player_counts": player_counts.load_player_counts,
    "metadata": metadata.load_metadata,
    "scoring": run_scoring,
}
_ENRICHMENT_STAGES = ("ownership", "reviews", "player_counts", "metadata")


@dataclass
class StageOutcome:
    """The result of a stage: its duration, plus its counts on success or its error on failure."""

    stage: str
    seconds: float = 0.0
    counts: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None

    def __str__(self) -> str:
        if self.error:
            reason = f"{type(self.error).__name__}: {self.error}".splitlines()[0]
            return f"{self.stage} failed after {self.seconds:.1f} s: {reason}"
        return f"{self.stage} done in {self.seconds:.1f} s: {dict(self.counts)}"


def build_merge_stages(at: datetime | None = None) -> Mapping[str, Stage]:
    """Return refresh stages that merge new scores, timestamped `at`, into the score table."""
    return {**STAGES, "scoring": partial(run_scoring, at=at, merge=True)}


def run_refresh(
    spark: SparkSession, source: str, target: str, stages: Mapping[str, Stage] = STAGES
) -> list[StageOutcome]:
    """Run the stages in order, each on the newly landed files and the latest table state.

    One broken feed should not block the others, so a failure is recorded and the refresh continues
    with that table's previous state. If the games stage fails, the other loads are provisional:
    their files are not marked as processed, so they can be reloaded for the missing games. After a
    failure or interruption, rerun the whole refresh. `source` and `target` may be the same folder.
    """
    outcomes = [StageOutcome(name) for name in stages]
    for outcome in outcomes:
        start_time = time.monotonic()
        stage = stages[outcome.stage]
        games_stage_failed = any(o.error for o in outcomes if o.stage == "games")
        if games_stage_failed and outcome.stage in _ENRICHMENT_STAGES:
            stage = partial(stage, provisional=True)
        try:
            with scratch_scope(spark):
                outcome.counts = stage(spark, source, target)
        except Exception as error:
            log.exception("Stage %s failed", outcome.stage)
            outcome.error = error
        outcome.seconds = time.monotonic() - start_time
    log.info("Refresh finished: %s", "; ".join(map(str, outcomes)))
    return outcomes


def require_success(outcomes: list[StageOutcome]) -> None:
    """Raise an `ExceptionGroup` of the stage errors if any stage failed."""
    if failed := [outcome for outcome in outcomes if outcome.error]:
        names = ", ".join(outcome.stage for outcome in failed)
        raise ExceptionGroup(
            f"Failed stages: {names}", [outcome.error for outcome in failed]
        )


def preview_rank_movement(spark: SparkSession, source: str) -> DataFrame:
    """Compare the rankings before and after loading the landed feeds, without modifying any table."""
    current_tables = read_tables(spark, source, *MARKET_TABLES)
    old_ranking, new_ranking = run_concurrently(
        spark,
        [
            lambda: rank_games(score_games(*current_tables)),
            lambda: rank_games(
                score_games(*_simulate_loads(spark, source, *current_tables))
            ),
        ],
    )
    return compare_rankings(old_ranking, new_ranking)


def _simulate_loads(
    spark: SparkSession,
    source: str,
    games: DataFrame,
    financials: DataFrame,
    review_totals: DataFrame,
    tags: DataFrame,
) -> list[DataFrame]:
    """Dry-run the loads and return the four updated input tables for the ranking."""

    def read_source_feed(name: str) -> DataFrame:
        return read_feed(spark, source, name)

    requests = store.read_store_requests(spark, source)
    games = materialize(store.upsert_games(games, requests).drop("short_description"))
    batch = materialize(
        ownership.build_ownership_batch(read_source_feed("ownership_responses"), games)
    )
    new_totals = reviews.new_reviews(
        review_totals, read_source_feed("review_responses"), games
    )
    return [
        games,
        financials.unionByName(ownership.get_new_financials(financials, batch)),
        review_totals.unionByName(new_totals),
        ownership.replace_tag_sets(tags, batch),
    ]
