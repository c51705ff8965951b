"""Publish the dashboard datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nichescout.catalogue import MARKET_TABLES, build_analysis_table
from nichescout.concurrency import run_concurrently
from nichescout.reports import market, niches, prices, trends
from nichescout.scoring.browsing import with_tag_strings
from nichescout.scoring.scores import rank_games, score_games
from nichescout.sources import publishing
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import read_tables

log = logging.getLogger(__name__)


def publish_reports(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Publish each report as Parquet in `<target>/<report>`, and return their row counts.

    The source tables are resolved once, so all reports read the same snapshot even while a load
    runs. Shared intermediate results are computed once, and the rest runs concurrently.
    """
    games, financials, reviews, tags = read_tables(spark, source, *MARKET_TABLES)
    row_counts: dict[str, int] = {}

    def publish(**report_builders: Callable[[], DataFrame]) -> None:
        def write_report(name: str) -> int:
            report_df = report_builders[name]()
            path = f"{target}/{name}"
            publishing.publish(spark, path, report_df.write.format("parquet"))
            return spark.read.schema(report_df.schema).parquet(path).count()

        row_counts.update(
            zip(
                report_builders,
                run_concurrently(
                    spark, [partial(write_report, n) for n in report_builders]
                ),
            )
        )

    def publish_overview_and_ranking() -> None:
        publish(
            market_kpis=lambda: market.compute_market_kpis(games, tags),
            frequent_tags=lambda: niches.find_common_tags(tags),
            ranking_with_tags=lambda: with_tag_strings(
                rank_games(score_games(games, financials, reviews, tags)), tags
            ),
        )

    def publish_tag_trends() -> None:
        tag_year_counts = materialize(trends.count_by_tag_and_year(games, tags))
        publish(
            tag_year_counts=lambda: trends.rank_tags_per_year(tag_year_counts),
            tag_trend_series=lambda: trends.build_trend_series(tag_year_counts),
        )

    def publish_prices_and_niches() -> None:
        analysis_df = materialize(build_analysis_table(games, financials, reviews))
        tag_summary = materialize(niches.summarise_tags(analysis_df, tags))
        publish(
            price_bands=lambda: prices.assign_price_bands(analysis_df),
            price_band_summary=lambda: prices.summarise_price_bands(analysis_df),
            yearly_trends=lambda: trends.summarise_releases_by_year(analysis_df),
            tag_stats=lambda: niches.rank_by_game_count(tag_summary),
            niche_map=lambda: niches.benchmark_niches(tag_summary),
            niche_report=lambda: niches.format_niches(
                niches.find_ideal_niches(tag_summary)
            ),
        )

    run_concurrently(
        spark,
        [publish_overview_and_ranking, publish_tag_trends, publish_prices_and_niches],
    )
    log.info("Published %d reports", len(row_counts))
    return dict(sorted(row_counts.items()))
