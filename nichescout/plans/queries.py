"""Entry points that run the composite jobs on a folder of feeds and tables, writing to scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescout.plans import dashboard, refresh
from nichescout.scoring.jobs import SCORE_TABLE
from nichescout.scoring.scores import RANKING_COLUMNS
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import scratch_path
from nichescout.sources.tables import read_table


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run all load and scoring stages, and return the new ranking. Raises if a stage failed."""
    target = scratch_path(spark, "refresh")
    refresh.require_success(refresh.run_refresh(spark, folder, target))
    return read_table(spark, target, SCORE_TABLE).select(*RANKING_COLUMNS)


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranking entries, exits and rank changes that loading the landed feeds would cause."""
    return refresh.preview_rank_movement(spark, folder)


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eleven dashboard datasets, and return the row count of each."""
    row_counts = dashboard.publish_reports(
        spark, folder, scratch_path(spark, "dashboard")
    )
    return create_dataframe(spark, row_counts.items(), "report string, n_rows bigint")
