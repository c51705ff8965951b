"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once is materialized there as Parquet. Unlike cached blocks, it
survives executor loss, later scans benefit from column pruning, and the planner has accurate size
statistics when deciding whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nichescout.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads running concurrent actions inherit it.
_SCOPE_PROPERTY = "nichescout.scratch.scope"

_application_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, valid until its scope or the application ends."""
    shared_folder = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temporary_folder(
            spark, shared_folder
        )
    folder = (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or _application_folders[cache_key]
    )
    return f"{folder}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Save any results before leaving the block."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.passing_folder(
        spark, files.parent(scratch_path(spark, "scope"))
    ) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = observe_metrics(df, metrics)
    return materialize(observed_df), observation.get


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached observation that holds the metrics after a write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"
