"""Shared helpers for near-duplicate detection: filter calibration and connected components."""

from __future__ import annotations

from itertools import accumulate
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.operators.components import connected_components
from nichescout.operators.skew import Lookup


def binomial_lower_bound(trials: int, success_prob: float, max_tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= `max_tail_prob` for a binomial variable X."""
    pmf = (
        comb(trials, n) * success_prob**n * (1 - success_prob) ** (trials - n)
        for n in range(trials)
    )
    return sum(cdf <= max_tail_prob for cdf in accumulate(pmf))


def with_connected_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest key in the row's connected component, and a `kept` flag.

    A row is kept if its key equals `component_id`. A null key has a null component and is kept.
    """
    components = connected_components(edges)
    component_ids = Lookup(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labeled_nodes = component_ids.join_to(components, "component", spread_by="node")
    return (
        df.join(
            labeled_nodes.select(F.col("node").alias(key), "component_id"), key, "left"
        )
        .withColumn("component_id", F.coalesce("component_id", key))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )
