"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nichescout.operators.blocks import encode_lists, map_blocks
from nichescout.operators.skew import salted_join
from nichescout.sources.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 250_000


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Label each `node` with its connected `component`.

    `edges` has two non-null columns of the same type. Pass isolated nodes as self-loops.

    In each iteration, every task contracts the local components of its own edges. Nodes shared by
    several tasks connect those components, forming the next, smaller graph. Each local component
    is labelled with its first node in a random order, so every iteration eliminates a constant
    fraction of the nodes, even on a long path. Edges of high-degree nodes are distributed across
    tasks like any others.
    """
    edges, metrics = materialize_with_metrics(
        edges.toDF("node", "other"), {"links": F.count("*")}
    )
    node_type = edges.dtypes[0][1]
    labels_by_iteration = []
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Fuller blocks contract more, so use fewer blocks as the graph shrinks.
        n_blocks = max(1, math.ceil(2 * metrics["links"] / block_rows))
        rebalanced = symmetric_edges.hint("rebalance", n_blocks, "node")
        # Sort so that a retried task forms the same blocks and output from any attempt can be mixed.
        endpoints = rebalanced.sortWithinPartitions("node", "other").select(
            F.array("node", "other").alias("ends"),
            F.array(*(F.xxhash64(name, F.lit(seed)) for name in edges.columns)).alias(
                "priorities"
            ),
        )
        local_labels = map_blocks(
            endpoints,
            _label_block_components,
            f"node {node_type}, piece {node_type}",
            block_rows,
        )
        # A node has at most one row per block here, regardless of its degree.
        min_label = F.min("piece").over(Window.partitionBy("node"))
        labelled, metrics = materialize_with_metrics(
            local_labels.distinct().withColumn("component", min_label),
            {"links": F.count_if(F.col("piece") != F.col("component"))},
        )
        labels_by_iteration.append(
            labelled.filter("piece = component").select("node", "component")
        )
        if not metrics["links"]:
            return reduce(_propagate_labels, reversed(labels_by_iteration))
        edges = (
            labelled.filter("piece <> component")
            .drop("node")
            .distinct()
            .toDF("node", "other")
        )


def label_local_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0..n-1 with the smallest node in their component, within a single task.

    Uses vectorized union-find: link roots to smaller roots, then apply path compression.
    """
    parent = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, np.maximum(*edges.T), np.minimum(*edges.T))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return parent


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map an earlier iteration's labels to the final labels from later iterations."""
    joined = salted_join(
        earlier, later.toDF("component", "final"), "component", "node", "left"
    )
    return materialize(
        joined.select("node", F.coalesce("final", "component").alias("component"))
    )


def _label_block_components(block: pa.Table) -> Iterator[dict]:
    """Label each node in a block of edges with its local component's first node by priority."""
    nodes, codes, _ = encode_lists(block["ends"])
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = block["priorities"].combine_chunks().flatten().to_numpy()
    order = np.argsort(priority, kind="stable")
    edges = np.argsort(order)[codes].reshape(-1, 2)
    roots = label_local_components(len(nodes), edges)
    yield {"node": nodes.take(order), "piece": nodes.take(order[roots])}
