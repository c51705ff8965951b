"""Exact top-k search by inner product, pruned by segment statistics at several resolutions.

Split two vectors into segments of n components. Given segment means m and standard deviations s,

    |q - x|^2  >=  sum over segments of  n * ((m_q - m_x)^2 + (s_q - s_x)^2).

The statistics `sqrt(n) * (m, s)` have the same norm as their vector, so this lower bound on the
distance gives an upper bound on the inner product: the inner product of the vectors' statistics.
Shorter segments give tighter bounds. A pair is pruned at the first resolution where its bound is
below the query's current k-th best score, and only the remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from nichescout.llm.arrays import to_padded_matrix
from nichescout.operators.blocks import map_groups
from nichescout.operators.ranking import top_k_per_group
from nichescout.sources.scratch import materialize_with_metrics

VECTORS_PER_BLOCK = 8192
SEGMENT_LENGTHS = (16, 4, 2)

_ROWS_PER_STEP = 128
_COMPONENTS_PER_STEP = 2**18
# Inner products of integer vectors within this squared norm cannot overflow 64 bits.
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1e300}


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` rows per query as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches a
    row with its own id, and ties go to the smaller id. Scores are exact integers if both inputs
    have integer embeddings, and doubles otherwise.

    A row is dropped if its id, vector or any component is null or not finite, or if its squared
    norm overflows. Shorter vectors are zero-padded. Queries are deduplicated, but a duplicate row
    can match once per occurrence.

    Both inputs are hash-partitioned into blocks. Each (query block, row block) pair is searched in
    one task, which emits up to `k` rows per query. Neither side is broadcast.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, rows)
    )
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries, kind).distinct(), block_vectors
    )
    rows, n_row_blocks = _assign_blocks(
        _filter_valid_vectors(rows, kind), block_vectors
    )

    def replicate_blocks(
        df: DataFrame, block_col: str, other_col: str, n_copies: int
    ) -> DataFrame:
        replicated = df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated.withColumnRenamed("block", block_col)

    tiled_queries = replicate_blocks(queries, "query_block", "row_block", n_row_blocks)
    tiled_rows = replicate_blocks(rows, "row_block", "query_block", n_query_blocks)
    tile_top_k = map_groups(
        tiled_queries.withColumn("is_query", F.lit(True)).unionByName(
            tiled_rows.withColumn("is_query", F.lit(False))
        ),
        ["query_block", "row_block"],
        _search_tile,
        f"query_id long, vec_id long, score {kind}",
        k=k,
        segment_lengths=segment_lengths,
    )
    ranked = top_k_per_group(tile_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by `sqrt(length)`."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _filter_valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)
    return vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM[kind])
    ).select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>"))


def _assign_blocks(vectors: DataFrame, block_vectors: int) -> tuple[DataFrame, int]:
    """Hash a materialized row id into blocks that are stable and balanced even with duplicates."""
    with_row_ids = vectors.withColumn("block", F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        with_row_ids, {"n_rows": F.count("*")}
    )
    n_blocks = max(1, math.ceil(metrics["n_rows"] / block_vectors))
    return (
        materialized.withColumn("block", F.pmod(F.hash("block"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_tile(
    tile: pa.Table, k: int, segment_lengths: Sequence[int]
) -> Iterator[dict]:
    ids = tile["vec_id"].to_numpy()
    vectors = to_padded_matrix(tile["embedding"])
    is_query = tile["is_query"].to_numpy()
    queries = np.flatnonzero(is_query)
    rows = np.flatnonzero(~is_query)
    stats_by_resolution = [
        segment_statistics(vectors, length) for length in segment_lengths
    ]
    norms = np.linalg.norm(vectors, axis=1)

    kth_scores = np.full(len(ids), -np.inf)
    top_k = queries[:0], rows[:0], np.zeros(0, vectors.dtype)
    for start in range(0, len(rows), _ROWS_PER_STEP):
        active_queries = queries
        active_rows = rows[start : start + _ROWS_PER_STEP]
        # Allow for rounding error in the bounds so that ties are never pruned.
        thresholds = kth_scores - 1e-9 * norms * norms[active_rows].max()
        is_candidate = ids[active_queries, None] != ids[active_rows]
        for stats in stats_by_resolution:
            is_candidate &= (
                stats[active_queries] @ stats[active_rows].T
                >= thresholds[active_queries, None]
            )
            has_rows = is_candidate.any(axis=1)
            has_queries = is_candidate.any(axis=0)
            active_queries = active_queries[has_rows]
            active_rows = active_rows[has_queries]
            is_candidate = is_candidate[has_rows][:, has_queries]

        query, row = np.nonzero(is_candidate)
        query, row = active_queries[query], active_rows[row]
        score = _compute_exact_scores(vectors, query, row)
        meets_threshold = score >= thresholds[query]
        query, row, score = (
            np.concatenate([old, new[meets_threshold]])
            for old, new in zip(top_k, (query, row, score))
        )
        order = np.lexsort((ids[row], -score, query))
        rank = np.arange(len(order)) - query[order].searchsorted(query[order])
        kth_scores[query[order[rank == k - 1]]] = score[order[rank == k - 1]]
        top_k = tuple(column[order[rank < k]] for column in (query, row, score))
    yield {"query_id": ids[top_k[0]], "vec_id": ids[top_k[1]], "score": top_k[2]}


def _compute_exact_scores(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left), vectors.dtype)
    batch_size = max(1, _COMPONENTS_PER_STEP // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return scores
