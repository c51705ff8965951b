"""A self-join of sets by Jaccard similarity.

Sets that share a signature are candidate pairs. In a large table nearly all candidates are chance
collisions, so a set is first pruned from each signature bucket in which its sketch rules out a
match. Pruning introduces no false negatives and does not read the items.

The remaining sets in a bucket are split into tiles, usually just one. Each tile is compared within
a single task, which emits only the qualifying pairs. Similar sets share many signatures, so buckets
with identical members are deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.operators.blocks import encode_lists, map_blocks, map_groups
from nichescout.operators.signatures import SignatureScheme, compute_signatures
from nichescout.operators.skew import Lookup
from nichescout.sources.scratch import materialize

# Approximate number of sets on each side of a tile.
TILE_ROWS = 2_000
# Approximate number of rows per sketch comparison batch. A batch spans many signatures.
SCREEN_ROWS = 200_000

_PAIR_SCHEMA = "set_a bigint, set_b bigint, n_shared int, similarity double"


def find_similar_pairs(
    sets: DataFrame,
    threshold: Fraction,
    scheme: SignatureScheme,
    nearest: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `set_a` < `set_b`, `n_shared` and `similarity` for similar sets sharing a signature.

    `sets` must be a materialized table of distinct, non-empty `items` lists, keyed by `set_id`.
    With `nearest`, a pair may be omitted if each of its sets has that many better matches, ranked
    by descending similarity and then ascending id.
    """
    candidates = materialize(
        _prune_candidates(compute_signatures(sets, scheme), threshold, tile_rows)
    )
    # Fingerprint each bucket with two XORs of hashes to avoid collecting its members in one task.
    fingerprints = [
        F.bit_xor(F.xxhash64(F.lit(seed), "set_id")).alias(f"print_{seed}")
        for seed in range(2)
    ]
    buckets = (
        candidates.groupBy("signature")
        .agg(F.count("*").alias("n"), *fingerprints)
        .filter("n > 1")
    )
    unique_buckets = buckets.groupBy("n", "print_0", "print_1").agg(
        F.min("signature").alias("signature")
    )
    bucket_lookup = Lookup(
        unique_buckets.select(
            "signature", F.ceil(F.col("n") / tile_rows).alias("n_strips")
        )
    )

    # Buckets are hash-partitioned into strips. A tile pairs two, so each set goes to `n_strips` tiles.
    tile_keys = ["signature", "row", "column"]
    tile_members = (
        bucket_lookup.join_to(candidates, "signature", spread_by="set_id")
        .join(sets.select("set_id", "items"), "set_id")
        .withColumn("strip", F.pmod(F.hash("set_id"), "n_strips"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1)))
        .withColumns(
            {"row": F.least("strip", "other"), "column": F.greatest("strip", "other")}
        )
        .select(*tile_keys, "strip", "set_id", "items")
    )
    pairs = map_groups(
        tile_members,
        tile_keys,
        _pairs_in_tile,
        _PAIR_SCHEMA,
        threshold=threshold,
        nearest=nearest,
    )
    return pairs.distinct()


def _prune_candidates(
    signatures: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return the (`set_id`, `signature`) rows that may have a similar set in the same bucket."""
    n_partitions = 4 * signatures.sparkSession.sparkContext.defaultParallelism
    sorted_df = signatures.repartition(n_partitions, "signature").sortWithinPartitions(
        "signature"
    )
    schema = "set_id bigint, signature bigint"
    return map_blocks(
        sorted_df,
        _prune_block,
        schema,
        SCREEN_ROWS,
        threshold=threshold,
        tile_rows=tile_rows,
    )


def _prune_block(
    block: pa.Table, threshold: Fraction, tile_rows: int
) -> Iterator[dict]:
    signatures = block["signature"].to_numpy()
    bucket_starts = np.flatnonzero(signatures[1:] != signatures[:-1]) + 1
    counts = np.diff(bucket_starts, prepend=0, append=len(signatures))
    bucket_sizes = np.repeat(counts, counts)
    # Skip pruning for oversized buckets, whose tiles are spread over many tasks, and for the first
    # and last buckets, which may continue in another block.
    keep_mask = (
        (bucket_sizes > tile_rows)
        | (signatures == signatures[0])
        | (signatures == signatures[-1])
    )
    indices = np.flatnonzero(~keep_mask & (bucket_sizes > 1))
    indices = indices[np.argsort(bucket_sizes[indices], kind="stable")]
    keep_mask[indices] = _candidate_mask(
        block.take(indices), bucket_sizes[indices], threshold
    )
    yield {
        "set_id": block["set_id"].to_numpy()[keep_mask],
        "signature": signatures[keep_mask],
    }


def _candidate_mask(
    rows: pa.Table, bucket_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Flag possible matches. Rows must be contiguous by signature, in ascending bucket size."""
    signatures = rows["signature"].to_numpy()
    sizes = rows["size"].to_numpy()
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    low, high = (
        rows[col_name].to_numpy().view(np.uint64)
        for col_name in ("sketch_low", "sketch_high")
    )
    # Similar sets differ in at most the sum of their tolerances. The epsilon absorbs rounding error.
    tolerance = (sizes * float((1 - threshold) / (1 + threshold)) + 0.001).astype(
        np.float32
    )
    is_candidate = np.zeros(rows.num_rows, bool)
    for offset in range(1, bucket_sizes.max(initial=1)):
        start = bucket_sizes.searchsorted(offset, "right")
        a = slice(start, -offset)
        b = slice(start + offset, None)
        hamming_distances = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
            high[a] ^ high[b]
        )
        is_close = (hamming_distances <= tolerance[a] + tolerance[b]) & (
            signatures[a] == signatures[b]
        )
        is_candidate[a] |= is_close
        is_candidate[b] |= is_close
    return is_candidate


def _pairs_in_tile(
    tile: pa.Table, threshold: Fraction, nearest: int | None
) -> Iterator[dict]:
    tile = tile.sort_by("set_id")
    _, codes, set_indices = encode_lists(tile["items"])
    is_repeated = np.bincount(codes)[codes] > 1
    repeated_codes, item_indices = np.unique_inverse(codes[is_repeated])
    membership = np.zeros((tile.num_rows, len(repeated_codes)), np.float32)
    membership[set_indices[is_repeated], item_indices] = 1

    ids = tile["set_id"].to_numpy()
    sizes = np.bincount(set_indices)
    strips = tile["strip"].to_numpy()
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    left = np.flatnonzero(strips == row)
    right = np.flatnonzero(strips == column)
    intersection_sizes = (membership[left] @ membership[right].T).astype(np.int32)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    similarity = intersection_sizes / union_sizes
    if row == column:
        np.fill_diagonal(similarity, -1)

    is_match = similarity >= float(threshold)
    if nearest:
        is_match &= (
            _top_k_mask(similarity, nearest) | _top_k_mask(similarity.T, nearest).T
        )
    a, b = np.nonzero(np.triu(is_match) if row == column else is_match)
    yield {
        "set_a": ids[np.minimum(left[a], right[b])],
        "set_b": ids[np.maximum(left[a], right[b])],
        "n_shared": intersection_sizes[a, b],
        "similarity": similarity[a, b],
    }


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    scores = np.ascontiguousarray(scores)
    kth_score = np.sort(scores, axis=1)[:, -k, None]
    is_higher = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_higher.sum(axis=1, keepdims=True)
    return is_higher | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
