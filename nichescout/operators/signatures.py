"""Locality-sensitive hashing (LSH) signatures for the set similarity join.

A scheme takes a matrix of item hashes for sets of equal size and returns their signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.operators.blocks import group_by_length, map_blocks

SignatureScheme = Callable[[np.ndarray], np.ndarray]

BLOCK_ROWS = 10_000
# Covering r differences takes 2^(r + 1) - 1 masks. Above this limit, items are split into groups.
MAX_COVERED_DIFFERENCES = 5


def covering_scheme(threshold: Fraction, largest_set: int) -> SignatureScheme:
    """Build a scheme in which sets with Jaccard similarity >= `threshold` always share a signature.

    Implements the covering family from Pagh, "Locality-sensitive hashing without false negatives"
    (SODA 2016). Each signature hashes the items selected by one mask, about half of the set. Any r
    items are all excluded by one of 2^(r + 1) - 1 masks, so sets that differ in r items collide
    under that mask. Unlike a prefix filter, this stays selective when there are few distinct items.
    """
    return partial(_covering_signatures, threshold=threshold, largest_set=largest_set)


def minhash_scheme(threshold: Fraction, band: int, miss_rate: float) -> SignatureScheme:
    """Build a banded MinHash scheme with false negative rate `miss_rate` at the threshold.

    Each band has `band` hashes. Longer bands produce fewer false positives but require more bands.
    """
    band_miss_rate = 1 - float(threshold) ** band
    n_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(n_bands, band), dtype=np.uint64
    )
    return partial(_minhash_signatures, multipliers=multipliers | 1)


def compute_signatures(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return one row per `set_id` and distinct `signature`, with the set's `size` and sketch.

    Each item flips one of the 128 bits in `sketch_low` and `sketch_high`, so the Hamming distance
    between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    hashed = sets.selectExpr(
        "set_id", "transform(items, item -> xxhash64(item)) AS hashes"
    )
    schema = "set_id bigint, size int, sketch_low bigint, sketch_high bigint, keys array<bigint>"
    signatures = map_blocks(
        hashed, _compute_block_signatures, schema, BLOCK_ROWS, scheme=scheme
    )
    return signatures.withColumn("signature", F.explode(F.array_distinct("keys"))).drop(
        "keys"
    )


def _compute_block_signatures(
    block: pa.Table, scheme: SignatureScheme
) -> Iterator[dict]:
    set_ids = block["set_id"].to_numpy()
    elements = block["hashes"].combine_chunks().flatten().to_numpy().view(np.uint64)
    for row_indices, hashes in group_by_length(block["hashes"], elements):
        signatures = scheme(hashes).view(np.int64)
        offsets = np.arange(len(row_indices) + 1, dtype=np.int32) * signatures.shape[1]
        bits = np.uint64(1) << (hashes >> 58)
        is_high = (hashes >> 57) & 1
        yield {
            "set_id": set_ids[row_indices],
            "size": np.full(len(row_indices), hashes.shape[1], np.int32),
            "sketch_low": np.bitwise_xor.reduce(bits * (1 - is_high), axis=1).view(
                np.int64
            ),
            "sketch_high": np.bitwise_xor.reduce(bits * is_high, axis=1).view(np.int64),
            "keys": pa.ListArray.from_arrays(offsets, signatures.ravel()),
        }


def _covering_signatures(
    hashes: np.ndarray, threshold: Fraction, largest_set: int
) -> np.ndarray:
    signatures = []
    for n_groups, radius in _differences_to_cover(
        hashes.shape[1], threshold, largest_set
    ).items():
        group_ids = ((hashes >> 16) % n_groups).astype(np.intp)
        flat_indices = (np.arange(len(hashes))[:, None] * n_groups + group_ids).ravel()
        group_seeds = np.arange(n_groups, 2 * n_groups, dtype=np.uint64) << 8
        for mask in range(1, 2 ** (radius + 1)):
            # Seed each sum by group and mask so that empty selections do not all collide.
            sums = np.tile(group_seeds | mask, len(hashes))
            is_selected = np.bitwise_count(hashes & mask) & 1
            np.add.at(sums, flat_indices, (hashes * is_selected).ravel())
            signatures.append(sums.reshape(-1, n_groups))
    return np.hstack(signatures)


def _differences_to_cover(
    size: int, threshold: Fraction, largest_set: int
) -> dict[int, int]:
    """Map each group count that a matching set may require to the Hamming radius per group.

    Both sets in a pair derive the same group count from their sizes. By the pigeonhole principle,
    at least one group contains no more than the average number of differing items.
    """
    radii: dict[int, int] = {}
    for other_size in range(
        math.ceil(size * threshold), min(int(size / threshold), largest_set) + 1
    ):
        max_distance = (
            size
            + other_size
            - 2 * math.ceil((size + other_size) * threshold / (1 + threshold))
        )
        n_groups = 2 ** (max_distance // (MAX_COVERED_DIFFERENCES + 1)).bit_length()
        radii[n_groups] = max(radii.get(n_groups, 0), max_distance // n_groups)
    return radii


def _minhash_signatures(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    by_item = np.ascontiguousarray(hashes.T)
    bands = (
        sum((by_item * multiplier).min(axis=0) for multiplier in band)
        for band in multipliers
    )
    return np.column_stack(list(bands))
