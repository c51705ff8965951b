"""Two-pass frequent itemset mining with SON (Savasere, Omiecinski and Navathe, VLDB 1995).

A globally frequent itemset is frequent in at least one partition of the baskets. The first pass
mines evenly sized partitions independently, and the second counts the resulting candidates across
all partitions. MLlib's FP-growth instead sends all baskets containing an item to one task, which
causes severe skew when a tag appears on most games.

The counting pass processes each (basket partition, candidate chunk) pair independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.operators.blocks import group_by_length, encode_lists, map_groups
from nichescout.sources.scratch import materialize_with_metrics

MAX_PARTITION_ROWS = 100_000
# A lower local support threshold would generate too many candidates by chance.
MIN_PARTITION_SUPPORT = 50
CANDIDATES_PER_CHUNK = 100_000


def find_frequent_itemsets(
    baskets: DataFrame,
    key: str,
    items: str,
    n_baskets: int,
    min_count: int,
    candidates_per_chunk: int = CANDIDATES_PER_CHUNK,
) -> DataFrame:
    """Return each sorted `itemset` of two or more items with support count `n` >= `min_count`.

    `baskets` must have `n_baskets` rows and a unique `key`. It is scanned several times.
    """
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_baskets / MAX_PARTITION_ROWS),
        min(n_cores, min_count // MIN_PARTITION_SUPPORT),
        1,
    )
    # With fewer partitions than cores, split each partition's search across tasks (lanes).
    n_lanes = math.ceil(n_cores / n_partitions)
    partitioned = baskets.select(
        _hash_bucket(key, n_partitions).alias("part"), F.col(items).alias("items")
    )

    local_itemsets = map_groups(
        partitioned.withColumn("lane", _explode_range(n_lanes)),
        ["part", "lane"],
        _mine_local_itemsets,
        "items array<string>",
        share=Fraction(min_count, max(n_baskets, 1)),
        n_lanes=n_lanes,
    )
    candidates, metrics = materialize_with_metrics(
        local_itemsets.distinct(), {"n": F.count("*")}
    )

    n_chunks = max(math.ceil(metrics["n"] / candidates_per_chunk), n_lanes)
    chunks = candidates.withColumn("portion", _hash_bucket("items", n_chunks))
    candidate_rows = chunks.withColumn("part", _explode_range(n_partitions)).withColumn(
        "is_basket", F.lit(False)
    )
    basket_rows = partitioned.withColumn(
        "portion", _explode_range(n_chunks)
    ).withColumn("is_basket", F.lit(True))
    schema = "itemset array<string>, n bigint"
    counts = map_groups(
        candidate_rows.unionByName(basket_rows),
        ["part", "portion"],
        _count_candidates,
        schema,
    )
    return (
        counts.groupBy("itemset")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _hash_bucket(column: str, n: int) -> Column:
    return F.pmod(F.hash(column), F.lit(n))


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _mine_local_itemsets(
    part: pa.Table, share: Fraction, n_lanes: int
) -> Iterator[dict]:
    """Mine itemsets depth-first in ascending support order by intersecting basket bitmaps."""
    items, codes, basket_ids = encode_lists(part["items"])
    min_support = math.ceil(share * part.num_rows)
    support = np.bincount(codes)
    frequent = np.argsort(support, kind="stable")[
        np.count_nonzero(support < min_support) :
    ]

    def extend_prefix(
        prefix: list[int], candidates: np.ndarray, bitmaps: np.ndarray
    ) -> Iterator[list[int]]:
        lane_slice = (
            slice(None) if prefix else slice(part["lane"][0].as_py(), None, n_lanes)
        )
        for index, item in list(enumerate(candidates[:-1].tolist()))[lane_slice]:
            intersections = bitmaps[index + 1 :] & bitmaps[index]
            is_frequent = np.bitwise_count(intersections).sum(axis=1) >= min_support
            extensions = candidates[index + 1 :][is_frequent]
            yield from (
                sorted([*prefix, item, extension]) for extension in extensions.tolist()
            )
            if len(extensions) > 1:
                yield from extend_prefix(
                    [*prefix, item], extensions, intersections[is_frequent]
                )

    itemsets = extend_prefix(
        [], frequent, _build_bitmaps(frequent, codes, basket_ids, part.num_rows)
    )
    while batch := list(islice(itemsets, 50_000)):
        encoded = pa.array(batch)
        yield {
            "items": pa.ListArray.from_arrays(
                encoded.offsets, items.take(encoded.values)
            )
        }


def _count_candidates(tile: pa.Table) -> Iterator[dict]:
    baskets = tile.filter(tile["is_basket"])
    itemsets = tile.filter(~pc.field("is_basket"))["items"]
    if not baskets.num_rows or not len(itemsets):
        return
    items, codes, basket_ids = encode_lists(baskets["items"])
    target_items, itemset_codes, _ = encode_lists(itemsets)
    # Items missing from this partition get a sentinel code that matches no basket.
    target_codes = pc.index_in(target_items, items).fill_null(len(items)).to_numpy()
    bitmaps = _build_bitmaps(target_codes, codes, basket_ids, baskets.num_rows)

    counts = np.zeros(len(itemsets), np.int64)
    for row_indices, encoded in group_by_length(itemsets, itemset_codes):
        for start in range(0, len(row_indices), 64):
            intersections = np.bitwise_and.reduce(
                bitmaps[encoded[start : start + 64]], axis=1
            )
            counts[row_indices[start : start + 64]] = np.bitwise_count(
                intersections
            ).sum(axis=1)
    yield {"itemset": itemsets.combine_chunks(), "n": counts}


def _build_bitmaps(
    target_codes: np.ndarray, codes: np.ndarray, basket_ids: np.ndarray, n_baskets: int
) -> np.ndarray:
    """Build a row of 64-bit words per target item, with a bit set for each basket containing it."""
    code_to_row = np.full(codes.max(initial=0) + 2, -1)
    code_to_row[target_codes] = np.arange(len(target_codes))
    is_target = code_to_row[codes] >= 0
    words, bits = np.divmod(basket_ids[is_target], 64)
    bitmaps = np.zeros((len(target_codes), math.ceil(n_baskets / 64)), np.uint64)
    masks = np.uint64(1) << bits.astype(np.uint64)
    np.bitwise_or.at(bitmaps, (code_to_row[codes[is_target]], words), masks)
    return bitmaps
