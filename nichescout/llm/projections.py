"""Near-duplicate embedding detection by collision counting on sorted random projections.

Vectors are sorted along each of many random projections, and a vector collides with those inside a
window centred on it. Similar vectors collide on most projections and dissimilar ones on few, so
cosine similarity is computed only for pairs whose collision count reaches a threshold calibrated
to the target recall.

A window covers a fixed fraction of the sorted vectors, so the sort is not global. It runs within
the cells (buckets) of a random-hyperplane locality-sensitive hash (LSH), using as many independent
hash tables as the recall requires. A pair is assigned to the first table in which it shares a cell.
Each link is therefore found by only one task, which can emit link counts and a spanning forest
instead of the pairs.

Collisions are counted on sketches of one byte per projection, regardless of vector dimension. A
full vector is shuffled only to the cells where it has a candidate pair to verify.

A very large group of near-duplicates skews its cells. In those cells, the vectors within half the
threshold angle of a chosen centre form a ball. All pairs within a ball are linked, so they are
counted without being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.llm.arrays import to_list_array, to_padded_matrix, map_partitions
from nichescout.llm.links import binomial_lower_bound, with_connected_components
from nichescout.operators.blocks import map_groups
from nichescout.operators.components import label_local_components
from nichescout.operators.skew import Lookup, salted_join
from nichescout.sources.scratch import materialize

VECTORS_PER_BLOCK = 256

# Cells with more blocks than this skip the sketch prefilter and are tiled in full.
_MAX_PREFILTER_BLOCKS = 16
_N_SALTED_BALLS = 100
# Window half-width, in the quantisation steps that sketches use to store projections.
_WINDOW_STEPS = 16
# A point is keyed by two hashes of its vector, and a ball by the first hash of its centre.
_POINT_TYPE = "struct<a: long, b: long>"
_POINT_FIELD = f"point {_POINT_TYPE}"
_LINK_SCHEMA = f"{_POINT_FIELD}, first_id long, n_links long, linked_to long"


@dataclass(frozen=True)
class VectorSimilarity:
    """Similarity threshold and LSH settings for near-duplicate search.

    Vectors are linked if their cosine similarity is at least `min_cosine`. A pair exactly at the
    threshold is found with probability `recall`, and the window half-width is `window` times the
    distance between such a pair.

    Each hash table has `2 ** cell_bits` cells. Choose `cell_bits` so that a cell holds about a
    thousand vectors. It affects only cost, since the number of tables (`n_cuttings`) is derived
    from the recall.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    n_lines: int = 32
    window: float = 1.5
    cell_bits: int = 8
    seed: int = 0

    @property
    def n_cuttings(self) -> int:
        miss_prob = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** self.cell_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def reach(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.min_cosine) + 1e-9

    @cached_property
    def least_collisions(self) -> int:
        collision_prob = math.erf(self.window / math.sqrt(2))
        return binomial_lower_bound(self.n_lines, collision_prob, (1 - self.recall) / 2)

    @property
    def sketch_type(self) -> np.dtype:
        """Sketch dtype: quantised projections (`places`) and a hash code per table (`sides`)."""
        dtype = np.min_scalar_type(2**self.cell_bits - 1)
        return np.dtype(
            [("places", "i1", (self.n_lines,)), ("sides", dtype, (self.n_cuttings,))]
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    rule: VectorSimilarity = VectorSimilarity(),
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `(vec_id, embedding)` row.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite component,
    or has a null id. Shorter vectors are zero-padded. Duplicate rows link to each other, and rows
    sharing an id form a single graph node. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    # Match the type read back from Parquet, or the join would cast it and reshuffle the vectors.
    fingerprint = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).cast(
        _POINT_TYPE
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", fingerprint.alias("point")
    )
    valid_df = df.filter(is_valid)
    sketches = _sketch_points(valid_df, rule)
    vectors = valid_df.select("point", "embedding").dropDuplicates(["point"])
    points = materialize(
        _prefilter_points(sketches, rule, block_vectors).join(vectors, "point")
    )

    oversized = _find_oversized_cells(points, block_vectors)
    balls = Lookup(_assign_balls(points, oversized, rule))
    ball_id = F.coalesce("ball", "point.a")
    cell_points = _explode_cells(
        balls.join_to(points, "point", "left").withColumn("ball", ball_id)
    )

    tiled = _assign_tiles(cell_points.drop("cells"), oversized, block_vectors)
    matches = map_groups(
        tiled, ["cell", "low", "high"], _find_tile_links, _LINK_SCHEMA, rule=rule
    )
    matches = materialize(
        matches.union(_find_ball_links(balls.join_to(points, "point")))
    )
    exact_duplicates = sketches.filter("weight > 1").selectExpr(
        "point", "first_id", "weight - 1"
    )
    degrees = Lookup(
        matches.select("point", "first_id", "n_links")
        .union(exact_duplicates)
        .groupBy("point", "first_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    point_keys = df.select("vec_id", F.when(is_valid, F.col("point")).alias("point"))
    with_degrees = materialize(degrees.join_to(point_keys, "point", "left", "vec_id"))
    links = matches.filter("first_id <> linked_to").select("first_id", "linked_to")
    links = links.union(
        with_degrees.filter("vec_id <> first_id").select("vec_id", "first_id")
    )
    link_counts = with_degrees.select("vec_id", "n_links").fillna({"n_links": 0})
    return with_connected_components(link_counts, "vec_id", links)


def _sketch_points(df: DataFrame, rule: VectorSimilarity) -> DataFrame:
    """Compute sketches and deduplicate identical vectors into one point, weighted by row count."""
    schema = f"vec_id long, {_POINT_FIELD}, sketch binary, cells array<long>"
    points = (
        map_partitions(df, _compute_sketches, schema, rule=rule)
        .groupBy("point")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("sketch").alias("sketch"),
            F.first("cells").alias("cells"),
        )
    )
    return materialize(points.withColumn("serial", F.monotonically_increasing_id()))


def _explode_cells(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", F.explode("cells"))


def _find_oversized_cells(points: DataFrame, max_points: int) -> Lookup:
    """Return each `cell` larger than `max_points`, with one of its points as the `ball` centre."""
    cell_sizes = (
        _explode_cells(points)
        .groupBy("cell")
        .agg(F.count("*").alias("n_points"), F.min("point.a").alias("ball"))
    )
    return Lookup(cell_sizes.filter(F.col("n_points") > max_points))


def _prefilter_points(
    sketches: DataFrame, rule: VectorSimilarity, block_vectors: int
) -> DataFrame:
    """Restrict each point's `cells` to oversized ones and those where it has a candidate pair."""
    oversized = _find_oversized_cells(sketches, _MAX_PREFILTER_BLOCKS * block_vectors)
    cell_points = _explode_cells(sketches).select("cell", "serial", "sketch")
    unfiltered = oversized.join_to(cell_points, "cell", "left_semi", "serial").drop(
        "sketch"
    )
    filtered = map_groups(
        oversized.join_to(cell_points, "cell", "left_anti", "serial"),
        ["cell"],
        _find_points_with_candidates,
        "cell long, serial long",
        rule=rule,
        block_vectors=block_vectors,
    )
    cells = (
        filtered.union(unfiltered)
        .groupBy("serial")
        .agg(F.collect_list("cell").alias("cells"))
    )
    return sketches.drop("cells").join(cells, "serial").drop("serial")


def _assign_balls(
    points: DataFrame, oversized: Lookup, rule: VectorSimilarity
) -> DataFrame:
    """Assign a `ball` to each `point` near the centre of one of its oversized cells.

    A point near several centres gets the lowest ball id.
    """
    members = oversized.join_to(
        _explode_cells(points.select("point", "cells")), "cell", spread_by="point"
    )
    centres = points.select(
        F.col("point.a").alias("ball"), F.col("embedding").alias("centre")
    )
    by_size = (
        oversized.rows.groupBy("ball")
        .agg(F.sum("n_points").alias("n"))
        .orderBy(F.desc("n"))
    )
    pairs = salted_join(
        members.select("point", "ball")
        .distinct()
        .join(points.select("point", "embedding"), "point"),
        oversized.join_to(centres, "ball", "left_semi"),
        "ball",
        spread_by="point",
        hot=[
            row[0]
            for row in by_size.limit(_N_SALTED_BALLS)
            .select(F.xxhash64("ball"))
            .collect()
        ],
    )
    matches = map_partitions(
        pairs, _filter_near_centre, f"{_POINT_FIELD}, ball long", rule=rule
    )
    return matches.groupBy("point").agg(F.min("ball").alias("ball"))


def _find_ball_links(members: DataFrame) -> DataFrame:
    totals = members.groupBy("ball").agg(
        F.sum("weight").alias("total"), F.min("first_id").alias("linked_to")
    )
    joined = Lookup(totals).join_to(members, "ball", spread_by="point")
    return joined.selectExpr(
        "point", "first_id", "total - weight AS n_links", "linked_to"
    )


def _assign_tiles(
    points: DataFrame, oversized: Lookup, block_vectors: int
) -> DataFrame:
    """Hash-partition oversized cells into blocks, with one tile per `(low, high)` block pair.

    A cell's largest ball occupies the last blocks, which need not be compared with each other.
    """
    sizes = (
        oversized.join_to(points, "cell", "left_semi", "point")
        .groupBy("cell", "ball")
        .count()
    )
    n_outside = F.sum("count") - F.max("count")
    layouts = sizes.groupBy("cell").agg(
        F.max_by("ball", "count").alias("largest"),
        F.ceil(F.max("count") / block_vectors).alias("n_inner"),
        F.greatest(F.ceil(n_outside / block_vectors), F.lit(1)).alias("n_outer"),
    )
    point_hash = F.xxhash64("point")
    in_largest_ball = F.expr("ball <=> largest")
    inner_block = F.when(
        in_largest_ball, F.col("n_outer") + F.pmod(point_hash, "n_inner")
    )
    n_paired_blocks = F.col("n_outer") + F.when(in_largest_ball, 0).otherwise(
        F.col("n_inner")
    )
    return (
        Lookup(layouts)
        .join_to(points, "cell", "left", "point")
        .fillna({"n_outer": 1, "n_inner": 0})
        .withColumn("block", inner_block.otherwise(F.pmod(point_hash, "n_outer")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("largest", "n_inner", "n_outer", "other")
    )


def _filter_near_centre(
    batches: Iterable[pa.RecordBatch], rule: VectorSimilarity
) -> Iterator[dict]:
    min_centre_cosine = math.cos(math.acos(rule.min_cosine) / 2) + 1e-12
    for batch in batches:
        stacked = _rescale(pa.concat_arrays([batch["embedding"], batch["centre"]]))
        vectors, centres = np.split(
            stacked / np.linalg.norm(stacked, axis=1, keepdims=True), 2
        )
        matches = batch.filter((vectors * centres).sum(axis=1) >= min_centre_cosine)
        yield {"point": matches["point"], "ball": matches["ball"]}


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], rule: VectorSimilarity
) -> Iterator[dict]:
    """Compute each vector's sketch and cell ids.

    A cell id encodes the hash table index and one sign bit for each of that table's hyperplanes.
    """
    n_tables, n_bits = rule.n_cuttings, rule.cell_bits
    for batch in batches:
        vectors = _rescale(batch["embedding"])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        sign_bits = _project(vectors, n_tables * n_bits, [rule.seed, 0]) > 0
        hash_codes = sign_bits.reshape(len(vectors), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )
        cells = hash_codes + (np.arange(n_tables) << n_bits)
        projections = (
            _project(vectors, rule.n_lines, [rule.seed, 1]) * _WINDOW_STEPS / rule.reach
        )

        sketches = np.empty(len(vectors), rule.sketch_type)
        # Neither flooring nor clipping can move a vector out of another vector's window.
        sketches["places"], sketches["sides"] = (
            np.floor(projections).clip(-128, 127),
            hash_codes,
        )
        yield {
            "vec_id": batch["vec_id"],
            "point": batch["point"],
            "sketch": sketches.view(f"V{sketches.itemsize}").tolist(),
            "cells": to_list_array(cells.ravel(), np.full(len(vectors), n_tables)),
        }


def _find_points_with_candidates(
    cell: pa.Table, rule: VectorSimilarity, block_vectors: int
) -> Iterator[dict]:
    indices = np.arange(len(cell))
    has_candidate = np.zeros(len(cell), bool)
    for start in range(0, len(cell), block_vectors):
        pairs = _find_candidate_pairs(
            cell, indices[start : start + block_vectors], indices[start:], rule
        )
        has_candidate[pairs[:, pairs[0] < pairs[1]]] = True
    yield {name: cell[name].to_numpy()[has_candidate] for name in ("cell", "serial")}


def _find_tile_links(tile: pa.Table, rule: VectorSimilarity) -> Iterator[dict]:
    tile = tile.sort_by("first_id")
    blocks = tile["block"].to_numpy()
    balls = tile["ball"].to_numpy()
    queries, targets = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    left, right = _find_candidate_pairs(tile, queries, targets, rule)
    is_new = (balls[left] != balls[right]) & (
        (left < right) | (blocks[left] != blocks[right])
    )
    left, right = left[is_new], right[is_new]

    vectors = _rescale(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    (unique_left, row), (unique_right, col) = (
        np.unique(x, return_inverse=True) for x in (left, right)
    )
    cosines = (vectors[unique_left] @ vectors[unique_right].T)[row, col] / (
        norms[left] * norms[right]
    )
    links = np.column_stack([left, right])[cosines >= rule.min_cosine]

    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, links.ravel(), tile["weight"].to_numpy()[links[:, ::-1].ravel()])
    linked_indices = np.flatnonzero(n_links)
    ids = tile["first_id"].to_numpy()
    yield {
        "point": tile["point"].take(linked_indices),
        "first_id": ids[linked_indices],
        "n_links": n_links[linked_indices],
        "linked_to": ids[label_local_components(len(tile), links)[linked_indices]],
    }


def _find_candidate_pairs(
    points: pa.Table, queries: np.ndarray, targets: np.ndarray, rule: VectorSimilarity
) -> np.ndarray:
    """Return the (query, target) index pairs in a cell that meet the collision threshold.

    Pairs that share a cell in an earlier hash table are excluded.
    """
    sketches = np.frombuffer(b"".join(points["sketch"].to_numpy()), rule.sketch_type)
    projections = sketches["places"]
    table_index = points["cell"][0].as_py() >> rule.cell_bits
    counts = _count_collisions(projections[queries], projections[targets])
    row, col = np.unravel_index(
        np.flatnonzero(counts >= rule.least_collisions), counts.shape
    )
    pairs = np.stack([queries[row], targets[col]])
    for hash_codes in sketches["sides"].T[:table_index]:
        pairs = pairs[:, hash_codes[pairs[0]] != hash_codes[pairs[1]]]
    return pairs


def _count_collisions(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Count, for each (query, target) pair, the projections with the target in the query's window.

    Each projection gets its own range of bins, a window apart, so one counting sort ranks them all.
    """
    n_projections = queries.shape[1]
    n_bins = 256 + 2 * _WINDOW_STEPS + 1
    offsets = n_bins * np.arange(n_projections)[:, None] + 128 + _WINDOW_STEPS
    query_bins, target_bins = (
        np.ascontiguousarray(x.T) + offsets for x in (queries, targets)
    )
    bin_counts = np.bincount(target_bins.ravel(), minlength=n_projections * n_bins)
    bin_ranks = (np.cumsum(bin_counts) - bin_counts).astype(
        np.min_scalar_type(len(targets))
    )
    starts = bin_ranks[query_bins - _WINDOW_STEPS]
    stops = bin_ranks[query_bins + _WINDOW_STEPS + 1]

    counts = np.zeros((len(queries), len(targets)), np.min_scalar_type(n_projections))
    for ranks, start, size in zip(
        bin_ranks[target_bins], starts[..., None], (stops - starts)[..., None]
    ):
        # Unsigned subtraction wraps around, so ranks before the window also fail the comparison.
        counts += (ranks - start < size).view(np.uint8)
    return counts


def _rescale(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors losslessly by powers of two to avoid overflow and underflow when squaring."""
    vectors = to_padded_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _project(vectors: np.ndarray, n_directions: int, seed: list[int]) -> np.ndarray:
    """Project onto random directions whose leading components do not depend on the dimension."""
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], n_directions)
    )
