"""Near-duplicate text detection using bottom-k MinHash sketches with a single hash function.

1. Sketch each text as the k smallest hashes of its shingles. Texts with identical shingle sets
   are deduplicated to one representative.
2. Apply prefix filtering. Similar texts share at least a known number t of sketch values, so they
   still share a posting list after each drops its t - 1 most frequent values. This removes
   boilerplate and common word pairs.
3. Merge posting lists by their most central text, the hub, so that a group of near-duplicates is
   compared once rather than once per value.
4. Split each group into blocks of bounded size. Within a block, count sketch overlaps, filter
   pairs by the similarity estimated from their union sketch, and verify the remaining candidates
   on their full shingle sets. A block emits one edge per text, never one per pair.
5. Replicate the hub to every block. Texts linked to it are already in one component, so only the
   others need cross-block comparison, and a huge group of near-duplicates costs linear work.
   Before that comparison, prune texts with too many shingles found in no other text. This
   eliminates large groups that share boilerplate but little else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.llm.arrays import (
    to_list_array,
    slice_by_bytes,
    map_partitions,
    lengths_to_offsets,
    split_text_batches,
    unnest,
)
from nichescout.llm.corpus import text_or_empty
from nichescout.llm.links import binomial_lower_bound, with_connected_components
from nichescout.operators.blocks import map_groups
from nichescout.operators.components import label_local_components
from nichescout.operators.skew import Lookup, salted_join
from nichescout.sources.csv_files import quoted
from nichescout.sources.scratch import materialize

TEXTS_PER_BLOCK = 750

# Hub blocks are not compared with each other, so keeping them small adds no shuffle cost.
_TEXTS_PER_HUB_BLOCK = 100
_HUB_REPLICAS_PER_CHUNK = 4096
# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 700
# Posting lists up to this length are prefiltered pairwise. Longer ones go to the blocks unfiltered.
_SCREENED_LIST = 1000
# Within a block, posting lists up to this length are counted pairwise and longer ones by matmul.
_MAX_PAIRWISE_LIST_SIZE = 12
_LISTS_PER_MATMUL = 2048
_RARE_SHINGLE_DOC_FREQ = 100
_SALTED_LIST, _N_SALTED_VALUES = 1000, 512
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


@dataclass(frozen=True)
class TextSimilarity:
    """Match rule linking texts whose word shingles have a Jaccard similarity of at least `percent`.

    `miss_chance` bounds the sketch filters' false negative rate at the threshold. More similar
    pairs are missed far less often. Shingles are identified by a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    @property
    def least_overlap(self) -> int:
        """The minimum number of values a full sketch must share with that of a matching text."""
        return max(
            1,
            binomial_lower_bound(
                self.sketch_size, self.percent / 100, self.miss_chance
            ),
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: TextSimilarity = TextSimilarity(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each `(doc_id, text)` row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    becomes one shingle. Null or blank texts have no shingles and never match, nor do rows with a
    null id. Rows with the same id form a single graph node. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>, "
    schema += ", ".join(f"{name} long" for name in _BITMAP_COLUMNS)
    raw_sketches = map_partitions(texts, _compute_sketches, schema, rule=rule)
    sketches = materialize(
        raw_sketches.withColumn("row", F.monotonically_increasing_id())
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprint_groups = valid_sketches.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "row")).alias("original"),
        F.count("*").alias("n_copies"),
    )
    with_original = Lookup(fingerprint_groups.filter("n_copies > 1")).join_to(
        valid_sketches, "fingerprint", "left", "row"
    )
    duplicate_edges = with_original.filter("doc_id <> original.doc_id").select(
        "doc_id", "original.doc_id"
    )
    representatives = with_original.filter("original IS NULL OR row = original.row")

    sketch_values = representatives.select(F.explode("sketch").alias("value"))
    doc_freq = sketch_values.groupBy("value").agg(F.count("*").alias("n_texts"))
    shared_values = materialize(doc_freq.filter("n_texts > 1"))
    hot_keys = _find_hot_keys(shared_values)
    members = _build_hub_groups(
        _build_postings(representatives, shared_values, hot_keys, rule), hot_keys, rule
    )
    edges = _find_verified_links(members, texts, rule, block_texts).union(
        duplicate_edges
    )
    return with_connected_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", edges
    )


def drop_near_duplicates(
    documents: DataFrame, rule: TextSimilarity = TextSimilarity()
) -> DataFrame:
    """Keep the documents with the smallest id in each near-duplicate group, with all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    by_id = (
        find_near_duplicate_groups(documents, rule)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
    )
    affected_ids = Lookup(
        by_id.filter("doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)")
    )
    duplicate_id_docs = Lookup(affected_ids.rows.filter("kept")).join_to(
        documents, "doc_id", "left_semi"
    )
    unaffected_docs = affected_ids.join_to(documents, "doc_id", "left_anti")
    deduplicated = unaffected_docs.union(
        duplicate_id_docs.dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.select(*map(quoted, documents.columns))


def _find_hot_keys(shared_values: DataFrame) -> list[int]:
    """Return the hashes of the most frequent values by `n_texts`, to be salted in joins."""
    frequent_values = shared_values.filter(F.col("n_texts") > _SALTED_LIST).orderBy(
        F.desc("n_texts")
    )
    return [
        row[0]
        for row in frequent_values.limit(_N_SALTED_VALUES)
        .select(F.xxhash64("value"))
        .collect()
    ]


def _build_postings(
    sketches: DataFrame, shared_values: DataFrame, hot: list[int], rule: TextSimilarity
) -> DataFrame:
    """Build an inverted index of each text by the rarest sketch values it shares with others."""
    sketch_values = sketches.select("row", F.explode("sketch").alias("value"))
    values_by_freq = (
        salted_join(sketch_values, shared_values, "value", "row", hot=hot)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("n_texts", "value"))).alias("values"))
    )
    min_overlap = F.least(
        F.lit(rule.least_overlap), F.ceil(F.col("n_shingles") * rule.percent / 100)
    )
    sketch_features = sketches.select(
        "row", "doc_id", "n_shingles", *_BITMAP_COLUMNS, min_overlap.alias("overlap")
    )
    return materialize(
        sketch_features.join(values_by_freq, "row")
        .withColumn("n_postings", F.size("values") - F.col("overlap") + 1)
        .filter("n_postings > 0")
        .withColumn("rarest", F.col("values")[0]["n_texts"])
        .select("*", F.inline(F.slice("values", 1, F.col("n_postings").cast("int"))))
        .drop("values", "row")
    )


def _build_hub_groups(
    postings: DataFrame, hot: list[int], rule: TextSimilarity
) -> DataFrame:
    """Group each posting list's match candidates by hub, returning `(hub, doc_id, places)`."""
    is_short = F.col("n_texts") <= _SCREENED_LIST
    short_postings = postings.filter(is_short)
    prefiltered = short_postings.alias("a").join(
        short_postings.alias("b"), _passes_bitmap_filter(rule), "left_semi"
    )
    # Rank centrality by the number of shared values, then by the frequency of the rarest one.
    centrality = F.struct("n_postings", "rarest", "doc_id").alias("centrality")
    slots = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_SLOT).alias(
        "places"
    )
    candidates = materialize(
        prefiltered.union(postings.filter(~is_short)).select(
            "value", "doc_id", slots, centrality
        )
    )
    hubs = candidates.groupBy("value").agg(F.max("centrality")["doc_id"].alias("hub"))
    members = salted_join(candidates, materialize(hubs), "value", "doc_id", hot=hot)
    return materialize(
        members.groupBy("hub", "doc_id").agg(F.max("places").alias("places"))
    )


def _passes_bitmap_filter(rule: TextSimilarity) -> Column:
    """Build the prefilter join condition. Each differing bitmap bit implies an unshared value."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    sizes = get_column_pair("n_shingles")
    n_sketch_values = sum(F.least(size, F.lit(rule.sketch_size)) for size in sizes)
    hamming_distance = sum(
        F.bit_count(a.bitwiseXOR(b)) for a, b in map(get_column_pair, _BITMAP_COLUMNS)
    )
    return (
        F.expr("a.value = b.value AND a.doc_id <> b.doc_id")
        & (100 * F.least(*sizes) >= rule.percent * F.greatest(*sizes))
        & (
            n_sketch_values - hamming_distance
            >= 2 * F.greatest(*get_column_pair("overlap"))
        )
    )


def _find_verified_links(
    members: DataFrame, texts: DataFrame, rule: TextSimilarity, block_texts: int
) -> DataFrame:
    """Return edges that yield the same components as all matching pairs in each hub group."""
    n_blocks = _n_blocks(F.col("places"), min(block_texts, _TEXTS_PER_HUB_BLOCK)).alias(
        "n_blocks"
    )
    large_groups = Lookup(members.groupBy("hub").agg(n_blocks).filter("n_blocks > 1"))
    groups_by_doc = (
        large_groups.join_to(members, "hub", "left", "doc_id")
        .fillna({"n_blocks": 1})
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("hub", "n_blocks", "places")).alias("groups"))
    )
    candidate_texts = Lookup(members.select("doc_id").distinct()).join_to(
        texts, "doc_id", "left_semi"
    )
    packed_sets = map_partitions(
        candidate_texts, _pack_shingle_sets, "doc_id long, shingles binary", rule=rule
    )
    shingle_sets = packed_sets.groupBy("doc_id").agg(
        F.explode(F.collect_set("shingles")).alias("shingles")
    )
    member_shingles = materialize(shingle_sets.join(groups_by_doc, "doc_id")).select(
        "*", F.inline("groups")
    )

    matches = _compare(_assign_hub_tiles(member_shingles.drop("groups")), rule)
    if large_groups.n_rows:
        cross_block_candidates = _prune_candidates(
            matches.filter("is_split AND (doc_id <> hub OR tile = 0)"), rule
        )
        matches = matches.union(
            _compare(
                _assign_block_pair_tiles(cross_block_candidates, block_texts), rule
            )
        )
    return matches.filter("doc_id <> linked_to").select("doc_id", "linked_to")


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    """Assign each text one `tile` of its group and replicate the hub to all tiles in parallel."""
    members = members.withColumn("is_split", F.col("n_blocks") > 1)
    is_replicated = F.expr("is_split AND doc_id = hub")
    assigned = members.filter(~is_replicated).withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), "n_blocks")
    )
    last_tile = F.least(F.col("first") + _HUB_REPLICAS_PER_CHUNK, "n_blocks") - 1
    hub_replicas = (
        members.filter(is_replicated)
        .withColumn(
            "first",
            F.explode(F.expr(f"sequence(0, n_blocks - 1, {_HUB_REPLICAS_PER_CHUNK})")),
        )
        .repartition(
            members.sparkSession.sparkContext.defaultParallelism, "hub", "first"
        )
        .withColumn("tile", F.explode(F.sequence("first", last_tile)))
    )
    return assigned.unionByName(hub_replicas.drop("first"))


def _prune_candidates(candidates: DataFrame, rule: TextSimilarity) -> DataFrame:
    """Drop texts that cannot match within their group, based on shingle document frequencies.

    The similarity upper bound assumes a text shares all its non-unique shingles with the text that
    has the fewest rare ones. Its matches on those are capped by its own rare, shared shingle count.
    """
    shingle_sets = candidates.select("set_key", "shingles").dropDuplicates(["set_key"])
    unpacked = map_partitions(
        shingle_sets, _unpack_shingle_sets, "set_key long, shingles array<long>"
    )
    shingle_values = materialize(unpacked).select(
        "set_key", F.explode("shingles").alias("value")
    )
    doc_freq = shingle_values.groupBy("value").agg(F.count("*").alias("n_texts"))
    shared_values = materialize(doc_freq.filter("n_texts > 1"))
    with_doc_freq = salted_join(
        shingle_values,
        shared_values,
        "value",
        "set_key",
        "left",
        _find_hot_keys(shared_values),
    )
    rarity_counts = with_doc_freq.groupBy("set_key").agg(
        F.count_if(F.isnull("n_texts")).alias("n_own"),
        F.count_if(F.col("n_texts") <= _RARE_SHINGLE_DOC_FREQ).alias("n_rare"),
    )
    with_counts = Lookup(rarity_counts).join_to(candidates, "set_key")
    min_rare_by_hub = Lookup(
        with_counts.groupBy("hub").agg(F.expr("min(n_own + n_rare) AS fewest"))
    )
    n_shingles = F.length("shingles") / 8
    min_unmatched = F.expr("greatest(fewest - n_rare, 0)")
    can_match = 100 * (n_shingles - F.col("n_own")) >= rule.percent * (
        n_shingles + min_unmatched
    )
    return min_rare_by_hub.join_to(with_counts, "hub", spread_by="doc_id").filter(
        can_match
    )


def _assign_block_pair_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Put texts not linked to their hub in the first blocks, and pair those with all others."""
    is_hub_linked = F.col("with_hub")
    doc_hash = F.xxhash64("doc_id")
    n_linked_blocks = F.greatest(
        _n_blocks(F.when(is_hub_linked, F.col("places")), block_texts), F.lit(1)
    )
    block_counts = candidates.groupBy("hub").agg(
        _n_blocks(F.when(~is_hub_linked, F.col("places")), block_texts).alias(
            "n_loose"
        ),
        n_linked_blocks.alias("n_linked"),
    )
    block = F.when(is_hub_linked, F.col("n_loose") + F.pmod(doc_hash, "n_linked"))
    other_blocks = F.expr(
        "array_remove(sequence(0, n_loose - 1 + if(with_hub, 0, n_linked)), block)"
    )
    return (
        Lookup(block_counts.filter("n_loose > 0"))
        .join_to(candidates, "hub", spread_by="doc_id")
        .withColumn("block", block.otherwise(F.pmod(doc_hash, "n_loose")))
        .withColumn("other", F.explode(other_blocks))
        .withColumn(
            "tile", F.expr("greatest(block, other) * n_loose + least(block, other)")
        )
        .withColumn("is_split", F.lit(False))
    )


def _n_blocks(slots: Column, block_texts: int) -> Column:
    return F.ceil(F.coalesce(F.sum(slots), F.lit(0)) / block_texts)


def _compare(tiled: DataFrame, rule: TextSimilarity) -> DataFrame:
    """Compare texts within each tile and add their links. Only `is_split` rows keep shingles."""
    tile_rows = tiled.select("hub", "tile", "doc_id", "places", "is_split", "shingles")
    columns = [*tile_rows.dtypes, ("linked_to", "long"), ("with_hub", "boolean")]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)
    linked = map_groups(tile_rows, ["hub", "tile"], _find_tile_links, schema, rule=rule)
    return materialize(linked.withColumn("set_key", F.xxhash64("shingles")))


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], rule: TextSimilarity
) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        shingle_sets = _compute_shingle_sets(batch["text"], rule.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketch_lengths = np.minimum(sizes, rule.sketch_size)
        sketch_values = np.concatenate(
            [shingles[: rule.sketch_size] for shingles in shingle_sets]
        )
        bitmaps = np.zeros((len(shingle_sets), 64 * len(_BITMAP_COLUMNS)), bool)
        bitmaps[
            np.repeat(np.arange(len(shingle_sets)), sketch_lengths),
            sketch_values % bitmaps.shape[1],
        ] = True
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "sketch": to_list_array(sketch_values, sketch_lengths),
            **dict(zip(_BITMAP_COLUMNS, np.packbits(bitmaps, axis=1).view(np.int64).T)),
        }


def _pack_shingle_sets(
    batches: Iterable[pa.RecordBatch], rule: TextSimilarity
) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        shingle_sets = _compute_shingle_sets(batch["text"], rule.shingle_words)
        yield {
            "doc_id": batch["doc_id"],
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
        }


def _unpack_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["shingles"]):
            packed = batch["shingles"][row_slice]
            shingles = np.frombuffer(b"".join(packed.to_pylist()), np.int64)
            sizes = pc.binary_length(packed).to_numpy() // shingles.itemsize
            columns = dict(zip(batch.column_names, batch[row_slice].columns))
            yield {**columns, "shingles": to_list_array(shingles, sizes)}


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    word_hashes = vocab_hashes[codes[is_word]]

    shingle_sets = []
    for start, stop in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        n_words = max(1, min(shingle_words, stop - start))
        shingles = np.zeros(stop - start - n_words + 1, np.uint64)
        for offset in range(start, start + n_words):
            shingles += word_hashes[offset : offset + len(shingles)]
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(32)
        sorted_hashes = np.sort(shingles.view(np.int64))
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def _find_tile_links(tile: pa.Table, rule: TextSimilarity) -> Iterator[dict]:
    """Link each text to the smallest `doc_id` in its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    k = rule.sketch_size
    shingle_sets = [
        np.frombuffer(packed, np.int64) for packed in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values, row_indices, positions = unnest(
        to_list_array(np.concatenate(shingle_sets), sizes)
    )

    overlaps = _count_pairwise_overlaps(
        values[positions < k], row_indices[positions < k], len(ids)
    )
    # Two sketches cover the union of their shingle sets up to the smaller of their maximum hashes.
    max_hashes = np.array(
        [
            shingles[k - 1] if len(shingles) > k else np.iinfo(np.int64).max
            for shingles in shingle_sets
        ]
    )
    n_in_union = np.array(
        [shingles[:k].searchsorted(max_hashes, "right") for shingles in shingle_sets],
        np.int32,
    )
    is_candidate = k * overlaps >= rule.least_overlap * (
        n_in_union + n_in_union.T - overlaps
    )
    pairs = np.argwhere(np.triu(is_candidate, 1))

    verify_mask = np.bincount(pairs.ravel(), minlength=len(ids))[row_indices] > 0
    intersection_sizes = _count_pairwise_overlaps(
        values[verify_mask], row_indices[verify_mask], len(ids)
    )[*pairs.T].astype(np.int64)
    union_sizes = sizes[pairs[:, 0]] + sizes[pairs[:, 1]] - intersection_sizes
    labels = label_local_components(
        len(ids), pairs[100 * intersection_sizes >= rule.percent * union_sizes]
    )
    yield {
        **dict(zip(tile.column_names, tile.columns)),
        "shingles": pc.if_else(tile["is_split"], tile["shingles"], None),
        "linked_to": ids[labels],
        "with_hub": np.isin(labels, labels[ids == tile["hub"][0].as_py()]),
    }


def _count_pairwise_overlaps(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the values shared by each pair of distinct rows, using an inverted index."""
    order = np.argsort(values)
    postings = row_indices[order]
    _, lengths = np.unique(values[order], return_counts=True)
    posting_list_ids = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.zeros((n_rows, n_rows), np.int32)

    is_long = lengths > _MAX_PAIRWISE_LIST_SIZE
    in_short_list = ((lengths > 1) & ~is_long)[posting_list_ids]
    list_ids = posting_list_ids[in_short_list]
    rows = postings[in_short_list]
    for distance in range(1, lengths[~is_long].max(initial=0)):
        pair_starts = np.flatnonzero(list_ids[distance:] == list_ids[:-distance])
        np.add.at(
            counts.reshape(-1),
            rows[pair_starts] * n_rows + rows[pair_starts + distance],
            np.int32(1),
        )
    counts = counts + counts.T

    rows = postings[is_long[posting_list_ids]]
    list_ids = np.repeat(np.arange(is_long.sum()), lengths[is_long])
    for first_list in range(0, is_long.sum(), _LISTS_PER_MATMUL):
        start, stop = list_ids.searchsorted(
            [first_list, first_list + _LISTS_PER_MATMUL]
        )
        incidence = np.zeros((n_rows, list_ids[stop - 1] - first_list + 1), np.float32)
        incidence[rows[start:stop], list_ids[start:stop] - first_list] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
