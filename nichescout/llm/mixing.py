"""Mix data sources to target weights, filling each token budget with whole documents.

Each source is repeated for as many full passes as fit in its target. Filling the remainder is a
subset-sum problem, solved on the source's histogram of exact document lengths rather than on the
documents. A source of n tokens has at most `sqrt(2 n)` distinct lengths, regardless of skew.
The solution gives the number of extra documents per length, and a seeded ordering selects them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichescout.llm.corpus import text_or_empty
from nichescout.operators.blocks import map_groups
from nichescout.operators.ranking import global_rank
from nichescout.sources.scratch import materialize

# Tokens per budget reserved for the knapsack. The rest is allocated proportionally across lengths.
KNAPSACK_TOKENS = 2**16
# Documents with the same source and length are hashed into this many buckets, sorted separately.
_N_BUCKETS = 1024


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return `(source, weight)`, assigning weights round-robin in code point order, nulls last."""
    sources = global_rank(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "n"
    )
    weight_index = ((F.col("n") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` and number of `copies`, plus its source's `source_size` and `target`.

    A budget of `share` times the total size is allocated by `(source, weight)`. Targets are capped
    at `max_copies` times the source size, and the excess is redistributed by weight. Each source's
    sum of `size * copies` matches its rounded target as closely as whole documents allow.
    The mix is deterministic for the same rows and seed under any partitioning, except that rows
    with the same `doc_id`, source and size are interchangeable.

    Null is a valid source, and a source without a weight gets no copies. A null size counts as 0,
    and such documents are only included in full passes over their source. Duplicate rows count as
    separate documents. Input columns named like the added ones are replaced; all others are kept.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        _source_key().alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.pmod(sample_hash, F.lit(_N_BUCKETS)).alias("lot"),
        sample_hash.alias("draw"),
    )
    bucket_counts = materialize(
        keyed_docs.groupBy("key", "size", "lot").agg(F.count("*").alias("n_documents"))
    )
    length_counts = bucket_counts.groupBy("key", "size").agg(
        F.sum("n_documents").alias("n_documents")
    )
    sampling_plan = map_groups(
        length_counts.join(
            _compute_source_targets(bucket_counts, weights, share, max_copies), "key"
        ),
        ["key"],
        _plan_source,
        "key string, size long, source_size long, target double, passes long, n_extra long",
        seed=seed,
    )

    cumulative_window = Window.partitionBy("key", "size").orderBy("lot")
    bucket_offset = F.sum("n_documents").over(cumulative_window) - F.col("n_documents")
    quotas = bucket_counts.join(sampling_plan, ["key", "size"]).withColumn(
        "quota", F.col("n_extra") - bucket_offset
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("key", "size", "lot").orderBy("draw")
    )
    copies = F.col("passes") + (rank_in_bucket <= F.col("quota")).cast("long")
    added_columns = ("size", "source_size", "target", "copies")
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    mixed = keyed_docs.join(materialize(quotas), ["key", "size", "lot"]).withColumn(
        "copies", copies
    )
    return mixed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns,
    )


def replicate_and_shuffle(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row `copies` times and apply a seeded shuffle to spread out sources and copies."""
    replicated = mixed.filter("copies > 0").select(
        F.struct("*").alias("row"),
        F.explode(F.expr("sequence(1, copies)")).alias("copy"),
    )
    with_sort_key = replicated.select(
        "row", F.xxhash64(F.lit(seed), "copy", "row.doc_id").alias("draw")
    )
    return (
        with_sort_key.repartition("draw").sortWithinPartitions("draw").select("row.*")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each distinct size, up to `counts`, best match `budget`."""
    selected_counts = np.zeros(len(sizes), np.int64)
    fraction = max(0, budget - KNAPSACK_TOKENS) / max(1, sizes @ counts)
    unallocated = 0.0
    # Carry each length's unallocated tokens over to the next shorter length.
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        unallocated += fraction * sizes[index] * counts[index]
        selected_counts[index] = min(counts[index], unallocated // sizes[index])
        unallocated -= selected_counts[index] * sizes[index]
    return selected_counts + _bounded_knapsack(
        sizes, counts - selected_counts, max(0, budget - sizes @ selected_counts), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset-sum, binary splitting each count into items of 1, 2, 4, ... documents."""
    is_reachable = np.zeros(2 * budget + 1, bool)
    is_reachable[0] = True
    backpointers = np.zeros(len(is_reachable), np.int32)
    items = []
    for index in np.random.default_rng(abs(seed)).permutation(np.flatnonzero(sizes)):
        remaining = min(counts[index], 2 * budget // sizes[index])
        n_documents = 1
        while remaining and not is_reachable[budget]:
            n_documents = min(n_documents, remaining)
            item_size = n_documents * sizes[index]
            new_sums = item_size + np.flatnonzero(
                is_reachable[:-item_size] & ~is_reachable[item_size:]
            )
            is_reachable[new_sums], backpointers[new_sums] = True, len(items)
            items.append((index, n_documents))
            remaining = remaining - n_documents
            n_documents = 2 * n_documents

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while total:
        index, n_documents = items[backpointers[total]]
        selected_counts[index] += n_documents
        total -= n_documents * sizes[index]
    return selected_counts


def _source_key() -> Column:
    """Build a non-null join key from `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: uncapped sources split the remaining budget by weight."""
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        bucket_counts.groupBy("key")
        .agg(F.sum(F.col("size") * F.col("n_documents")).alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    cap = max_copies * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = tokens_per_weight * F.col("weight") >= cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [next_tokens_per_weight] = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, F.nullifzero("weight")))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight * (1 + 1e-14)
        ):
            target = F.least(tokens_per_weight * F.col("weight"), cap.cast("double"))
            return sources.select("key", "source_size", target.alias("target"))
        tokens_per_weight = next_tokens_per_weight


def _plan_source(lengths: pa.Table, seed: int) -> Iterator[dict]:
    lengths = lengths.sort_by("size")
    source_size, target = (
        lengths[name][0].as_py() for name in ("source_size", "target")
    )
    passes, budget = divmod(round(target), max(1, source_size))
    sizes, counts = (lengths[name].to_numpy() for name in ("size", "n_documents"))
    yield {
        **{name: lengths[name] for name in ("key", "size", "source_size", "target")},
        "passes": np.full(len(sizes), passes),
        "n_extra": fit_budget(sizes, counts, budget, seed),
    }
