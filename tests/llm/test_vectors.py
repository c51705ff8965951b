"""Test embedding deduplication and exact search against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from nichescout.llm import projections, search
from nichescout.llm.plain_sql import EMBEDDING_DUPLICATES, NEAREST_VECTORS
from nichescout.llm.projections import VectorSimilarity, find_near_duplicate_vectors
from nichescout.llm.queries import embedding_duplicates, nearest_vectors
from nichescout.llm.search import segment_statistics, top_inner_products
from nichescout.operators import skew
from nichescout.sources.literals import create_dataframe
from tests.event_log import assert_plans_scale
from tests.llm.corpus_helpers import (
    assert_equals_sql,
    connected_component_labels,
    collect_row_counts,
    with_conflicting_columns,
)


def create_embeddings_df(spark, rows, element_type="double"):
    rows = enumerate(rows.tolist()) if isinstance(rows, np.ndarray) else rows
    df = create_dataframe(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(df, "point", "block", "score", "n_links")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, sample a unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "query, statement",
    [(embedding_duplicates, EMBEDDING_DUPLICATES), (nearest_vectors, NEAREST_VECTORS)],
    ids=["duplicates", "search"],
)
def test_queries_match_reference_sql(spark, sample, event_log, query, statement):
    assert_equals_sql(query(spark, sample), statement, sample)
    assert_plans_scale(event_log.plans())


def test_links_in_skewed_buckets_are_counted_once(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((300, 24)))
    cluster = sample_vectors_at_cosine(base_vectors[[0] * 200], 0.975, rng)
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[[0] * 50], 4 * base_vectors[:20]])
    )
    is_linked = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = connected_component_labels(
        range(len(vectors)), np.argwhere(is_linked).tolist()
    )
    expected = Counter(
        (n, is_linked[n].sum(), labels[n], labels[n] == n) for n in labels
    )

    similarity = VectorSimilarity(recall=1 - 1e-7, cell_bits=3)
    assert (
        collect_row_counts(
            find_near_duplicate_vectors(
                create_embeddings_df(spark, vectors), similarity, 80
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_copies", [1000, 4000])
def test_shuffle_scales_linearly_for_large_near_duplicate_cluster(
    spark, event_log, n_copies
):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.standard_normal((200, 32)))
    near_duplicates = sample_vectors_at_cosine(base_vectors[[0] * n_copies], 0.998, rng)
    vectors = np.vstack(
        [
            sample_vectors_at_cosine(base_vectors[[0] * 40], 0.955, rng),
            base_vectors,
            near_duplicates,
            near_duplicates[:9],
        ]
    )
    is_linked = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)

    similarity = VectorSimilarity(recall=1 - 1e-8, cell_bits=4)
    result_rows = sorted(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, vectors), similarity, 100
        ).collect()
    )
    assert [row["n_links"] for row in result_rows] == is_linked.sum(axis=1).tolist()
    assert [row["vec_id"] for row in result_rows if row["kept"]] == [0, *range(41, 240)]
    assert event_log.shuffled_rows() < 3 * similarity.n_cuttings * len(vectors)


@pytest.mark.parametrize("cell_bits", [4, VectorSimilarity.cell_bits])
def test_meets_recall_at_threshold_without_false_positives(spark, cell_bits):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    above_threshold = sample_vectors_at_cosine(base_vectors[:1500], 0.950001, rng)
    below_threshold = sample_vectors_at_cosine(base_vectors[1500:], 0.949999, rng)
    embeddings_df = create_embeddings_df(
        spark, np.vstack([base_vectors, above_threshold, below_threshold])
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, VectorSimilarity(cell_bits=cell_bits)
    )
    duplicates = dict(
        result_df.filter("NOT kept").select("vec_id", "component_id").collect()
    )
    assert all(
        vec_id == component_id + 2000 and component_id < 1500
        for vec_id, component_id in duplicates.items()
    )
    assert len(duplicates) >= 0.995 * 1500


@pytest.mark.parametrize(
    "n_queries, n_others", [(0, 5), (5, 0), (1, 1), (40, 255), (40, 256)]
)
def test_collision_counts_match_brute_force(n_queries, n_others):
    coordinates = np.random.default_rng(6).integers(
        -160, 160, (n_queries + n_others, 300)
    )
    coordinates[:, 0] = 7
    queries, candidates = np.split(coordinates.clip(-128, 127), [n_queries])
    expected = (np.abs(queries[:, None] - candidates) <= projections._WINDOW_STEPS).sum(
        axis=2
    )
    actual = projections._count_collisions(
        queries.astype(np.int8), candidates.astype(np.int8)
    )
    assert np.array_equal(actual, expected)


def test_high_dimensional_vectors_are_not_shuffled_per_hash_table(
    spark, many_partitions, event_log
):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalize(rng.standard_normal((600, 512)))
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(base_vectors[:30], 0.99, rng)]
    )
    duplicates_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors)
    ).filter("NOT kept")
    assert collect_row_counts(duplicates_df) == Counter(
        (600 + n, 1, n, False) for n in range(30)
    )
    assert event_log.shuffled_bytes() < 2 * vectors.nbytes


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [3.0, 4.0]),
        (20, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
    ]
    rows += [(22, [3.0, 4.0, 0.0]), (30, [-1.0]), (30, [-1.0])]
    expected = [(n, 0, n, True) for n in [*range(12), None]] + [(30, 1, 30, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert collect_row_counts(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows))
    ) == Counter(expected)


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    for queries_df, embeddings_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, embeddings_df, 3).collect() == []


@pytest.mark.parametrize("kind, spread, width", [("long", 2, 6), ("double", 1000, 37)])
def test_search_across_blocks_is_exact_with_ties(
    spark, monkeypatch, kind, spread, width
):
    monkeypatch.setattr(search, "_ROWS_PER_STEP", 16)
    vectors = (
        np.random.default_rng(3).integers(-spread, spread, (900, width)).astype(kind)
    )
    embeddings_df = create_embeddings_df(spark, vectors, kind)
    expected = Counter()
    for query_id in range(0, 900, 3):
        scores = vectors @ vectors[query_id]
        top_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 3 = 0"), embeddings_df, 4, block_vectors=200
    )
    assert collect_row_counts(result_df) == expected


def test_score_upper_bounds_tighten_with_finer_segments():
    vectors = np.random.default_rng(4).standard_normal((50, 30)).cumsum(axis=1)
    levels = [segment_statistics(vectors, length) for length in (16, 4, 2)] + [vectors]
    bounds = np.array([level @ level.T for level in levels])
    assert (np.diff(bounds, axis=0) <= 1e-9).all()


def test_search_excludes_invalid_vectors(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (1, [0.5])] * 2 + [(2, []), (3, [0.0, 1.0])]
    rows += [
        (50, None),
        (100, [math.nan]),
        (4, [None]),
        (5, [math.inf]),
        (6, [1e30]),
        (None, [1]),
    ]
    create_embeddings_df(spark, rows, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 2, 0), (0, 4, 3, -256)]
    assert collect_row_counts(nearest_vectors(spark, str(tmp_path))) == Counter(
        expected
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    embeddings_df = create_embeddings_df(
        spark, [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**31, 3])], "long"
    )
    assert collect_row_counts(
        top_inner_products(embeddings_df.limit(1), embeddings_df, 1)
    ) == {(0, 1, 2, 2**62 + 3): 1}
