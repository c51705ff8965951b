"""Test similarity search, frequent itemsets and graph metrics against brute-force references."""

import math
import random
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichescout.mining import networks, queries
from nichescout.operators.signatures import (
    covering_scheme,
    minhash_scheme,
    compute_signatures,
)
from nichescout.operators.similarity import find_similar_pairs
from nichescout.reports.plain_sql import PAID_GAMES_BY_TAG
from nichescout.scoring.plain_sql import TOP_OPPORTUNITIES
from nichescout.sources.literals import create_dataframe
from tests.helpers import (
    KNOWN_GAMES_BY_TAG,
    assert_rows_equal,
    build_incidence_matrix,
    collect_sorted_rows,
    run_sql,
    table,
    get_tags_by_game,
)


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    }


def create_game_tags_df(spark, tag_sets):
    return table(
        spark,
        "game_tags",
        [(game, tag) for game, tags in tag_sets.items() for tag in tags],
    )


def create_sets_df(spark, sets):
    rows = [(set_id, sorted(items)) for set_id, items in sets.items()]
    return create_dataframe(spark, rows, "set_id bigint, items array<string>")


@pytest.fixture(scope="module")
def families():
    """Generate clusters of similar tag sets of varying size; a third are exact duplicates."""
    rng = random.Random(5)
    vocabulary = [f"tag {i}" for i in range(150)]
    sets = []
    for size in (10, 12, 16, 20, 27, 60):
        base_tags = rng.sample(vocabulary, size)
        for _ in range(30):
            sampled_tags = rng.sample(base_tags, size - rng.randrange(size // 5 + 1))
            sets.append(
                {*sampled_tags, *rng.sample(vocabulary, rng.randrange(size // 6 + 1))}
            )
    sets += [sets[100]] * 90
    return dict(zip(rng.sample(range(-500, 2**40), len(sets)), sets))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.data(), st.integers(1, 90), st.sampled_from(["1/2", "4/5", "1"]).map(Fraction)
)
def test_similar_sets_always_share_a_covering_signature(data, n_shared, threshold):
    max_differences = math.floor(n_shared / threshold) - n_shared
    n_differences = max_differences - data.draw(st.integers(0, min(max_differences, 2)))
    n_only_in_a = data.draw(st.integers(0, n_differences))
    rng = np.random.default_rng(data.draw(st.integers(0, 2**32)))
    hashes = rng.integers(2**64, size=n_shared + n_differences, dtype=np.uint64)
    a = hashes[: n_shared + n_only_in_a]
    b = hashes[n_only_in_a:]
    scheme = covering_scheme(threshold, largest_set=max(len(a), len(b)))
    assert set(scheme(a[None])[0]) & set(scheme(b[None])[0])


def get_top_k_neighbours(pairs, k):
    ranked = sorted(
        (x, -similarity, y) for a, b, similarity in pairs for x, y in ((a, b), (b, a))
    )
    return [
        list(neighbours)[:k]
        for _, neighbours in groupby(ranked, key=lambda entry: entry[0])
    ]


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_finds_all_similar_pairs_for_any_tile_size(spark, families, tile_rows):
    sets = dict(
        enumerate(map(set, sorted({tuple(sorted(tags)) for tags in families.values()})))
    )
    threshold = Fraction(4, 5)
    scheme = covering_scheme(threshold, largest_set=100)
    pairs = find_similar_pairs(
        create_sets_df(spark, sets), threshold, scheme, None, tile_rows
    )
    assert_rows_equal(
        pairs.drop("n_shared"), brute_force_similar_pairs(sets, threshold)
    )


def test_pruning_near_duplicate_pairs_preserves_top_k_neighbours(spark):
    core = {f"core {number}" for number in range(18)}
    extras = list(combinations(map(str, range(40)), 2))
    sets = {
        i: {*core, *extra}
        for i, extra in enumerate(random.Random(3).sample(extras, 600))
    }
    threshold = Fraction(4, 5)
    scheme = covering_scheme(threshold, largest_set=20)
    pairs = find_similar_pairs(
        create_sets_df(spark, sets), threshold, scheme, 3, tile_rows=90
    )
    actual = collect_sorted_rows(pairs.drop("n_shared"))
    expected = brute_force_similar_pairs(sets, threshold)
    assert set(actual) <= expected and len(actual) < len(expected) / 5
    assert get_top_k_neighbours(actual, 3) == get_top_k_neighbours(expected, 3)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(4, 5)])
def test_finds_pairs_when_signature_bucket_spans_batches(
    spark, settings, monkeypatch, threshold
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr("nichescout.operators.similarity.SCREEN_ROWS", 5)
    sets = {}
    for pair in range(120):
        items = [f"{pair} {n}" for n in range(10 * (1 + pair % 30))]
        sets[2 * pair], sets[2 * pair + 1] = items, items[: int(len(items) * threshold)]
    sets_df = create_sets_df(spark, sets)
    single_band_scheme = minhash_scheme(threshold, band=1, miss_rate=0.5)
    signatures = dict(
        compute_signatures(sets_df, single_band_scheme)
        .select("set_id", "signature")
        .collect()
    )
    candidate_ids = [a for a in range(0, 240, 2) if signatures[a] == signatures[a + 1]]
    pairs = find_similar_pairs(sets_df, threshold, single_band_scheme)
    assert len(candidate_ids) > 60
    assert_rows_equal(
        pairs.drop("n_shared"), [(a, a + 1, float(threshold)) for a in candidate_ids]
    )


def assert_high_pair_recall(pairs_df, tag_sets):
    actual = collect_sorted_rows(pairs_df)
    eligible = {game: tags for game, tags in tag_sets.items() if len(tags) >= 10}
    expected = brute_force_similar_pairs(eligible, Fraction(7, 10))
    missed = expected - set(actual)
    non_identical = [pair for pair in expected if pair[2] < 1]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert missed <= set(non_identical) and len(missed) <= 0.03 * len(non_identical)


def test_frequent_tag_sets_match_reference(spark, catalogue):
    tag_sets = get_tags_by_game(PAID_GAMES_BY_TAG, catalogue)
    tags = sorted(set().union(*tag_sets.values()))
    games_by_tag = {
        tag: {game for game in tag_sets if tag in tag_sets[game]} for tag in tags
    }
    min_count = max(10, len(tag_sets) / 100)

    def mine_itemsets(prefix, candidates):
        frequent = {
            tag: games for tag, games in candidates.items() if len(games) >= min_count
        }
        for tag, games in frequent.items():
            if prefix:
                yield [*prefix, tag], len(prefix) + 1, len(games), len(games) / len(
                    tag_sets
                )
            extensions = {
                other: games & other_games
                for other, other_games in frequent.items()
                if other > tag
            }
            yield from mine_itemsets([*prefix, tag], extensions)

    assert_rows_equal(
        queries.frequent_tag_sets(spark, catalogue), mine_itemsets([], games_by_tag)
    )


def stationary_distribution(transitions, restart_vector, restart_prob):
    probabilities = restart_vector
    for _ in range(300):
        probabilities = (
            restart_prob * restart_vector
            + (1 - restart_prob) * probabilities @ transitions
        )
    return probabilities.tolist()


def reference_tag_centrality(tag_sets):
    tags, incidence = build_incidence_matrix(tag_sets)
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    n_neighbours = np.count_nonzero(weights, axis=1)
    weights[n_neighbours == 0] = 1
    uniform = np.full(len(tags), 1 / len(tags))
    centrality = stationary_distribution(
        weights / weights.sum(axis=1, keepdims=True), uniform, 0.15
    )
    return zip(tags, n_neighbours.tolist(), centrality)


def reference_seed_affinity(tag_sets, seeds):
    _, incidence = build_incidence_matrix(tag_sets)
    transitions = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    is_seed = [game in seeds for game in tag_sets]
    return zip(
        tag_sets,
        is_seed,
        stationary_distribution(transitions, np.array(is_seed) / sum(is_seed), 0.3),
    )


DISCONNECTED_TAG_SETS = {
    1: {"a", "A", "b"},
    2: {"a", "b"},
    3: {"b"},
    4: {"alone"},
    5: {"x", "y"},
    6: {"A", "z"},
}


def test_centrality_handles_disconnected_components_and_isolated_tags(spark):
    assert_rows_equal(
        networks.compute_tag_pagerank(
            create_game_tags_df(spark, DISCONNECTED_TAG_SETS)
        ),
        reference_tag_centrality(DISCONNECTED_TAG_SETS),
    )


def test_centrality_matches_reference(spark, catalogue):
    expected = reference_tag_centrality(get_tags_by_game("game_tags", catalogue))
    assert_rows_equal(queries.tag_centrality(spark, catalogue), expected)


def test_lookalikes_ignore_untagged_seeds_and_unknown_games(spark):
    games = table(spark, "games", [(game,) for game in (*DISCONNECTED_TAG_SETS, 7)])
    tags = create_game_tags_df(spark, {**DISCONNECTED_TAG_SETS, 99: {"a", "x"}})
    actual = networks.score_lookalikes(games, tags, games.filter("app_id IN (3, 4, 7)"))
    assert_rows_equal(actual, reference_seed_affinity(DISCONNECTED_TAG_SETS, {3, 4}))
    assert actual.filter("app_id = 5").first()["affinity"] == 0
    assert networks.score_lookalikes(games, tags, games.filter("app_id = 7")).isEmpty()


def test_lookalikes_match_reference(spark, catalogue):
    seeds = set(run_sql(TOP_OPPORTUNITIES, catalogue)["app_id"].to_pylist())
    expected = reference_seed_affinity(
        get_tags_by_game(KNOWN_GAMES_BY_TAG, catalogue), seeds
    )
    assert_rows_equal(queries.opportunity_lookalikes(spark, catalogue), expected)


def test_company_groups_count_each_game_once(spark):
    company_pairs = ["bc", "bc", "ca", (None, "a"), "AA", ("", None), (None, None)]
    metadata = table(
        spark, "game_metadata", [(i, *pair) for i, pair in enumerate(company_pairs)]
    )
    assert collect_sorted_rows(networks.find_company_groups(metadata)) == [
        ("", "", 1, 1),
        ("A", "A", 1, 1),
        ("a", "a", 3, 4),
        ("b", "a", 3, 4),
        ("c", "a", 3, 4),
    ]
