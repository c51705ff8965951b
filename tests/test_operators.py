"""Test generic operators against brute force on random data with key skew, ties and extremes."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import (
    combinations,
    combinations_with_replacement,
    groupby,
    pairwise,
    product,
)

import numpy as np
import pytest
from pyspark.sql import functions as F

from nichescout.operators import timelines
from nichescout.operators.components import connected_components
from nichescout.operators.cooccurrence import count_cooccurrences
from nichescout.operators.itemsets import find_frequent_itemsets
from nichescout.operators.linear_systems import solve
from nichescout.operators.medians import describe_groups, integer_bins, relative_bins
from nichescout.operators.merges import filter_new_keys, upsert
from nichescout.operators.ranking import global_rank
from nichescout.operators.scaling import minmax_scale
from nichescout.operators.skew import salted_join
from nichescout.sources.literals import create_dataframe
from tests.helpers import assert_rows_equal, at, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng):
    return 0 if rng.random() < 0.4 else rng.randrange(30)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def test_global_rank_matches_sort_and_splits_ties_across_partitions(spark, rng):
    rows = [
        (i, "abc"[i % 3], 1.0 if rng.random() < 0.8 else rng.random())
        for i in range(2000)
    ]
    df = create_dataframe(spark, rows, "id int, part string, score double")
    order_by = [F.desc("score"), "id"]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))

    ranked = global_rank(df, order_by, "rank")
    assert_rows_equal(ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])
    max_rows_per_file = (
        ranked.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_file < len(rows) / 3

    groups = [[row for row in sorted_rows if row[1] == key] for key in "abc"]
    expected = [(*row, rank) for group in groups for rank, row in enumerate(group, 1)]
    assert_rows_equal(global_rank(df, order_by, "rank", within="part"), expected)


def test_minmax_scale_maps_constant_column_to_lower_bound(spark):
    df = create_dataframe(spark, [(-2.0, 7), (0.0, 7), (6.0, 7)], "a double, b int")
    scaled = minmax_scale(df, ["a", "b"], 1, 5)
    assert collect_sorted_rows(scaled) == [(-2, 7, 1, 1), (0, 7, 2, 1), (6, 7, 5, 1)]


def test_merges_are_null_safe(spark):
    schema = "key int, a int, b string"
    target = create_dataframe(spark, [(1, 1, "x"), (2, None, "x"), (3, 3, "x")], schema)
    batch = create_dataframe(
        spark, [(1, None, "y"), (2, None, "y"), (4, 4, "y")], schema
    )
    assert collect_sorted_rows(
        upsert(target, batch, ["key"], update=["a"], outcome="outcome")
    ) == [
        (1, None, "x", "updated"),
        (2, None, "x", "unchanged"),
        (3, 3, "x", "unchanged"),
        (4, 4, "y", "inserted"),
    ]
    assert collect_sorted_rows(filter_new_keys(target, batch, ["key", "a"])) == [
        (1, None, "y"),
        (4, 4, "y"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    keys = [rng.choice([0, 0, 1, None, rng.randrange(500)]) for _ in range(1500)]
    df = create_dataframe(spark, enumerate(keys), "id int, key int")
    lookup_rows = [(None, 1), (0, 2), *((key, key) for key in range(0, 500, 2))]
    lookup = create_dataframe(spark, lookup_rows, "key int, x int")
    assert_rows_equal(
        salted_join(df, lookup, "key", "id", how),
        collect_sorted_rows(df.join(lookup, "key", how)),
    )


@pytest.mark.parametrize(
    "kind, bins", [("int", integer_bins), ("double", relative_bins)]
)
def test_medians_are_exact(spark, rng, kind, bins):
    def sample_value():
        random_int32 = rng.randrange(-(2**31), 2**31)
        return rng.choice(
            [
                0,
                0,
                2**31 - 1,
                rng.randrange(5),
                65_530 + rng.randrange(12),
                random_int32,
            ]
        )

    rows = [(skewed_key(rng), sample_value()) for _ in range(400)] + [
        (40, 9),
        (41, 1),
        (41, 2**20),
    ]
    df = create_dataframe(
        spark, [*rows, (0, None), (42, None), (None, 1)], f"key int, x {kind}"
    )
    assert_rows_equal(
        describe_groups(df, "key", "x", bins("x")),
        [
            (
                key,
                len(values),
                float(sum(values)),
                max(values),
                statistics.median(values),
            )
            for key, values in group_by_key(rows).items()
        ],
    )


def test_gaps_and_sessions_have_microsecond_precision(spark, rng):
    max_gap = timedelta(hours=3)
    events = [
        (skewed_key(rng), at(3 * rng.randrange(60), microseconds=rng.randrange(2)))
        for _ in range(500)
    ]
    events += [(0, at(-500_000)), (0, at(-500_003))]
    df = create_dataframe(spark, events, "key int, t timestamp")
    spans = timelines.aggregate_event_spans(df, "key", "t", max_gap)

    gaps, sessions = [], []
    for key, times in group_by_key(events).items():
        times.sort()
        boundaries = [
            i for i in range(1, len(times)) if times[i] - times[i - 1] > max_gap
        ]
        gaps += [(key, times[i - 1], times[i]) for i in boundaries]
        for start, end in pairwise([0, *boundaries, len(times)]):
            sessions.append((key, times[start], times[end - 1], end - start))
    assert_rows_equal(timelines.find_gaps(spans, "key", max_gap), gaps)
    assert_rows_equal(timelines.sessionize(spans, "key", max_gap), sessions)


@pytest.mark.parametrize("slot_hours", [1, 8, 10_000])
def test_validity_periods_are_independent_of_time_bucket_size(spark, rng, slot_hours):
    observations = {
        (skewed_key(rng), at(rng.randrange(200))): rng.choice([1, 1, 2, 3])
        for _ in range(700)
    }
    rows = [(*key_and_time, value) for key_and_time, value in observations.items()]
    expected = []
    for key, series in group_by_key(rows).items():
        runs = [
            list(run) for _, run in groupby(sorted(series), key=lambda point: point[1])
        ]
        starts = [(None, None), *(run[0] for run in runs), (None, None)]
        for previous, (start, value), following, run in zip(
            starts, starts[1:], starts[2:], runs
        ):
            expected.append((key, start, following[0], value, previous[1], len(run)))
    df = create_dataframe(spark, rows, "key int, t timestamp, x int")
    periods = timelines.build_validity_periods(
        df, "key", "t", "x", timedelta(hours=slot_hours)
    )
    assert_rows_equal(periods, expected)


def test_prior_totals_count_only_strictly_earlier_events(spark, rng):
    values = [0, 5, 2**31 - 1]
    events = [
        (skewed_key(rng), at(rng.randrange(40)), rng.choice(values)) for _ in range(400)
    ]
    probes = [(skewed_key(rng), at(rng.randrange(-5, 45))) for _ in range(100)] + [
        (99, at(0))
    ]
    totals = timelines.with_prior_totals(
        create_dataframe(spark, probes, "key int, t timestamp"),
        create_dataframe(spark, events, "key int, t timestamp, x int"),
        "key",
        "t",
        "x",
        timedelta(hours=6),
    )
    prior_values = [
        [x for key, t, x in events if key == probe[0] and t < probe[1]]
        for probe in probes
    ]
    assert_rows_equal(
        totals, [(*probe, len(xs), sum(xs)) for probe, xs in zip(probes, prior_values)]
    )


def random_baskets(rng, n):
    items = [
        "",
        "Z",
        "a",
        "a ",
        "É",
        "灯",
        "\uffff",
        "😀",
        *(f"rare {i}" for i in range(150)),
    ]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    return [
        sorted(set(rng.choices(items, weights, k=rng.randrange(10)))) for _ in range(n)
    ]


def test_cooccurrence_within_and_between_array_columns(spark, rng):
    basket_pairs = zip(random_baskets(rng, 600), random_baskets(rng, 600))
    rows = [(a, b, rng.random()) for a, b in basket_pairs]
    df = create_dataframe(spark, rows, "a array<string>, b array<string>, w double")

    weights_by_pair = group_by_key(
        (pair, w) for a, _, w in rows for pair in combinations_with_replacement(a, 2)
    )
    expected = [
        (*pair, len(weights), sum(weights)) for pair, weights in weights_by_pair.items()
    ]
    assert_rows_equal(count_cooccurrences(df, "a", weights=["w"]), expected)
    cross_counts = Counter(pair for a, b, _ in rows for pair in product(a, b))
    assert_rows_equal(
        count_cooccurrences(df, "a", "b"),
        [(*pair, n) for pair, n in cross_counts.items()],
    )
    assert count_cooccurrences(df.filter("size(a) = 0"), "a", weights=["w"]).isEmpty()
    assert count_cooccurrences(df.filter("size(b) = 0"), "a", "b").isEmpty()


@pytest.mark.parametrize("min_count, per_portion", [(8, 10_000), (160, 9)])
def test_frequent_itemsets_with_single_and_multiple_partitions(
    spark, rng, min_count, per_portion
):
    baskets = random_baskets(rng, 4000) + [["p", "q", "r", "s", "t"]] * min_count
    baskets += [["u", "v"]] * (min_count - 1)
    counts = Counter(
        s for basket in baskets for k in range(2, 10) for s in combinations(basket, k)
    )
    df = create_dataframe(spark, enumerate(baskets), "id int, items array<string>")
    assert_rows_equal(
        find_frequent_itemsets(df, "id", "items", len(baskets), min_count, per_portion),
        [(list(itemset), n) for itemset, n in counts.items() if n >= min_count],
    )


def test_finds_all_subsets_of_large_frequent_itemset(spark):
    itemset = [f"tag {n:02d}" for n in range(17)]
    baskets = [itemset] * 10 + [[f"other {n}", *itemset[:2]] for n in range(90)]
    df = create_dataframe(spark, enumerate(baskets), "id int, items array<string>")
    actual = find_frequent_itemsets(df, "id", "items", len(baskets), 10, 20_000)
    counts_by_size = [
        (size, 10, math.comb(17, size) - (size == 2)) for size in range(2, 18)
    ]
    assert_rows_equal(
        actual.groupBy(F.size("itemset"), "n").count(), [(2, 100, 1), *counts_by_size]
    )


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    chain = [f"chain {i:04d}" for i in range(600)]
    spokes = [f"spoke {i}" for i in range(300)]
    edges = [*pairwise(chain), *(("", spoke) for spoke in spokes), "xx", "yY", "Yy"]
    labelled = connected_components(
        create_dataframe(spark, edges, "a string, b string"), 100
    )
    components = group_by_key(
        collect_sorted_rows(labelled.select("component", "node"))
    ).values()
    assert sorted(components) == [["", *sorted(spokes)], ["Y", "y"], chain, ["x"]]


@pytest.mark.parametrize("block_unknowns", [100, 4])
def test_solves_linear_system_with_single_and_multiple_blocks(spark, block_unknowns):
    np_rng = np.random.default_rng(3)
    weights = np.triu(np_rng.random((12, 12)) * (np_rng.random((12, 12)) < 0.4), 1)
    matrix = np.diag((weights + weights.T).sum(axis=1) + 0.1) - 0.85 * (
        weights + weights.T
    )
    constants = np_rng.normal(size=12)
    upper_triangle = zip(*np.triu(matrix).nonzero())
    system = create_dataframe(
        spark,
        [(str(i), str(j), matrix[i, j], constants[i]) for i, j in upper_triangle],
        "item string, partner string, coefficient double, constant double",
    )
    expected = {
        str(i): value for i, value in enumerate(np.linalg.solve(matrix, constants))
    }
    assert dict(collect_sorted_rows(solve(system, block_unknowns))) == pytest.approx(
        expected, abs=1e-8
    )
