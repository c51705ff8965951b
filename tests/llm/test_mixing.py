"""Tests for source mixing against hand-computed targets and an exhaustive subset search."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nichescout.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    replicate_and_shuffle,
    word_count,
)
from nichescout.llm.queries import source_mix
from nichescout.sources.literals import create_dataframe
from tests.event_log import assert_plans_scale
from tests.llm.corpus_helpers import (
    read_stored_rows,
    collect_row_counts,
    with_conflicting_columns,
)


def create_document_sizes_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, source string, n long")


def mix_with_cyclic_weights(documents_df, weight_cycle=(5, 2, 1), **options):
    return mix_sources(
        documents_df,
        assign_cyclic_weights(documents_df, weight_cycle),
        F.col("n"),
        **options,
    )


def get_totals_by_source(mixed_df):
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    return {
        source: (pytest.approx(target), total)
        for source, target, total in totals_df.collect()
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=4),
    st.integers(0, 400),
)
def test_fit_budget_matches_brute_force_optimum(counts_by_size, budget):
    sizes, counts = np.array(list(counts_by_size.items()), np.int64).reshape(-1, 2).T
    selected_counts = fit_budget(sizes, counts, budget)
    subsets = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_with_proportional_sampling():
    sizes = np.arange(0, 30_000, 7)
    counts = 10**11 // (1 + sizes)
    budget = sizes @ counts // 21 * 7
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts[1:] / counts[1:], 1 / 3, atol=0.001
    )


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    # In code point order, B, a, é and null get weights 5, 2, 1 and 5. B reaches its cap
    # immediately; a only does so after B's excess is redistributed.
    sizes = {"B": 10, "a": 60, "é": 630, None: 300}
    rows = [(n, source, 1) for source, size in sizes.items() for n in range(size)]
    assert get_totals_by_source(
        mix_with_cyclic_weights(create_document_sizes_df(spark, rows))
    ) == {"B": (30, 30), "a": (180, 180), "é": (790 / 6, 132), None: (790 * 5 / 6, 658)}


def test_skewed_length_is_distributed_and_sampling_is_partition_independent(
    spark, many_partitions, event_log
):
    documents_df = create_document_sizes_df(
        spark, [(n, "b" if n % 4 else "a", 5) for n in range(40_000)]
    )
    mixed_df = mix_with_cyclic_weights(documents_df)
    assert get_totals_by_source(mixed_df) == {
        "a": (1e6 / 7, 142_855),
        "b": (4e5 / 7, 57_145),
    }
    assert event_log.most_rows_in_a_task() < 10_000
    assert collect_row_counts(mixed_df) == collect_row_counts(
        mix_with_cyclic_weights(documents_df.repartition(3))
    )
    assert collect_row_counts(mixed_df) != collect_row_counts(
        mix_with_cyclic_weights(documents_df, seed=1)
    )


def test_assigns_copy_counts_to_all_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (None, "a", "x y z"),
        (3, "a", "x"),
        (3, "a", "x"),
    ]
    rows += [(4, "", None), (5, None, "x " * 300_000), (6, "unweighted", "x")]
    documents_df = create_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )
    weights_df = create_dataframe(
        spark, [("a", 1), ("", 1), (None, 1)], "source string, weight long"
    )
    mixed_df = mix_sources(
        with_conflicting_columns(documents_df, "key", "row", "size"),
        weights_df,
        word_count(),
    )
    assert mixed_df.columns[3:] == [
        "key",
        "row",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert collect_row_counts(mixed_df.select("doc_id", "size", "copies")) == Counter(
        [
            (1, 0, 3),
            (2, 0, 3),
            (None, 2, 3),
            (3, 1, 3),
            (3, 1, 3),
            (4, 0, 0),
            (5, 300_000, 1),
        ]
        + [(6, 1, 0)]
    )
    copy_counts = Counter(
        row["doc_id"] for row in replicate_and_shuffle(mixed_df).collect()
    )
    assert copy_counts == {1: 3, 2: 3, None: 3, 3: 6, 5: 1}


def test_handles_empty_input_and_share_exceeding_all_caps(spark):
    assert mix_with_cyclic_weights(create_document_sizes_df(spark, [])).collect() == []
    documents_df = create_document_sizes_df(spark, [(1, "a", 2), (2, "b", 7)])
    assert get_totals_by_source(mix_with_cyclic_weights(documents_df, share=5)) == {
        "a": (6, 6),
        "b": (21, 21),
    }


def test_each_corpus_source_meets_its_target(spark, sample, event_log):
    rows = source_mix(spark, sample).collect()
    documents = read_stored_rows(sample, "documents", "doc_id", "text")
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in documents
    }
    assert sorted(row[:2] for row in rows) == sorted(sizes.items())
    targets = {row["source"]: row["target"] for row in rows}
    totals = Counter()
    for row in rows:
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        totals[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_doc_sizes = [row["size"] for row in rows if row["source"] == source]
        reachable = {round(target) // sum(source_doc_sizes) * sum(source_doc_sizes)}
        for size in source_doc_sizes:
            reachable |= {total + size for total in reachable}
        assert abs(totals[source] - round(target)) == min(
            abs(n - round(target)) for n in reachable
        )
    assert_plans_scale(event_log.plans())
