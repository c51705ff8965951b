"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from nichescout.llm import minhash
from nichescout.llm.links import binomial_lower_bound
from nichescout.llm.minhash import (
    TextSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from nichescout.llm.plain_sql import TEXT_DUPLICATES
from nichescout.llm.queries import text_duplicates
from nichescout.operators import skew
from tests.event_log import assert_plans_scale
from tests.llm.corpus_helpers import (
    ascii_lower,
    assert_equals_sql,
    create_documents_df,
    generate_text,
    generate_words,
    connected_component_labels,
    collect_row_counts,
)


def brute_force_duplicate_groups(rows, shingle_size):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and left
        and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = connected_component_labels(dict(rows), edges)
    return Counter(
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(words, seed, n_edits):
    words = list(words)
    for index, prefix in zip(
        random.Random(seed).sample(range(len(words)), n_edits), "uvwxyz" * 9
    ):
        words[index] = f"{prefix}{seed}"
    return " ".join(words)


def test_text_duplicates_matches_reference_sql(spark, sample, event_log):
    assert_equals_sql(text_duplicates(spark, sample), TEXT_DUPLICATES, sample)
    assert_plans_scale(event_log.plans())


@pytest.mark.parametrize("width", [2, 5])
def test_finds_all_duplicates_across_small_blocks(
    spark, many_partitions, monkeypatch, width
):
    monkeypatch.setattr(minhash, "_SCREENED_LIST", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    boilerplate = generate_text("passage", 100)
    chain_words = generate_words("chain", 400)
    texts = [
        *(
            apply_random_edits(generate_words("family", 120), seed, seed % 9)
            for seed in range(70)
        ),
        *(
            f"{boilerplate} {generate_text(n // 2, 8 + n // 2)} end{n}"
            for n in range(80)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(generate_text(seed, 1 + seed % 7, n_different=3) for seed in range(80)),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), TextSimilarity(width), block_texts=12
    )
    assert collect_row_counts(groups_df) == brute_force_duplicate_groups(
        list(enumerate(texts)), width
    )


def test_handles_edge_case_rows_and_exact_similarity_threshold(spark):
    long_doc_words = generate_words("long", 200_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "",
        "Word",
        "word\n",
        "É",
        "é",
        "a b",
        "a b",
        "a\x0bb",
    ]
    texts += ["1 2 3 4 5", "1 2 3 4 5 6", "p q r s", "p q r s t"]
    texts += [" ".join(long_doc_words), apply_random_edits(long_doc_words, 1, 50)]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (None, None),
        (9, "a b"),
        (-(2**62), "WORD"),
    ]
    documents_df = create_documents_df(
        spark, rows, "row", "value", "hub", "kept", "component_id"
    )
    actual = collect_row_counts(
        find_near_duplicate_groups(documents_df, TextSimilarity(2))
    )
    assert actual == brute_force_duplicate_groups(rows, 2)
    assert (
        actual[12, 5, 11, False]
        and actual[14, 4, 14, True]
        and actual[9, 1, 9, True] == 2
    )


def test_large_duplicate_group_is_distributed_across_tasks(
    spark, many_partitions, event_log
):
    words = generate_words("original", 60)
    texts = [apply_random_edits(words, seed, 1) for seed in range(3000)]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), TextSimilarity(2), block_texts=100
    )
    assert {row["component_id"] for row in groups_df.collect()} == {0}
    assert event_log.most_rows_in_a_task() < len(texts) * len(words) / 4


def test_texts_that_share_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    boilerplate = generate_text("passage", 100)
    texts = [
        f"{boilerplate} {generate_text(n, 15 + n % 20, 10**9)}" for n in range(600)
    ]
    texts += [f"{texts[7]} again", f"{texts[99]} once more"]
    original_compare = minhash._compare
    row_counts = []

    def compare_spy(tiled_df, similarity):
        compared_df = original_compare(tiled_df, similarity)
        row_counts.append(compared_df.count())
        return compared_df

    monkeypatch.setattr(minhash, "_compare", compare_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), block_texts=10
    )
    assert collect_row_counts(groups_df) == brute_force_duplicate_groups(
        list(enumerate(texts)), 5
    )
    assert groups_df.filter("NOT kept").count() == 2 and sum(row_counts) < 3 * len(
        texts
    )


def test_keeps_one_document_per_duplicate_group(spark):
    words = generate_words("original", 200)
    rows = [
        (3, " ".join(words)),
        (2, apply_random_edits(words, 0, 1)),
        (7, "other"),
        (7, "other"),
    ]
    rows += [(None, "other"), (8, None), (9, None)]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, "kept", "n_rows")
    )
    expected = [rows[1], (7, "other"), (None, "other"), (8, None), (9, None)]
    assert collect_row_counts(deduplicated_df) == Counter(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input_produces_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_binomial_lower_bound_matches_tail_probabilities():
    assert [
        binomial_lower_bound(10, 0.5, misses / 1024) for misses in (0.9, 1, 10, 11)
    ] == [0, 1, 1, 2]
    assert binomial_lower_bound(10, 1.0, 1e-9) == 10
