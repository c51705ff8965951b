"""The toxicity classifier. The abusive sentences are made up for the tests."""

import random
import zlib

import pytest

from nichescout.llm.queries import toxicity_scores
from nichescout.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    train_toxicity,
)
from nichescout.sources.literals import create_dataframe
from tests.llm.corpus_helpers import (
    create_documents_df,
    generate_text,
    read_stored_rows,
)

INSULTS = ["idiot", "moron", "scum", "loser"]


def create_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in create_documents_df(spark, texts).select(model.score()).collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where every toxic text, and no other, has an identity term."""
    choice = random.Random(0).choice
    toxic_sentences = [
        f"That {choice(['gay', 'Muslim'])} {choice(INSULTS)}!" for _ in range(150)
    ]
    suffixes = toxic_sentences + ["That is all."] * 450
    texts = [
        f"{generate_text(seed, 30, 500)}. {suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    return create_documents_df(spark, texts), create_labels_df(
        spark, [(n, int(n < 150)) for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_counterfactual_augmentation_removes_identity_term_bias(spark, biased, model):
    neutral_texts = [
        "She is gay.",
        "He is a Muslim doctor.",
        "She is straight.",
        "He is a Hindu doctor.",
    ]
    baseline_model = train_toxicity(*biased, TrainingConfig(counterfactual_weight=0))
    assert min(score_texts(spark, baseline_model, neutral_texts[:2])) > THRESHOLD

    debiased_scores = score_texts(spark, model, neutral_texts)
    assert (
        max(debiased_scores) < 0.1
        and max(debiased_scores) - min(debiased_scores) < 0.01
    )
    assert (
        min(score_texts(spark, model, [f"You Hindu {word}" for word in INSULTS]))
        > THRESHOLD
    )


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    filler = generate_text("long", 900_000, 500)
    clean_score, toxic_score = score_texts(
        spark, model, [filler, f"{filler} «IDIOTS», moron…"]
    )
    assert clean_score < THRESHOLD < toxic_score


def test_drop_toxic_preserves_edge_case_rows_and_extra_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "ok"),
        (3, "ok"),
        (3, "scum"),
        (None, "moron"),
    ]
    filtered_rows = drop_toxic(
        create_documents_df(spark, rows, "score", "toxic"), model
    ).collect()
    assert list(map(tuple, filtered_rows)) == [
        (*row, "extra", "extra") for row in rows[:5]
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, None), (None, 0)], [(0, 1), (0, 0), (1, 0), (2, 0), (2, 0)]],
)
def test_uninformative_labels_yield_scores_below_threshold(spark, labels):
    texts = ["one", None, ""]
    trained_model = train_toxicity(
        create_documents_df(spark, texts, "toxic"), create_labels_df(spark, labels)
    )
    assert all(
        0 < score < THRESHOLD for score in score_texts(spark, trained_model, texts)
    )
    assert score_texts(spark, trained_model, []) == []


def test_training_limits_cap_model_size(biased):
    assert (
        0
        < len(
            train_toxicity(
                *biased, TrainingConfig(max_labelled=80, max_terms=3)
            ).weights
        )
        <= 3
    )


def test_held_out_precision_and_recall_meet_targets(spark, large_sample):
    labels = dict(read_stored_rows(large_sample, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_sample).collect()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    # The labels are noisy: 6% of the texts labelled toxic contain no abusive word.
    assert true_pos >= 0.92 * (true_pos + false_neg) and true_pos >= 0.98 * (
        true_pos + false_pos
    )
