"""The pipeline stage by stage. The planted abuse and personal data are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from nichescout.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import materialize
from tests.event_log import assert_plans_scale
from tests.llm.corpus_helpers import generate_text

CLEAN_TEXT = generate_text("clean", 200)
INJECTED_DOCUMENTS = {
    5001: CLEAN_TEXT,
    5002: CLEAN_TEXT,
    5003: f"{CLEAN_TEXT} and a little more",
    5004: f"{generate_text('toxic', 50)} stupid idiot, pathetic loser",
    5005: f"{generate_text('private', 50)} call +1 (202) 555-0142",
    5006: None,
    5007: "",
    None: generate_text("no id", 30),
}


def test_each_stage_processes_previous_stage_output(spark, sample, event_log):
    corpus_df = read_corpus(spark, sample, "documents")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*INJECTED_DOCUMENTS.items(), (5001, CLEAN_TEXT)]
    ]
    injected_df = create_dataframe(spark, rows, corpus_df.schema.toDDL())
    documents_df = corpus_df.union(injected_df).withColumn("copies", F.lit("extra"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, sample))
        stage_outputs.append(documents_df)
    assert [df.dtypes for df in stage_outputs[:-1]] == [
        corpus_df[DOCUMENT_COLUMNS].dtypes
    ] * 4
    non_toxic, deduplicated, pseudonymized, mixed, pieces = (
        df.collect() for df in stage_outputs
    )

    def count_injected_ids(rows):
        return Counter(row["doc_id"] for row in rows if row["source"] is None)

    assert count_injected_ids(non_toxic) == Counter(
        [5001, 5001, 5002, 5003, 5005, 5006, 5007, None]
    )
    assert count_injected_ids(deduplicated) == Counter([5001, 5005, 5006, 5007, None])
    assert (
        set(deduplicated) < set(non_toxic)
        and len(pseudonymized) == len(deduplicated) > 0.7 * corpus_df.count()
    )
    texts = {row["doc_id"]: row["text"] for row in pseudonymized}
    assert "555-0142" not in texts[5005] and texts[5001] == CLEAN_TEXT
    assert set(mixed) < set(pseudonymized) and set(Counter(mixed).values()) == {1, 2, 3}

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"], piece["doc_tokens"]] += piece["length"]
    copy_counts = {
        doc_id: total / doc_tokens
        for (doc_id, doc_tokens), total in token_counts.items()
    }
    assert copy_counts == Counter(row["doc_id"] for row in mixed)
    assert_plans_scale(event_log.plans())


def test_empty_corpus_produces_no_sequences(spark, small_sample, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, small_sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
