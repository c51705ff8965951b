"""Tests for column edge cases: all-null columns and extra columns with problematic names."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nichescout.llm import queries
from nichescout.llm.__main__ import QUERIES
from nichescout.llm.corpus import DOCUMENT_COLUMNS
from nichescout.llm.minhash import drop_near_duplicates
from nichescout.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    replicate_and_shuffle,
    word_count,
)
from nichescout.llm.pseudonyms import pseudonymise
from nichescout.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.corpus_helpers import create_documents_df


@pytest.fixture(scope="module")
def only_nulls(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("nulls")
    tables = {
        "documents": DOCUMENT_COLUMNS,
        "labels": ["doc_id", "toxic"],
        "pages": ["page_id", "url", "html"],
        "embeddings": ["vec_id", "embedding"],
    }
    column_types = {"embedding": pa.list_(pa.float32())}
    for name, columns in tables.items():
        null_columns = {
            column: pa.nulls(3, column_types.get(column)) for column in columns
        }
        pq.write_table(pa.table(null_columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_all_null_input_produces_expected_row_count(spark, only_nulls, query):
    expect_empty = query in (queries.nearest_vectors, corpus_pipeline.run)
    assert len(query(spark, only_nulls).collect()) == (0 if expect_empty else 3)


def test_extra_columns_of_any_name_and_type_pass_through(spark):
    documents_df = create_documents_df(
        spark, ["one two"], "source", "a.b", "c `d`", "_salt", "draw", "copy"
    )
    documents_df = documents_df.withColumn("map", F.create_map(F.lit("key"), F.lit(1)))
    filtered_df = drop_near_duplicates(
        drop_toxic(documents_df, ToxicityModel({}, 0.0, 0.0))
    )
    pseudonymized_df = pseudonymise(filtered_df, "made up for the test")
    mixed_df = replicate_and_shuffle(
        mix_sources(
            pseudonymized_df, assign_cyclic_weights(pseudonymized_df, [1]), word_count()
        )
    )
    assert mixed_df.first().asDict().items() >= documents_df.first().asDict().items()
