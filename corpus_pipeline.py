"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return only the columns
of the `documents` table. Null and empty texts pass every filter and are packed as a single EOS
token, a null source is mixed like any other, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from nichescout.llm.minhash import drop_near_duplicates
from nichescout.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    replicate_and_shuffle,
    word_count,
)
from nichescout.llm.packing import pack_documents
from nichescout.llm.pseudonyms import pseudonymise, get_secret_key
from nichescout.llm.queries import SOURCE_WEIGHTS, corpus_toxicity_model
from nichescout.llm.toxicity import drop_toxic
from nichescout.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), corpus_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII with the session's secret key and recompute `n_chars` for changed texts."""
    pseudonymised = pseudonymise(docs.select(*DOCUMENT_COLUMNS), get_secret_key(spark))
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each, in random order."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count())
    return replicate_and_shuffle(mixed.select(*DOCUMENT_COLUMNS, "copies")).drop(
        "copies"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids, in the mixing stage's order."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch space."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
