"""Corpus operators with production settings, each taking a Spark session and a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.llm.capture_index import find_urls, write_index
from nichescout.llm.corpus import is_held_out, read_corpus
from nichescout.llm.license_texts import FAMILY_NAMES
from nichescout.llm.licenses import find_licenses
from nichescout.llm.minhash import TextSimilarity, find_near_duplicate_groups
from nichescout.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from nichescout.llm.packing import pack_documents
from nichescout.llm.projections import find_near_duplicate_vectors
from nichescout.llm.pseudonyms import pseudonymise, get_secret_key
from nichescout.llm.search import top_inner_products
from nichescout.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    generate_labelled_tokens,
    train_randomness_model,
)
from nichescout.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from nichescout.llm.warc import read_records, write_archives
from nichescout.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the held-out third."""
    labels = read_corpus(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and held-out flag."""
    score = corpus_toxicity_model(spark, folder).score()
    return (
        read_corpus(spark, folder, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.8 on two-word shingles."""
    documents = read_corpus(spark, folder, "documents")
    return find_near_duplicate_groups(documents, TextSimilarity(shingle_words=2))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus(spark, folder, "embeddings"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence labels, best score and positions of licence family names."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    name_matches = F.col("names")
    return (
        find_licenses(read_corpus(spark, folder, "documents"))
        .withColumn(
            "names",
            F.filter(matches, lambda match: match["template"] < len(FAMILY_NAMES)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size(name_matches).cast("long").alias("n_base"),
            F.array_min(name_matches["start"]).alias("first_word"),
            F.array_max(name_matches["start"]).alias("last_word"),
            join_labels(name_matches).alias("base_labels"),
            join_labels(matches).alias("labels"),
            F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and index all pages, then read them back via the index and return their metadata."""
    pages = read_corpus(spark, folder, "pages")
    archive_path = scratch_path(spark, "archive")
    write_index(write_archives(pages, archive_path), archive_path)
    return read_records(find_urls(pages, archive_path), archive_path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, and the number of replacements."""
    pseudonymised = pseudonymise(
        read_corpus(spark, folder, "documents"), get_secret_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = read_corpus(spark, folder, "documents")
    return find_secrets(
        documents, train_randomness_model(generate_labelled_tokens(documents))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a source mix the size of the corpus."""
    documents = read_corpus(spark, folder, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    mixed = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents in id order into 2,048-token sequences and return one row per chunk."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(read_corpus(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th id, quantising to steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_corpus(spark, folder, "embeddings")
    quantised = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(
        quantised.filter(F.col("vec_id") % 50 == 0), quantised, k=5
    )
