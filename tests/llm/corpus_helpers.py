"""Synthetic text generators and brute-force reference implementations shared across tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nichescout.sources.literals import create_dataframe


def generate_words(seed, n_words, n_different=50_000):
    """Generate random alphabetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioukmnrt")
    return [
        f"{rng.randrange(n_different):05d}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, n_different=50_000):
    return " ".join(generate_words(seed, n_words, n_different))


def create_documents_df(spark, texts, *extra_cols):
    """Build a DataFrame from texts or `(doc_id, text)` pairs.

    `extra_cols` adds columns whose names collide with an operator's internal columns.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string"), *extra_cols
    )


def with_conflicting_columns(df, *names):
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_row_counts(df):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def read_stored_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_equals_sql(result, sql, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert collect_row_counts(result) == Counter(expected.fetchall())
