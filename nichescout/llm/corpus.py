"""Reader and column helpers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings. The cast handles all-null columns stored without a type."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic third of the documents as the holdout set for model evaluation."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
