"""Read and parse raw API feeds, stored one row per response in `<folder>/<feed>.parquet`."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.functions.json_fields import Field, Json
from nichescout.schemas import FEEDS, to_ddl
from nichescout.sources import files

# Spark's parser ignores content after the first JSON value. To detect it, each body is parsed as
# the first element of an array and is valid only if this sentinel is the second. The sentinel is
# generated randomly per process, so a body cannot be crafted to contain it.
_END_SENTINEL = token_hex(12)

# Spark's parser rejects valid JSON that exceeds its limits on string, key or number length, or on
# nesting depth. The parsed variant also has a size limit.
_LONGEST_KEY = 50_000
_LONGEST_NUMBER = 1_000
_DEEPEST_NESTING = 1_000
_MAX_BODY_LENGTH = 16 * 2**20


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read all of a feed's responses from a single file or recursively from a folder."""
    path = f"{folder}/{feed}.parquet"
    return spark.read.schema(to_ddl(FEEDS[feed])).parquet(
        path, recursiveFileLookup=True
    )


def read_latest_files(
    spark: SparkSession, folder: str, feed: str, n_files: int = 16
) -> DataFrame:
    """Read the feed's last `n_files` files by name, as a sample for planning its partitioning."""
    paths = sorted(files.list_data_files(spark, f"{folder}/{feed}.parquet").values())
    return spark.read.schema(to_ddl(FEEDS[feed])).parquet(
        *paths[-n_files:], recursiveFileLookup=True
    )


def stream_feed(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream that processes each landed file once."""
    reader = spark.readStream.schema(to_ddl(FEEDS[feed]))
    # Files moved into the folder keep their modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces turn the path into a glob, which lets the file stream accept a single file too.
    return reader.parquet(f"{folder}/{{{feed}.parquet}}", recursiveFileLookup=True)


def decode(
    responses: DataFrame,
    payload_fields: Mapping[str, Field],
    within: Callable[[Json], Json] = lambda body: body,
) -> DataFrame:
    """Replace `body` with the payload fields, extracted from the JSON node selected by `within`.

    No rows are dropped. If a body is not exactly one valid JSON value, all its fields are treated
    as missing. Duplicate keys resolve to the last value; Spark supports this only through a session
    setting, which this function enables as a side effect.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope_columns = [name for name in responses.columns if name != "body"]
    framed = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_valid = F.try_variant_get("framed", "$[1]", "string") == _END_SENTINEL
    payload_root = within(Json(F.when(is_valid, F.col("framed")), "$[0]"))
    # The generator blocks predicate pushdown, which would reparse the body for each field filter.
    parsed_once = F.explode(F.array(payload_root.document))
    parsed = Json(F.col("document"), payload_root.path)
    fields = [extract(parsed).alias(name) for name, extract in payload_fields.items()]
    return (
        responses.select(*envelope_columns, framed.alias("framed"))
        .select(*envelope_columns, parsed_once.alias("document"))
        .select(*envelope_columns, *fields)
    )


def may_exceed_parser_limits(body_column: str = "body") -> Column:
    """Flag bodies that may exceed a parser limit, which `decode` could reject even if valid."""
    size = F.octet_length(body_column)
    long_token_pattern = (
        rf'(?<![\d.])[\d.]{{{_LONGEST_NUMBER}}}|"[^"]{{{_LONGEST_KEY},}}+"\s*:'
    )
    may_exceed_depth = F.regexp_count(body_column, F.lit(r"[\[{]")) >= _DEEPEST_NESTING
    may_exceed_limit = (
        (size >= _MAX_BODY_LENGTH)
        | may_exceed_depth
        | F.col(body_column).rlike(long_token_pattern)
    )
    return (size >= min(_LONGEST_NUMBER, _DEEPEST_NESTING)) & may_exceed_limit
