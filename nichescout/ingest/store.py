"""Parse store responses into typed rows and upsert them into `games`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.concurrency import run_concurrently
from nichescout.functions.json_fields import Json, object_map
from nichescout.functions.numbers import finite_or_null
from nichescout.ingest.discovery import discover_apps
from nichescout.operators.merges import latest_per_key, drop_stale_rows, replace_by_key
from nichescout.schemas import RESPONSE_ORDER, RESPONSE_VERSION_COLUMNS
from nichescout.sources.deliveries import read_next_batch
from nichescout.sources.feeds import decode, read_feed
from nichescout.sources.payloads import STORE_ENTRY_FIELDS
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import TableFolder

log = logging.getLogger(__name__)

# Supported release date formats ('21 Aug, 2023', 'Aug 21, 2023', '2023') as `(regex, date_format)`.
RELEASE_DATE_FORMATS = (
    (r"^\d\d? [A-Za-z]{3}, \d{4}$", "d MMM, yyyy"),
    (r"^[A-Za-z]{3} \d\d?, \d{4}$", "MMM d, yyyy"),
    (r"^\d{4}$", "yyyy"),
)


def load_games(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Upsert newly landed store responses for discovered apps and return the outcome counts.

    A late-arriving response does not overwrite data from a more recent one.
    """
    tables = TableFolder(spark, target, seed=source)
    batch = read_next_batch(tables, source, "store_responses", "games")
    apps = discover_apps(read_feed(spark, source, "catalog_responses"))
    requests = materialize(build_store_requests(apps, batch.answers))

    def write_games() -> None:
        games = tables.read("games", extra=RESPONSE_VERSION_COLUMNS)
        latest = get_latest_games(requests)
        if batch.n_before:
            latest = materialize(
                drop_stale_rows(games, latest, "app_id", RESPONSE_ORDER)
            )
        if batch.n_files or not tables.has("games"):
            tables.replace("games", _upsert_latest(games, latest), batch.receipt)

    _, outcomes = run_concurrently(
        spark, [write_games, lambda: count_ingest_outcomes(requests).first().asDict()]
    )
    log.info("Store load: %s", outcomes)
    return outcomes


def upsert_games(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert the latest response per game, overwriting the whole row. No game is deleted."""
    return _upsert_latest(games, materialize(get_latest_games(requests)))


def nullify_non_finite_prices(games: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return games.withColumn("price_usd", finite_or_null("price_usd"))


def get_latest_games(requests: DataFrame) -> DataFrame:
    """Return the latest response per `app_id`. Several request keys can map to the same game."""
    latest = latest_per_key(
        requests.filter(F.isnotnull("app_id")), ["app_id"], RESPONSE_ORDER
    )
    return latest.withColumn("collected_at", F.col("fetched_at"))


def read_store_requests(spark: SparkSession, source: str) -> DataFrame:
    """Run `build_store_requests` over all catalogue pages and store responses in `source`."""
    apps = discover_apps(read_feed(spark, source, "catalog_responses"))
    return build_store_requests(apps, read_feed(spark, source, "store_responses"))


def build_store_requests(apps: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join the discovered apps to their latest store responses.

    An app gets one row with the latest response for each game its responses describe, one with a
    null `app_id` if any response describes no game, and one with a null `is_answered` if it has no
    response. Responses are deduplicated before the join to avoid skew from often-requested apps.
    """
    latest_responses = latest_per_key(
        normalize_games(extract_store_entries(responses)),
        ["request_key", "app_id"],
        RESPONSE_ORDER,
    )
    request_keys = apps.select(F.col("app_id").cast("string").alias("request_key"))
    return request_keys.join(
        latest_responses.withColumn("is_answered", F.lit(True)), "request_key", "left"
    )


def count_ingest_outcomes(requests: DataFrame) -> DataFrame:
    """Return one row of app counts: `total`, `saved`, `ignored` and its subset `unanswered`."""
    counts_per_app = requests.groupBy("request_key").agg(
        F.count("app_id").alias("n_games"), F.count("is_answered").alias("n_answers")
    )
    return counts_per_app.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("n_games") > 0).alias("saved"),
        F.count_if(F.col("n_games") == 0).alias("ignored"),
        F.count_if(F.col("n_answers") == 0).alias("unanswered"),
    )


def parse_game_details(responses: DataFrame) -> DataFrame:
    """Parse the responses that describe a game into typed rows, keeping duplicates."""
    return normalize_games(extract_store_entries(responses)).filter(
        F.isnotnull("app_id")
    )


def extract_store_entries(responses: DataFrame) -> DataFrame:
    """Extract the entry for the requested id. `app_id` is null for failed or non-game entries."""
    entries = decode(responses, STORE_ENTRY_FIELDS, within=_get_requested_entry)
    is_game = F.col("success") & (F.col("app_type") == "game")
    return entries.withColumn("app_id", F.when(is_game, F.col("app_id")))


def normalize_games(entries: DataFrame) -> DataFrame:
    """Parse release dates, convert cents to dollars and derive the indie flag from labels."""
    labels = F.transform(F.concat("categories", "genres"), F.lower)
    single_spaced = F.regexp_replace("release_text", r"(?U)\s+", " ")
    return entries.withColumn("release_text", single_spaced).select(
        "response_id",
        "request_key",
        "fetched_at",
        "app_id",
        "name",
        _parse_release_date(F.col("release_text")).alias("release_date"),
        (F.array_position(labels, "indie") > 0).alias("is_indie"),
        "is_free",
        (F.col("price_cents") / 100).alias("price_usd"),
        "metacritic_score",
        "short_description",
    )


def _upsert_latest(games: DataFrame, latest: DataFrame) -> DataFrame:
    return replace_by_key(nullify_non_finite_prices(games), latest, ["app_id"])


def _get_requested_entry(body: Json) -> Json:
    return Json(F.try_element_at(object_map("$")(body), F.col("request_key")))


def _parse_release_date(text: Column) -> Column:
    date = F.when(text.endswith("0000"), F.lit(None))
    for regex, date_format in RELEASE_DATE_FORMATS:
        date = date.when(text.rlike(regex), F.try_to_date(text, date_format))
    return date
