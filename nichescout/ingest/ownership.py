"""Load the ownership feed: owner ranges and playtimes to `game_financials`, tags to `game_tags`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import filter_by_games
from nichescout.concurrency import run_concurrently
from nichescout.operators.merges import (
    count_outcomes,
    latest_per_key,
    filter_new_keys,
    drop_stale_rows,
    replace_by_key,
    upsert,
)
from nichescout.schemas import RESPONSE_ORDER, RESPONSE_VERSION_COLUMNS
from nichescout.sources.deliveries import read_next_batch
from nichescout.sources.feeds import decode, read_feed
from nichescout.sources.payloads import OWNERSHIP_RESPONSE_FIELDS
from nichescout.sources.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
)
from nichescout.sources.tables import TableFolder

log = logging.getLogger(__name__)

METRIC_COLUMNS = (
    "owners_min",
    "owners_max",
    "average_playtime",
    "median_playtime",
    "peak_ccu",
)

# Audit column in which `refresh_financials` records each row's upsert outcome.
REFRESH_OUTCOME = {"outcome": "string"}

_OWNER_RANGE_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\.\.\s*([+-]?[0-9]+)\s*(?:\.\.|\z)"


def load_ownership(
    spark: SparkSession, source: str, target: str, provisional: bool = False
) -> dict[str, int]:
    """Load new responses, inserting missing financials and replacing older tag sets."""
    tables = TableFolder(spark, target, seed=source)
    table_names = "game_financials", "game_tags"
    feed_batch = read_next_batch(
        tables, source, "ownership_responses", *table_names, provisional=provisional
    )
    batch, counts = materialize_with_metrics(
        build_ownership_batch(feed_batch.answers, tables.read("games")),
        {"tag_sets_replaced": F.count("tags")},
    )

    def write_financials() -> int:
        new_financials = get_new_financials(tables.read("game_financials"), batch)
        return tables.append(
            "game_financials", new_financials, receipt=feed_batch.receipt
        )

    def write_tags() -> None:
        existing_tags = tables.read("game_tags", extra=RESPONSE_VERSION_COLUMNS)
        updates = batch
        if feed_batch.n_before:
            updates = materialize(
                drop_stale_rows(existing_tags, batch, "app_id", RESPONSE_ORDER)
            )
        if feed_batch.n_files or not tables.has("game_tags"):
            tables.replace(
                "game_tags",
                replace_tag_sets(existing_tags, updates),
                feed_batch.receipt,
            )

    n_added, _ = run_concurrently(spark, [write_financials, write_tags])
    counts = {"financials_added": n_added, **counts}
    log.info("Ownership load: %s", counts)
    return counts


def refresh_financials(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Upsert financials from each game's latest response; the regular load only inserts them.

    Returns the 'inserted', 'updated' and 'unchanged' row counts.
    """
    tables = TableFolder(spark, target, seed=source)
    responses = parse_ownership_responses(
        read_feed(spark, source, "ownership_responses")
    ).drop("tags")
    latest = filter_by_games(
        latest_per_key(responses, ["app_id"], RESPONSE_ORDER), tables.read("games")
    )
    refreshed, observation = observe_metrics(
        upsert(tables.read("game_financials"), latest, ["app_id"], outcome="outcome"),
        count_outcomes("outcome"),
    )
    tables.replace("game_financials", refreshed)
    log.info("Financials refresh: %s", observation.get)
    return observation.get


def build_ownership_batch(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Return each known game's earliest metrics, and its latest `tags` with their response version."""
    sort_key = F.struct(*RESPONSE_ORDER)
    versioned_tags = F.struct("tags", *RESPONSE_ORDER)
    aggregated = (
        parse_ownership_responses(responses)
        .groupBy("app_id")
        .agg(
            F.min_by(F.struct(*METRIC_COLUMNS), sort_key).alias("figures"),
            F.max_by(versioned_tags, F.when(F.isnotnull("tags"), sort_key)).alias(
                "latest"
            ),
        )
    )
    return filter_by_games(aggregated, games).select("app_id", "figures.*", "latest.*")


def get_new_financials(financials: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch rows for games not yet in `game_financials` (first write wins)."""
    return filter_new_keys(financials, batch, ["app_id"]).select(
        "app_id", *METRIC_COLUMNS
    )


def replace_tag_sets(tags: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace each game's full tag set. Games with no tags in the batch keep their existing ones."""
    return replace_by_key(tags, explode_tags(batch), ["app_id"])


def explode_tags(responses: DataFrame) -> DataFrame:
    """Return one row per game and tag, with the response's version columns."""
    return responses.select("app_id", F.explode("tags").alias("tag"), *RESPONSE_ORDER)


def parse_ownership_responses(responses: DataFrame) -> DataFrame:
    """Parse each non-empty response into a typed row. `tags` is null if there are none.

    Owner ranges look like '20,000 .. 50,000'. If either bound is not an integer, both are null.
    """

    def parse_bound(group_index: int) -> Column:
        matches = F.regexp_extract_all(
            F.replace("owners", F.lit(",")), F.lit(_OWNER_RANGE_PATTERN), group_index
        )
        return F.get(matches, 0).try_cast("bigint")

    decoded = decode(responses, OWNERSHIP_RESPONSE_FIELDS).filter("has_content")
    return decoded.withColumns({"low": parse_bound(1), "high": parse_bound(2)}).select(
        "app_id",
        *RESPONSE_ORDER,
        F.when(F.isnotnull("high"), F.col("low")).alias("owners_min"),
        F.when(F.isnotnull("low"), F.col("high")).alias("owners_max"),
        "average_playtime",
        "median_playtime",
        "peak_ccu",
        F.when(F.size("tags") > 0, F.col("tags")).alias("tags"),
    )
