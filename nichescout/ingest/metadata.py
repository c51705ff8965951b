"""Load companies, engine and genres into `game_metadata` from a second catalogue's name search."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.catalogue import find_unmatched_games
from nichescout.operators.merges import earliest_per_key
from nichescout.operators.skew import Lookup, salted_join
from nichescout.schemas import RESPONSE_ORDER, COLUMNS
from nichescout.sources.deliveries import read_next_batch
from nichescout.sources.feeds import decode
from nichescout.sources.payloads import METADATA_HIT_FIELDS
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import TableFolder

log = logging.getLogger(__name__)


def load_metadata(
    spark: SparkSession, source: str, target: str, provisional: bool = False
) -> dict[str, int]:
    """Append metadata for games that have none and whose name has a new search hit.

    Only responses for those names are parsed. A provisional load leaves all lookups pending,
    because names may be stale and rows written here are never updated.
    """
    tables = TableFolder(spark, target, seed=source)
    feed_batch = read_next_batch(
        tables, source, "metadata_responses", "game_metadata", provisional=provisional
    )
    unenriched_games = find_games_pending_enrichment(
        tables.read("games"), tables.read("game_metadata")
    )
    pending = materialize(unenriched_games.filter(F.lit(not provisional)))
    name_lookup = Lookup(
        pending.select(F.xxhash64("name").alias("name_hash")).distinct()
    )
    responses = feed_batch.answers.withColumn("name_hash", F.xxhash64("request_key"))
    hits = flatten_metadata_responses(
        name_lookup.join_to(responses, "name_hash", "left_semi", "response_id")
    )
    matched = match_games_by_name(pending, hits.drop("hit_name")).select(
        *COLUMNS["game_metadata"]
    )
    n_added = tables.append("game_metadata", matched, receipt=feed_batch.receipt)
    log.info("Added metadata of %d games", n_added)
    return {"metadata_added": n_added}


def find_games_pending_enrichment(games: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the id and name of each game that has no metadata yet."""
    return find_unmatched_games(games, metadata).select("app_id", "name")


def flatten_metadata_responses(responses: DataFrame) -> DataFrame:
    """Parse the first search hit of each response into a typed row, skipping those with no hits."""
    hits = decode(
        responses, METADATA_HIT_FIELDS, within=lambda body: body.at("$[0]")
    ).filter("is_hit")
    return hits.select(
        "request_key",
        *RESPONSE_ORDER,
        "hit_name",
        _last_company("developer"),
        _last_company("publisher"),
        "engine",
        "genres",
        "themes",
        "game_modes",
        "igdb_id",
    )


def match_games_by_name(games: DataFrame, hits: DataFrame) -> DataFrame:
    """Join each game to the earliest hit for its exact name. Games with the same name share a hit."""
    hits_by_name = hits.withColumnRenamed("request_key", "name")
    earliest_hits = earliest_per_key(hits_by_name, ["name"], RESPONSE_ORDER)
    return salted_join(games, earliest_hits, "name", spread_by="app_id")


def audit_name_matches(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the edit distance between game and hit names, after trimming and lowercasing.

    A hit is `suspect` (a likely mismatch) if its name is null or the distance exceeds half the
    length of the longer name.
    """
    hits = flatten_metadata_responses(responses).select(
        "request_key", *RESPONSE_ORDER, "hit_name"
    )
    game_name, hit_name = (F.lower(F.trim(column)) for column in ("name", "hit_name"))
    exceeds_threshold = 2 * F.col("edit_distance") > F.greatest(
        F.length(game_name), F.length(hit_name)
    )
    return (
        match_games_by_name(games, hits)
        .select(
            "app_id",
            "name",
            "hit_name",
            F.levenshtein(game_name, hit_name).alias("edit_distance"),
        )
        .withColumn("suspect", F.isnull("hit_name") | exceeds_threshold)
    )


def _last_company(role: str) -> Column:
    companies_with_role = F.filter("companies", lambda company: company[role])
    return F.try_element_at(companies_with_role, F.lit(-1))["name"].alias(role)
