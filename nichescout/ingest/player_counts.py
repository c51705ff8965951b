"""Ingest concurrent player counts from poll responses into the `ccu_snapshots` time series."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.functions.instants import utc_date
from nichescout.operators.skew import find_hot_keys, salted_join
from nichescout.schemas import RESPONSE_ORDER
from nichescout.sources.deliveries import read_next_batch
from nichescout.sources.feeds import decode
from nichescout.sources.payloads import PLAYER_RESPONSE_FIELDS, PLAYER_RESPONSE_PATTERN
from nichescout.sources.tables import TableFolder

log = logging.getLogger(__name__)

# Lineage of an appended row: its source response and the number of files loaded before its batch.
SNAPSHOT_LINEAGE_COLUMNS = {"response_id": "bigint", "n_files_before": "int"}


def load_player_counts(
    spark: SparkSession, source: str, target: str, provisional: bool = False
) -> dict[str, int]:
    """Append newly landed player counts for known games, partitioned by day.

    Redelivered responses are not deduplicated. The existing table is read only after a
    provisional load, to exclude the rows that load already appended.
    """
    tables = TableFolder(spark, target, seed=source)
    batch = read_next_batch(
        tables, source, "player_responses", "ccu_snapshots", provisional=provisional
    )
    batch_snapshots = snapshots(
        batch.answers, tables.read("games"), find_hot_keys(batch.answers, "app_id")
    )
    new_rows = batch_snapshots.withColumn("n_files_before", F.lit(batch.n_before))
    if batch.is_repeated:
        existing = tables.read("ccu_snapshots", extra=SNAPSHOT_LINEAGE_COLUMNS)
        new_rows = new_rows.exceptAll(
            existing.filter(F.col("n_files_before") == batch.n_before)
        )

    day = utc_date("collected_at")
    n_added = tables.append("ccu_snapshots", new_rows, receipt=batch.receipt, day=day)
    log.info("Appended %d player counts", n_added)
    return {"readings_added": n_added}


def snapshots(
    responses: DataFrame, games: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Return one snapshot row per successful poll of a known game.

    Every row is kept, so frequently polled games cannot be pre-aggregated before the join.
    Skew is handled by salting `hot_keys` instead.
    """
    game_ids = games.select("app_id")
    matched = salted_join(
        readings(responses), game_ids, "app_id", spread_by="response_id", hot=hot_keys
    )
    return matched.select(
        "app_id", "ccu", F.col("fetched_at").alias("collected_at"), "response_id"
    )


def readings(responses: DataFrame) -> DataFrame:
    """Return the successful polls, including those with a player count of 0."""
    return polls(responses).filter(F.isnotnull("ccu"))


def polls(responses: DataFrame) -> DataFrame:
    """Parse the player count `ccu` from every response. It is null if the poll failed."""
    regex_count = F.get(
        F.regexp_extract_all("body", F.lit(PLAYER_RESPONSE_PATTERN)), 0
    ).cast("int")
    preparsed = responses.withColumn("usual_count", regex_count).withColumn(
        "body", F.when(F.isnull("usual_count"), F.col("body"))
    )
    count = F.coalesce(
        "usual_count", F.when(F.col("result") == 1, F.col("player_count"))
    )
    return decode(preparsed, PLAYER_RESPONSE_FIELDS).select(
        "app_id", *RESPONSE_ORDER, count.alias("ccu")
    )
