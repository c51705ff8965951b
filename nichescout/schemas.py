"""Explicit schemas for all tables and feeds. Only the CSV repair uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping

# Catalogue tables, with `games` listed before the tables that reference it.
STORED_TABLES = {
    "games": {
        "app_id": "bigint",
        "name": "string",
        "release_date": "date",
        "is_indie": "boolean",
        "is_free": "boolean",
        "price_usd": "double",
        "metacritic_score": "int",
        "short_description": "string",
        "collected_at": "timestamp",
    },
    "game_financials": {
        "app_id": "bigint",
        "owners_min": "bigint",
        "owners_max": "bigint",
        "average_playtime": "int",
        "median_playtime": "int",
        "peak_ccu": "int",
    },
    "game_reviews": {
        "app_id": "bigint",
        "total_reviews": "int",
        "positive_reviews": "int",
        "negative_reviews": "int",
        "positive_pct": "double",
        "review_score_desc": "string",
    },
    "game_tags": {"app_id": "bigint", "tag": "string"},
    "game_metadata": {
        "app_id": "bigint",
        "developer": "string",
        "publisher": "string",
        "engine": "string",
        "genres": "array<string>",
        "themes": "array<string>",
        "game_modes": "array<string>",
        "igdb_id": "bigint",
    },
    "ccu_snapshots": {"app_id": "bigint", "ccu": "int", "collected_at": "timestamp"},
}

# Primary key columns of each stored table.
TABLE_KEYS = {
    "games": ("app_id",),
    "game_financials": ("app_id",),
    "game_reviews": ("app_id",),
    "game_tags": ("app_id", "tag"),
    "game_metadata": ("app_id",),
    "ccu_snapshots": ("app_id", "ccu", "collected_at"),
}

# Tables computed by the jobs and stored alongside the catalogue.
DERIVED_TABLES = {
    "opportunity_scores": {
        "app_id": "bigint",
        "name": "string",
        "release_date": "date",
        "is_indie": "boolean",
        "is_free": "boolean",
        "price_usd": "double",
        "owners_min": "bigint",
        "total_reviews": "int",
        "positive_pct": "double",
        "revenue_estimate": "double",
        "revenue_per_review": "double",
        "ccu_to_owners_ratio": "double",
        "complexity_score": "double",
        "opportunity_score": "double",
        "rank": "bigint",
        "collected_at": "timestamp",
    },
    "price_history": {
        "app_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "price_usd": "double",
        "previous_price": "double",
        "n_observations": "bigint",
    },
    "daily_activity": {
        "reading_day": "date",
        "n_readings": "bigint",
        "games_sketch": "binary",
    },
    "players_hourly": {
        "app_id": "bigint",
        "hour_start": "timestamp",
        "n_readings": "bigint",
        "min_ccu": "int",
        "max_ccu": "int",
        "avg_ccu": "double",
    },
    "players_live": {
        "app_id": "bigint",
        "latest_ccu": "int",
        "latest_at": "timestamp",
        "record_ccu": "int",
        "record_at": "timestamp",
        "live_ratio": "double",
    },
    "poll_failure_spans": {
        "app_id": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "n_events": "bigint",
    },
    "poll_outages": {
        "app_id": "bigint",
        "first_failure_at": "timestamp",
        "last_failure_at": "timestamp",
        "n_failures": "bigint",
    },
    "tag_audience": {
        "tag": "string",
        "reading_day": "date",
        "n_games": "bigint",
        "audience": "bigint",
    },
}

# Name and data type of each feed's request key column.
FEED_REQUESTS = {
    "catalog_responses": ("request_key", "string"),
    "store_responses": ("request_key", "string"),
    "ownership_responses": ("app_id", "bigint"),
    "review_responses": ("app_id", "bigint"),
    "player_responses": ("app_id", "bigint"),
    "metadata_responses": ("request_key", "string"),
}

FEEDS = {
    name: {
        "response_id": "bigint",
        key_column: dtype,
        "fetched_at": "timestamp",
        "body": "string",
    }
    for name, (key_column, dtype) in FEED_REQUESTS.items()
}

# Columns that order responses from earliest to latest; `response_id` alone is not chronological.
RESPONSE_VERSION_COLUMNS = {"fetched_at": "timestamp", "response_id": "bigint"}
RESPONSE_ORDER = tuple(RESPONSE_VERSION_COLUMNS)

COLUMNS = STORED_TABLES | DERIVED_TABLES | FEEDS


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def get_array_columns(table: str) -> list[str]:
    """Return the names of a table's array columns, or an empty list for an unknown table."""
    return [
        name
        for name, dtype in COLUMNS.get(table, {}).items()
        if dtype.startswith("array")
    ]
