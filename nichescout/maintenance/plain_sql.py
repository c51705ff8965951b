"""DuckDB reference queries that the tests compare the Spark maintenance jobs against."""

from __future__ import annotations

from nichescout.schemas import STORED_TABLES, TABLE_KEYS

_COLUMNS = [
    (table, column, dtype)
    for table, columns in STORED_TABLES.items()
    for column, dtype in columns.items()
]

NUMERIC_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(value) AS n_missing,
           min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (abs(value) > 2147483647) AS n_out_of_range
    FROM (SELECT {column}::DOUBLE AS raw, CASE WHEN NOT isnan(raw) THEN raw END AS value
          FROM {table})
    """ for table, column, dtype in _COLUMNS if dtype in ("int", "bigint", "double"))

_CHECKS = [
    *(
        (table, "orphan", "app_id NOT IN (SELECT app_id FROM games)")
        for table in STORED_TABLES
        if table != "games"
    ),
    ("games", "price_invalid", "NOT isfinite(price_usd) OR price_usd < 0"),
    ("game_financials", "owners_reversed", "owners_min > owners_max"),
    (
        "game_financials",
        "playtime_negative",
        "average_playtime < 0 OR median_playtime < 0",
    ),
    (
        "game_reviews",
        "counts_disagree",
        "positive_reviews::BIGINT + negative_reviews <> total_reviews",
    ),
    (
        "ccu_snapshots",
        "reading_conflict",
        """EXISTS (SELECT 1 FROM ccu_snapshots AS other
                   WHERE other.app_id = checked.app_id AND other.collected_at = checked.collected_at
                     AND other.ccu <> checked.ccu)""",
    ),
]

INTEGRITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name,
           (SELECT count(*) FROM {table}) AS n_checked, count(*) AS n_failed
    FROM {table} AS checked WHERE {failure_condition}
    """ for table, check, failure_condition in _CHECKS)


def _export_expression(column: str, dtype: str) -> str:
    if dtype == "double":
        return f"CASE WHEN isfinite({column}) THEN {column} END"
    return f"nullif({column}, '')" if dtype == "string" else column


TABLES_CSV_EXPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(value) AS n_empty, count(DISTINCT value) AS n_distinct
    FROM (SELECT {_export_expression(column, dtype)} AS value FROM {table})
    """ for table, column, dtype in _COLUMNS)

TABLES_MIGRATE = " UNION ALL ".join(f"""
    SELECT run, '{table}' AS table_name, source_rows,
           CASE WHEN run = 1 THEN target_rows ELSE 0 END AS inserted,
           accepted - inserted AS existing, source_rows - accepted AS rejected, target_rows
    FROM (
        SELECT unnest([1, 2]) AS run, (SELECT count(*) FROM {table}) AS source_rows,
               count(*) AS accepted, count(DISTINCT row({", ".join(keys)})) AS target_rows
        FROM {table}
        WHERE app_id >= -9223372036854775807 AND app_id IN (SELECT app_id FROM games)
    )
    """ for table, keys in TABLE_KEYS.items())
