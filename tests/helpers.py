"""Helpers for building small test tables and comparing results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nichescout.schemas import COLUMNS, FEED_REQUESTS, FEEDS, STORED_TABLES

START_TIME = datetime(2026, 2, 2, tzinfo=UTC)

KNOWN_GAMES_BY_TAG = "game_tags JOIN games USING (app_id)"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(hours=0, **kwargs):
    """Return the timestamp at the given offset from the start of the test week."""
    return START_TIME + timedelta(hours=hours, **kwargs)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts or tuples of leading columns. Omitted values are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def answers(name, responses):
    """Build feed rows from `(response_id, request, hour, body)`, JSON-encoding non-text bodies."""
    request_column = FEED_REQUESTS[name][0]
    return [
        {
            "response_id": response_id,
            request_column: request,
            "fetched_at": hour if isinstance(hour, datetime) else at(hour),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for response_id, request, hour, body in responses
    ]


def feed(spark, name, responses):
    return table(spark, name, answers(name, responses))


def write_folder(folder, **rows_by_table):
    """Write every table and feed to the folder, leaving them empty unless rows are provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in STORED_TABLES:
        _write(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    for name in FEEDS:
        land_feed_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def land_feed_file(folder, name, responses):
    """Write a new Parquet file to a feed's landing folder."""
    landing_dir = Path(folder) / f"{name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(responses, pa.Table):
        responses = make_arrow_table(name, answers(name, responses))
    _write(responses, landing_dir / f"{len(list(landing_dir.iterdir())):04d}.parquet")


def make_store_response(requested_id, app_id=None, **data):
    """Build the body of a successful store response for a game."""
    details = {
        "type": "game",
        "store_appid": requested_id if app_id is None else app_id,
        **data,
    }
    return {str(requested_id): {"success": True, "data": details}}


def make_review_response(**summary):
    return {"success": 1, "query_summary": summary}


def make_player_response(count):
    return {"response": {"result": 1, "player_count": count}}


def run_sql(sql, folder):
    """Run a DuckDB query over the folder's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in [*STORED_TABLES, *FEEDS]:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def get_tags_by_game(from_clause, folder):
    """Return the tag set of each game in `FROM <from_clause>`, in ascending `app_id` order."""
    tag_lists = run_sql(
        f"SELECT app_id, list(tag) FROM {from_clause} GROUP BY app_id", folder
    )
    return {app_id: set(tags) for app_id, tags in collect_sorted_rows(tag_lists)}


def build_incidence_matrix(tag_sets):
    """Return the sorted tags and a binary game-by-tag incidence matrix."""
    tags = sorted(set().union(*tag_sets.values()))
    return tags, np.array(
        [[tag in tag_set for tag in tags] for tag_set in tag_sets.values()], float
    )


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def sort_rows(rows):
    """Sort rows by value, nulls last, using floats only as tie-breakers."""

    def sort_key(row):
        exact = [
            (1,) if value is None or isinstance(value, float) else (0, value)
            for value in row
        ]
        return exact, [
            (0, round(value, 6)) if isinstance(value, float) else (1,) for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(result, expected):
    """Assert that the result equals the expected rows, in any order and within float tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def assert_matches_sql(result, sql, folder):
    """Assert that the result has the same columns, types and rows as the reference query."""
    actual = _as_arrow(result)
    expected = run_sql(sql, folder)
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _write(arrow_table, path):
    """Write Parquet with small row groups so that a file can be split across tasks."""
    pq.write_table(arrow_table, path, row_group_size=250)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _column_names_and_types(arrow_table):
    def normalize_type(dtype):
        if pa.types.is_timestamp(dtype):
            return "timestamp"
        return (
            [normalize_type(dtype.value_type)]
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]
