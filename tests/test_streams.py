"""Streaming output must not depend on arrival order, batch boundaries, restarts or redeliveries."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nichescout.ingest import plain_sql as load_sql
from nichescout.maintenance.compaction import compact_tables
from nichescout.schemas import FEEDS, STORED_TABLES
from nichescout.sources.tables import read_table
from nichescout.streaming import catalogue_streams, journal, plain_sql, player_streams
from tests.helpers import (
    assert_matches_sql,
    at,
    land_feed_file,
    make_player_response,
    make_review_response,
    collect_sorted_rows,
    make_store_response,
    write_folder,
)

PLAYER_RESPONSES_TABLE = "player_responses"

# Maps each stream to (source feed, output table, SQL for the expected output over the full feed).
STREAMS = {
    catalogue_streams.stream_games: ("store_responses", "games", load_sql.STORE_INGEST),
    catalogue_streams.stream_tags: (
        "ownership_responses",
        "game_tags",
        load_sql.LOADED_TAGS,
    ),
    catalogue_streams.stream_reviews: (
        "review_responses",
        "game_reviews",
        load_sql.REVIEWS_INGEST,
    ),
    player_streams.stream_snapshots: (
        PLAYER_RESPONSES_TABLE,
        None,
        load_sql.NEW_SNAPSHOTS,
    ),
    player_streams.stream_hourly_players: (
        PLAYER_RESPONSES_TABLE,
        "players_hourly",
        plain_sql.HOURLY_PLAYERS,
    ),
    player_streams.stream_live_players: (
        PLAYER_RESPONSES_TABLE,
        "players_live",
        plain_sql.LIVE_PLAYERS,
    ),
    player_streams.stream_poll_outages: (
        PLAYER_RESPONSES_TABLE,
        "poll_outages",
        plain_sql.POLL_OUTAGES,
    ),
    player_streams.stream_tag_audience: (
        PLAYER_RESPONSES_TABLE,
        "tag_audience",
        plain_sql.TAG_AUDIENCE,
    ),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_out_of_order_micro_batches_match_batch_result(
    spark, small_sample, tmp_path, stream
):
    feed, table_name, expected_sql = STREAMS[stream]
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    source.mkdir()
    for name in {*STORED_TABLES, *FEEDS} - {feed}:
        (source / f"{name}.parquet").symlink_to(
            Path(small_sample, f"{name}.parquet").resolve()
        )

    responses = pq.read_table(f"{small_sample}/{feed}.parquet")
    arrival_order = random.Random(1).sample(range(len(responses)), len(responses))
    for file_indices in ([0, 1], [2], []):
        for index in file_indices:
            land_feed_file(source, feed, responses.take(arrival_order[index::3]))
        stream(spark, str(source), target, files_per_batch=1)

    if table_name:
        result = read_table(spark, target, table_name)
    else:
        result = player_streams.read_streamed_snapshots(spark, target).drop("day")
    assert_matches_sql(result, expected_sql, small_sample)


@pytest.mark.parametrize("is_compacted", [False, True])
def test_late_responses_are_merged_in_place_by_fetch_time(
    spark, tmp_path, is_compacted
):
    folder = write_folder(
        tmp_path,
        games=[{"app_id": 1, "name": "Stored", "collected_at": at(99)}, {"app_id": 2}],
        game_reviews=[(2, 7)],
        game_tags=[(1, "Stored")],
        catalog_responses=[(1, "0", 0, {"1": {}})],
    )
    for hour in (5, 1):
        land_feed_file(
            folder,
            "store_responses",
            [(hour, "1", hour, make_store_response(1, name=f"At {hour}"))],
        )
        land_feed_file(
            folder,
            "ownership_responses",
            [(hour, 1, hour, {"tags": {f"At {hour}": 1}})],
        )
        review_body = make_review_response(total_reviews=hour)
        land_feed_file(
            folder,
            "review_responses",
            [(hour, 1, hour, review_body), (hour + 1, 2, hour, review_body)],
        )
        catalogue_streams.stream_games(spark, folder, folder)
        catalogue_streams.stream_tags(spark, folder, folder)
        catalogue_streams.stream_reviews(spark, folder, folder)
        if is_compacted:
            compact_tables(spark, folder, folder)

    def collect_first_two_columns(table_name):
        return [
            row[:2]
            for row in collect_sorted_rows(read_table(spark, folder, table_name))
        ]

    assert collect_first_two_columns("games") == [(1, "At 5"), (2, None)]
    assert collect_first_two_columns("game_tags") == [(1, "At 5")]
    assert collect_first_two_columns("game_reviews") == [(1, 1), (2, 7)]


def test_late_failed_poll_merges_two_outages_across_midnight(spark, tmp_path):
    after_session_gap = at(29, microseconds=1)
    polls = [
        (1, 1, 20, None),
        (2, 1, 26, "{}"),
        (3, 1, 21, make_player_response(3)),
        (4, 1, after_session_gap, ""),
    ]
    folder = write_folder(tmp_path, player_responses=polls)
    player_streams.stream_poll_outages(spark, folder, folder)
    assert read_table(spark, folder, "poll_outages").count() == 3

    land_feed_file(folder, PLAYER_RESPONSES_TABLE, [(5, 1, 23, None), polls[1]])
    player_streams.stream_poll_outages(spark, folder, folder)
    assert collect_sorted_rows(read_table(spark, folder, "poll_outages")) == [
        (1, at(20), at(26), 3),
        (1, after_session_gap, after_session_gap, 1),
    ]


def test_only_day_partitions_with_new_readings_are_rewritten(spark, tmp_path):
    polls = [(day, 1, 24 * day, make_player_response(10)) for day in range(3)]
    folder = write_folder(tmp_path, player_responses=polls)
    player_streams.stream_hourly_players(spark, folder, folder)
    land_feed_file(
        folder,
        PLAYER_RESPONSES_TABLE,
        [(9, 1, 24.5, make_player_response(20)), polls[1]],
    )
    player_streams.stream_hourly_players(spark, folder, folder)

    latest_version = max((tmp_path / "players_hourly").iterdir())
    assert [partition.name for partition in latest_version.glob("day=*")] == [
        "day=2026-02-03"
    ]
    assert collect_sorted_rows(read_table(spark, folder, "players_hourly")) == [
        (1, at(0), 1, 10, 10, 10),
        (1, at(24), 2, 10, 20, 15),
        (1, at(48), 1, 10, 10, 10),
    ]


@pytest.mark.parametrize(
    "stream, expected",
    [
        (player_streams.stream_hourly_players, [(1, at(0), 2, 4, 8, 6)]),
        (player_streams.stream_live_players, [(1, 4, at(0.5), 8, at(0), 0.04)]),
    ],
)
def test_recovers_from_failures_between_steps(
    spark, tmp_path, monkeypatch, stream, expected
):
    polls = [(1, 1, 0, make_player_response(8)), (2, 1, 0.5, make_player_response(4))]
    folder = write_folder(
        tmp_path, games=[(1,)], game_financials=[(1, 100)], player_responses=polls
    )
    write_version = journal.write_version

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as after_journalling, pytest.raises(
        StreamingQueryException
    ):
        after_journalling.setattr(
            journal, "write_version", lambda *args: interrupt(write_version(*args))
        )
        stream(spark, folder, folder)
    with monkeypatch.context() as after_publishing, pytest.raises(InterruptedError):
        after_publishing.setattr(journal.files, "touch", interrupt)
        stream(spark, folder, folder)
    stream(spark, folder, folder)
    assert (
        collect_sorted_rows(read_table(spark, folder, STREAMS[stream][1])) == expected
    )
