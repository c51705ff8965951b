"""Tests for each load's merge policy, idempotency and recovery from interrupted or failed runs."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nichescout.ingest import metadata, ownership, player_counts, reviews, store
from nichescout.maintenance.compaction import compact_tables
from nichescout.plans import dashboard, refresh
from nichescout.plans.plain_sql import DASHBOARD_REPORTS
from nichescout.schemas import STORED_TABLES
from nichescout.sources.tables import TableFolder, read_table
from tests.event_log import plan_nodes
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


def test_load_games_upserts_latest_response_including_nulls(spark, tmp_path):
    source = write_folder(
        tmp_path,
        games=[
            {"app_id": 1, "name": "Stored", "price_usd": 9.0, "collected_at": at(99)},
            {"app_id": 7, "name": "Untouched", "price_usd": math.inf},
        ],
        catalog_responses=[
            (1, "0", 0, {str(app_id): {"name": "Fine"} for app_id in range(1, 6)})
        ],
        store_responses=[
            (9, "1", 1, make_store_response(1, name="Older")),
            (3, "1", 2, make_store_response(1, name="Same instant, smaller id")),
            (4, "2", 2, make_store_response(2, app_id=1)),
            (
                5,
                "3",
                0,
                make_store_response(3, name="New", price_overview={"final": 499}),
            ),
            (
                5,
                "3",
                0,
                make_store_response(3, name="New", price_overview={"final": 499}),
            ),
            (6, "3", 5, None),
            (7, "4", 0, make_store_response(4, type="dlc")),
            (8, "6", 0, make_store_response(6, name="On no catalogue page")),
        ],
    )
    for n_saved, n_unanswered in ((3, 1), (0, 5)):
        counts = {
            "total": 5,
            "saved": n_saved,
            "ignored": 5 - n_saved,
            "unanswered": n_unanswered,
        }
        assert store.load_games(spark, source, source) == counts
        games_df = read_table(spark, source, "games")
        assert collect_sorted_rows(
            games_df.select("app_id", "name", "price_usd", "collected_at")
        ) == [
            (1, None, 0, at(2)),
            (3, "New", 4.99, at(0)),
            (7, "Untouched", None, None),
        ]


@pytest.fixture
def ownership_folder(tmp_path):
    return write_folder(
        tmp_path,
        games=[(1,), (2,), (3,), (4,)],
        game_financials=[(1, 5, 6), (3, 1, 2), (8, 0, 0)],
        game_tags=[(1, "A"), (1, "B"), (3, "C"), (8, "Orphan")],
        ownership_responses=[
            (1, 1, 0, {"owners": "7 .. 8", "tags": {"Old": 1}}),
            (2, 1, 1, {"owners": "7 .. 8", "tags": {"D": 1}}),
            (3, 1, 2, {"owners": "lots", "tags": []}),
            (5, 2, 0, {}),
            (9, 2, 1, {"owners": "10 .. 20"}),
            (4, 2, 2, {"owners": "30 .. 40", "tags": {"E": 1}}),
            (6, 3, 0, {"owners": "1 .. 2"}),
            (7, 8, 0, {"owners": "1 .. 9", "tags": {"Unknown game": 1}}),
        ],
    )


def read_owner_ranges(spark, folder):
    return [
        row[:3]
        for row in collect_sorted_rows(read_table(spark, folder, "game_financials"))
    ]


def test_financials_are_insert_only_and_tag_sets_are_replaced(spark, ownership_folder):
    folder = ownership_folder
    for n_added in (1, 0):
        counts = ownership.load_ownership(spark, folder, folder)
        assert counts == {"financials_added": n_added, "tag_sets_replaced": 2 * n_added}
        assert read_owner_ranges(spark, folder) == [
            (1, 5, 6),
            (2, 10, 20),
            (3, 1, 2),
            (8, 0, 0),
        ]
        tags_df = read_table(spark, folder, "game_tags")
        assert collect_sorted_rows(tags_df) == [
            (1, "D"),
            (2, "E"),
            (3, "C"),
            (8, "Orphan"),
        ]


def test_refresh_financials_upserts_latest_response(spark, ownership_folder):
    folder = ownership_folder
    counts = ownership.refresh_financials(spark, folder, folder)
    assert counts == {"inserted": 1, "updated": 1, "unchanged": 2}
    assert read_owner_ranges(spark, folder) == [
        (1, None, None),
        (2, 30, 40),
        (3, 1, 2),
        (8, 0, 0),
    ]
    assert ownership.refresh_financials(spark, folder, folder)["unchanged"] == 4


def test_load_reviews_inserts_earliest_response_without_rewriting_valid_table(
    spark, tmp_path
):
    folder = write_folder(
        tmp_path,
        games=[(1,), (2,), (3,)],
        game_reviews=[(1, 10, 5, 5, math.nan)],
        review_responses=[
            (1, 1, 0, make_review_response(total_reviews=99)),
            (2, 2, 1, make_review_response(total_reviews=8)),
            (3, 2, 0, make_review_response(total_reviews=4, total_positive=1)),
            (4, 9, 0, make_review_response(total_reviews=1)),
        ],
    )
    assert reviews.load_reviews(spark, folder, folder) == {"reviews_added": 1}
    land_feed_file(
        folder,
        "review_responses",
        [(5, 3, 9, make_review_response(total_reviews=2, total_positive=2))],
    )
    assert reviews.load_reviews(spark, folder, folder) == {"reviews_added": 1}
    reviews_df = read_table(spark, folder, "game_reviews")[
        "app_id", "total_reviews", "positive_pct"
    ]
    assert collect_sorted_rows(reviews_df) == [(1, 10, None), (2, 4, 25), (3, 2, 100)]
    assert (
        spark.read.parquet(str(max((tmp_path / "game_reviews").iterdir()))).count() == 1
    )


@pytest.mark.parametrize("in_place", [True, False])
def test_player_counts_are_appended_exactly_once(spark, tmp_path, in_place):
    response = (1, 1, 0, make_player_response(5))
    existing_rows = [(1, 5, at(0)), (1, 5, at(0)), (9, None, at(0))]
    source = write_folder(
        tmp_path / "source",
        games=[(1,)],
        ccu_snapshots=existing_rows,
        player_responses=[
            response,
            response,
            (2, 9, 0, make_player_response(1)),
            (3, 1, 1, None),
        ],
    )
    target = source if in_place else str(tmp_path / "target")

    def run_load():
        return player_counts.load_player_counts(spark, source, target)["readings_added"]

    assert [run_load(), run_load()] == [2, 0]
    land_feed_file(
        source, "player_responses", [response, (0, 1, -50, make_player_response(0))]
    )
    assert [run_load(), run_load()] == [2, 0]
    expected = [(1, 0, at(-50)), *[(1, 5, at(0))] * 3, *existing_rows]
    assert collect_sorted_rows(read_table(spark, target, "ccu_snapshots")) == expected


def test_load_metadata_uses_earliest_name_match_for_pending_games(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        games=[(1, "Twin"), (2, "Twin"), (3, "Twin"), (4, "twin"), (5, None)],
        game_metadata=[{"app_id": 1}],
        metadata_responses=[
            (1, "Twin", 0, []),
            (3, "Twin", 1, [{"id": 7}]),
            (2, "Twin", 2, [{"id": 8}]),
        ],
    )
    assert metadata.load_metadata(spark, folder, folder) == {"metadata_added": 2}
    land_feed_file(
        folder,
        "metadata_responses",
        [(4, "twin", 3, [{"id": 9}]), (5, "Twin", -1, [{"id": 6}])],
    )
    assert metadata.load_metadata(spark, folder, folder) == {"metadata_added": 1}
    metadata_df = read_table(spark, folder, "game_metadata").select("app_id", "igdb_id")
    assert collect_sorted_rows(metadata_df) == [(1, None), (2, 7), (3, 7), (4, 9)]


def collect_refreshed_tables(spark, folder):
    tables = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    tables["scores"] = read_table(spark, folder, "opportunity_scores").drop(
        "collected_at"
    )
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


def test_refresh_continues_after_stage_failure_and_recovers_on_rerun(
    spark, small_sample, tmp_path
):
    baseline_dir = str(tmp_path / "unbroken")
    recovery_dir = str(tmp_path / "broken")
    refresh.require_success(refresh.run_refresh(spark, small_sample, baseline_dir))

    def fail_while_writing(spark, source, target):
        games_df = read_table(spark, source, "games")
        TableFolder(spark, target).replace(
            "games", games_df.filter(F.isnull(F.raise_error("lost")))
        )

    stages = {**refresh.STAGES, "games": fail_while_writing}
    outcomes = refresh.run_refresh(spark, small_sample, recovery_dir, stages)
    assert [outcome.stage for outcome in outcomes if outcome.error] == ["games"]
    assert outcomes[-1].counts["eligible"] > 0 and all(
        outcome.seconds > 0 for outcome in outcomes
    )
    with pytest.raises(ExceptionGroup, match="games"):
        refresh.require_success(outcomes)

    refresh.require_success(refresh.run_refresh(spark, small_sample, recovery_dir))
    assert collect_refreshed_tables(spark, recovery_dir) == collect_refreshed_tables(
        spark, baseline_dir
    )


def test_republishing_overwrites_every_report(spark, sample, small_sample, tmp_path):
    dashboard.publish_reports(spark, small_sample, str(tmp_path))
    row_counts = dashboard.publish_reports(spark, sample, str(tmp_path))
    assert row_counts.keys() == DASHBOARD_REPORTS.keys()
    for name, sql in DASHBOARD_REPORTS.items():
        assert_matches_sql(pq.read_table(tmp_path / name), sql, sample)
        file_row_counts = (
            pq.read_metadata(path).num_rows
            for path in (tmp_path / name).rglob("*.parquet")
        )
        assert sum(file_row_counts) == row_counts[name]


def fail(spark, source, target):
    raise RuntimeError("made up for the test")


def test_rerun_after_failed_games_stage_joins_metadata_on_updated_name(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        games=[(1, "Old")],
        catalog_responses=[(1, "0", 0, {"1": {}})],
        store_responses=[(1, "1", 0, make_store_response(1, name="New"))],
        metadata_responses=[(1, "Old", 0, [{"id": 7}]), (2, "New", 0, [{"id": 8}])],
    )
    for games_stage in (fail, store.load_games):
        stages = {"games": games_stage, "metadata": metadata.load_metadata}
        assert not refresh.run_refresh(spark, folder, folder, stages)[-1].error
    assert collect_sorted_rows(
        read_table(spark, folder, "game_metadata")["app_id", "igdb_id"]
    ) == [(1, 8)]


def test_refresh_reads_only_new_files_and_late_data_does_not_overwrite_newer(
    spark, tmp_path
):
    def land_and_refresh(response_id, hour, label):
        land_feed_file(
            folder,
            "store_responses",
            [(response_id, "1", hour, make_store_response(1, name=label))],
        )
        land_feed_file(
            folder,
            "ownership_responses",
            [(response_id, 1, hour, {"tags": {label: 1}})],
        )
        land_feed_file(
            folder,
            "player_responses",
            [(response_id, 1, hour, make_player_response(response_id))],
        )
        refresh.require_success(refresh.run_refresh(spark, folder, folder, load_stages))
        # Deliberately corrupt the ingested files so that any attempt to reread them fails.
        for path in tmp_path.glob("[!c]*_responses.parquet/*"):
            path.write_bytes(bytes(path.stat().st_size))
        return [
            collect_sorted_rows(read_table(spark, folder, name))[0][1]
            for name in ("games", "game_tags")
        ]

    folder = write_folder(tmp_path, catalog_responses=[(1, "0", 0, {"1": {}})])
    load_stages = {
        name: stage for name, stage in refresh.STAGES.items() if name != "scoring"
    }
    assert land_and_refresh(1, 30, "first") == ["first", "first"]
    compact_tables(spark, folder, folder, n_buckets=2)
    assert land_and_refresh(2, 0, "late") == ["first", "first"]
    assert land_and_refresh(3, 50, "new") == ["new", "new"]
    assert [
        row[1]
        for row in collect_sorted_rows(read_table(spark, folder, "ccu_snapshots"))
    ] == [1, 2, 3]
    partitions = {path.name for path in tmp_path.glob("ccu_snapshots/*/day=*")}
    assert partitions == {f"day=2026-02-0{day}" for day in (2, 3, 4)}


@pytest.mark.parametrize("load", [reviews.load_reviews, metadata.load_metadata])
def test_only_pending_responses_are_parsed(
    spark, small_sample, tmp_path, many_partitions, event_log, load
):
    load(spark, small_sample, str(tmp_path))
    parse_nodes = [
        node
        for node in plan_nodes(event_log.plans())
        if "parseJson" in node["simpleString"]
    ]
    assert parse_nodes
    for parse_node in parse_nodes:
        assert any(
            "LeftSemi" in descendant["simpleString"]
            for descendant in plan_nodes([parse_node])
        )
