"""Scalability tests for table scans, predicate pushdown, bucketing and data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nichescout.catalogue import MARKET_TABLES
from nichescout.ingest import queries as ingest
from nichescout.ingest.ownership import refresh_financials
from nichescout.maintenance.compaction import compact_tables
from nichescout.mining import queries as mining
from nichescout.plans import refresh
from nichescout.players import history
from nichescout.players import queries as players
from nichescout.reports import queries as reports
from nichescout.reports.plain_sql import TAG_STATS
from nichescout.scoring import queries as scoring
from nichescout.scoring.plain_sql import SCALED_FEATURES
from nichescout.sources.tables import TableFolder, read_table
from nichescout.streaming import queries as streaming
from tests.event_log import assert_plans_scale, plan_nodes
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_player_response,
    collect_sorted_rows,
    make_store_response,
    table,
    write_folder,
)

N_ROWS = 6000


def get_distinct_scans(plans, table_name):
    """Return a table's scan metadata, deduplicating reused scans by their metric accumulator ID."""
    scans_by_id = {
        node["metrics"][0]["accumulatorId"]: node["metadata"]
        for node in plan_nodes(plans)
        if f"/{table_name}.parquet" in node["metadata"].get("Location", "")
    }
    return list(scans_by_id.values())


def test_plan_check_rejects_unpartitioned_window(spark, event_log):
    spark.range(9).select(F.row_number().over(Window.orderBy(F.desc("id")))).collect()
    with pytest.raises(AssertionError):
        assert_plans_scale(event_log.plans())


def test_scoring_scans_each_table_once_with_predicate_pushdown(
    spark, sample, event_log
):
    scoring.opportunity_scoring(spark, sample).collect()
    plans = event_log.plans()
    [games_scan] = get_distinct_scans(plans, "games")
    [reviews_scan] = get_distinct_scans(plans, "game_reviews")
    [tags_scan] = get_distinct_scans(plans, "game_tags")
    assert "GreaterThanOrEqual(price_usd,3.0)" in games_scan["PushedFilters"]
    assert "short_description" not in games_scan["ReadSchema"]
    assert "GreaterThanOrEqual(total_reviews,10)" in reviews_scan["PushedFilters"]
    assert "In(tag" in tags_scan["PushedFilters"]


def test_year_range_filter_is_pushed_down(spark, sample, event_log):
    reports.leading_tags(spark, sample).collect()
    [games_scan] = get_distinct_scans(event_log.plans(), "games")
    assert "GreaterThanOrEqual(release_date,2018-01-01)" in games_scan["PushedFilters"]
    assert (
        games_scan["ReadSchema"]
        == "struct<app_id:bigint,release_date:date,price_usd:double>"
    )


@pytest.mark.parametrize(
    "query, name",
    [
        (ingest.store_ingest, "store_responses"),
        (ingest.ownership_ingest, "ownership_responses"),
        (players.price_history, "store_responses"),
        (players.price_cut_player_lift, "player_responses"),
        (players.observed_retention, "ccu_snapshots"),
    ],
)
def test_large_input_is_scanned_once(spark, small_sample, event_log, query, name):
    query(spark, small_sample).collect()
    assert len(get_distinct_scans(event_log.plans(), name)) == 1


def test_compacted_tables_join_without_shuffle(
    spark, sample, tmp_path, many_partitions, event_log
):
    compacted_dir = str(tmp_path / "it's compacted")
    compact_tables(spark, sample, compacted_dir, n_buckets=3)
    n_plans_before = len(event_log.plans())
    assert_matches_sql(
        scoring.scaled_features(spark, compacted_dir), SCALED_FEATURES, sample
    )
    assert_matches_sql(reports.tag_stats(spark, compacted_dir), TAG_STATS, sample)
    operators = [
        node["simpleString"] for node in plan_nodes(event_log.plans()[n_plans_before:])
    ]
    assert any(op.startswith("SortMergeJoin [app_id") for op in operators)
    assert not any(
        op.startswith("Exchange hashpartitioning(app_id") for op in operators
    )
    assert all(entry.isTemporary for entry in spark.catalog.listTables())

    tables = TableFolder(spark, compacted_dir)
    n_rows = tables.read("game_tags").count()
    tables.append("game_tags", table(spark, "game_tags", [(1, "Added later")]))
    assert tables.read("game_tags").count() == n_rows + 1


def test_refresh_preserves_bucketing_and_matches_unbucketed_output(
    spark, small_sample, tmp_path, many_partitions, event_log
):
    unbucketed_dir = str(tmp_path / "plain")
    compacted_dir = str(tmp_path / "compacted")
    compact_tables(spark, small_sample, compacted_dir, n_buckets=3)
    for target in (unbucketed_dir, compacted_dir):
        refresh.require_success(refresh.run_refresh(spark, small_sample, target))
    for name in (*MARKET_TABLES, "game_metadata"):
        assert_rows_equal(
            read_table(spark, compacted_dir, name),
            collect_sorted_rows(read_table(spark, unbucketed_dir, name)),
        )

    expected = collect_sorted_rows(scoring.scaled_features(spark, unbucketed_dir))
    n_plans_before = len(event_log.plans())
    assert_rows_equal(scoring.scaled_features(spark, compacted_dir), expected)
    operators = [
        node["simpleString"] for node in plan_nodes(event_log.plans()[n_plans_before:])
    ]
    assert any(op.startswith("SortMergeJoin [app_id") for op in operators)
    assert not any(
        op.startswith("Exchange hashpartitioning(app_id") for op in operators
    )


def test_bucketed_tables_accept_empty_writes_and_narrower_key_types(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    empty_df = table(spark, "game_tags", [])
    tables.replace_in_buckets("game_tags", empty_df, 16)
    assert tables.append("game_tags", empty_df) == 0
    assert tables.append("game_tags", empty_df, to=tables.read("game_tags")) == 0
    int_key_df = spark.range(4).selectExpr("int(id) AS app_id", "'Puzzle' AS tag")
    assert tables.append("game_tags", int_key_df) == 4
    assert tables.read("game_tags").filter("app_id IN (0, 1, 2, 3)").count() == 4


def test_empty_bucketed_financials_can_be_refreshed(spark, tmp_path):
    folder = write_folder(tmp_path)
    compact_tables(spark, folder, folder, n_buckets=2)
    assert set(refresh_financials(spark, folder, folder).values()) == {0}


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed tables where one hot key (game, name or publisher) has a third of the rows."""
    skewed_keys = [0 if i % 3 == 0 else i for i in range(N_ROWS)]
    store_bodies = [
        make_store_response(i // 2, price_overview={"final": 900 - i % 2})
        for i in range(200)
    ]
    return write_folder(
        tmp_path_factory.mktemp("lopsided"),
        games=[(i, f"Name {key}") for i, key in enumerate(skewed_keys)],
        game_metadata=[
            (-i, f"Studio {i}", f"Label {key}") for i, key in enumerate(skewed_keys)
        ],
        ccu_snapshots=[(key, i, at(seconds=i)) for i, key in enumerate(skewed_keys)],
        store_responses=[
            (i, str(i // 2), i % 2, body) for i, body in enumerate(store_bodies)
        ],
        player_responses=[
            (i, key, i / 999, make_player_response(i))
            for i, key in enumerate(skewed_keys)
        ],
        metadata_responses=[
            (i, f"Name {key}", 0, [{"id": i}]) for i, key in enumerate(skewed_keys)
        ],
    )


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling auto broadcast joins and using KB-sized partitions."""
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.files.maxPartitionBytes": "8k",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.player_counts_ingest,
        ingest.metadata_ingest,
        ingest.feed_health_daily,
        players.ccu_collection_gaps,
        players.price_cut_player_lift,
        streaming.player_counts_stream,
        streaming.players_hourly_stream,
        mining.studio_groups,
    ],
)
def test_no_task_receives_all_rows_of_a_hot_key(
    spark, lopsided, as_if_large, event_log, query
):
    query(spark, lopsided).toArrow()
    assert event_log.most_rows_in_a_task() < N_ROWS / 3


def test_median_over_many_bins_is_distributed_across_tasks(
    spark, as_if_large, event_log
):
    n_hot_rows = 6 * 65_536
    snapshots = spark.range(3 * n_hot_rows).selectExpr(
        "if(id % 3 = 0, 0, id % 1000 + 1) AS app_id",
        "int(id) AS ccu",
        "now() AS collected_at",
    )
    games = table(spark, "games", [(0,)])
    financials = table(spark, "game_financials", [])
    [hot_game] = history.retention(games, financials, snapshots).collect()
    assert (hot_game["n_readings"], hot_game["median_ccu"]) == (
        n_hot_rows,
        1.5 * (n_hot_rows - 1),
    )
    assert event_log.most_rows_in_a_task() < n_hot_rows / 2
