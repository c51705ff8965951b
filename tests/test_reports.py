"""Edge case tests for reports on handcrafted data, and accuracy tests for approximate reports."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from nichescout.players import history, pricing
from nichescout.players import queries as players
from nichescout.reports import niches, queries, revenue
from nichescout.reports.plain_sql import PAID_GAMES_BY_TAG
from nichescout.sources.literals import create_dataframe
from nichescout.sources.tables import TableFolder
from tests.helpers import (
    assert_rows_equal,
    at,
    feed,
    make_player_response,
    collect_sorted_rows,
    run_sql,
    make_store_response,
    table,
    write_folder,
)

# Synthetic tag that mimics a SQL injection attempt.
SQL_INJECTION_TAG = "x' OR '1'='1"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a catalogue of 2020 releases: twelve at $5, one free and two with invalid prices."""
    prices = [*[5.0] * 12, 0.0, math.inf, math.nan]
    ids_by_tag = dict(
        Idle=range(10), Played=range(1, 11), Negative=range(2, 12), Thin=range(3, 15)
    )
    return write_folder(
        tmp_path_factory.mktemp("market"),
        games=[
            {"app_id": app_id, "price_usd": price, "release_date": date(2020, 6, 1)}
            for app_id, price in enumerate(prices)
        ],
        game_financials=[
            {"app_id": app_id, "median_playtime": minutes}
            for app_id, minutes in {1: 0, 2: 0, 10: 60, 11: -600}.items()
        ],
        game_tags=[
            (0, SQL_INJECTION_TAG),
            *((app_id, tag) for tag in ids_by_tag for app_id in ids_by_tag[tag]),
        ],
        game_metadata=[(10, ""), (11, "Studio")],
    )


def test_avg_playtime_excludes_zeros_and_is_non_negative(spark, folder):
    stats = queries.tag_stats(spark, folder).select("position", "tag", "avg_playtime")
    assert collect_sorted_rows(stats) == [
        (1, "Idle", None),
        (2, "Negative", 0),
        (3, "Played", 60),
    ]


def test_frequent_tags_includes_unpaid_games(spark, folder):
    assert collect_sorted_rows(queries.frequent_tags(spark, folder))[0] == (
        1,
        "Thin",
        12,
    )


def test_empty_price_band_has_null_count(spark, folder):
    bands = collect_sorted_rows(queries.price_band_summary(spark, folder))
    assert [band[2] for band in bands] == [1, 12, None, None, None, None]


def test_tag_growth_fills_missing_years(spark, folder):
    idle_growth = queries.tag_growth(spark, folder).filter("tag = 'Idle'").drop("tag")
    empty_years = [(year, 0, 0, None, None) for year in (2019, 2022, 2023, 2024, 2025)]
    assert_rows_equal(
        idle_growth,
        [*empty_years, (2020, 10, 0, None, 10 / 12), (2021, 0, 10, -1.0, None)],
    )


@pytest.mark.parametrize(
    "tags, expected", [(["Thin", "Unknown"], [("Thin", 2020, 9)]), ([], [])]
)
def test_trend_series_filters_by_tags(spark, folder, tags, expected):
    assert (
        collect_sorted_rows(queries.tag_trend_series(spark, folder, tags)) == expected
    )


def test_sql_parameter_binding_prevents_injection(spark, folder):
    assert collect_sorted_rows(
        queries.adhoc_sql(spark, folder, tag=SQL_INJECTION_TAG)
    ) == [(0, None, 5, None)]
    assert queries.adhoc_sql(spark, folder, tag="Thin").count() == 9


def test_ideal_niches_have_high_ratings_and_low_competition(spark):
    summary = create_dataframe(
        spark,
        [
            ("at the mean", 10, 9.99, 1_234_567.8, 80.0),
            ("disliked", 12, 1.0, 1.0, 79.9),
            ("crowded", 20, 1.0, 1.0, 95.1),
            ("both", 40, 1.0, 1.0, 65.0),
            ("no owners", 10, 1.0, None, 100.0),
        ],
        "tag string, n_games bigint, avg_price double, avg_owners double, avg_rating double",
    )
    assert collect_sorted_rows(
        niches.format_niches(niches.find_ideal_niches(summary))
    ) == [(1, "at the mean", 10, 9.99, 1_234_567.8, 80, "80.0%", "1,234,568", "$9.99")]


def test_owner_multipliers_change_at_review_count_boundaries(spark):
    review_counts = [0, 99, 100, 999, 1000, 10_000, 10_001, 2**31 - 1]
    games = create_dataframe(
        spark,
        [
            (count, 1.0, count, 7920, None if count == 100 else 40_000)
            for count in review_counts
        ],
        "app_id bigint, price_usd double, total_reviews int, owners_min bigint, owners_max bigint",
    )
    estimates = revenue.estimate_revenue_from_reviews(games).selectExpr(
        "app_id", "owners_low / app_id", "agrees"
    )
    assert [row[1:] for row in collect_sorted_rows(estimates)] == [
        (70, True),
        (50, None),
        (50, False),
        (40, True),
        (40, False),
        (30, False),
        (30, False),
    ]


def test_player_lift_counts_readings_in_overlapping_windows(spark):
    prices = [
        (1, 0, 900),
        (2, 100, 100),
        (3, 100, 700),
        (4, 110, 500),
        (5, 300, 400),
        (6, 400, 0),
    ]
    store_responses = [
        (
            response_id,
            "1",
            hour,
            make_store_response(1, price_overview={"final": cents}),
        )
        for response_id, hour, cents in prices
    ]
    ccu_by_hour = {51.9: 999, 52: 10, 100: 20, 147.9: 40, 148: 60}
    polls = [
        (i, 1, hour, make_player_response(ccu))
        for i, (hour, ccu) in enumerate(ccu_by_hour.items())
    ]
    price_cuts = pricing.find_price_cuts(
        pricing.build_price_periods(feed(spark, "store_responses", store_responses))
    )
    assert_rows_equal(
        pricing.compute_player_lift(
            price_cuts, feed(spark, "player_responses", polls + polls[:3])
        ),
        [
            (1, at(100), 9.0, 7.0, 1, 10.0, 2, 30.0, 3.0),
            (1, at(110), 7.0, 5.0, 1, 20.0, 2, 50.0, 2.5),
            (1, at(300), 5.0, 4.0, 0, None, 0, None, None),
        ],
    )


def test_weekly_trend_uses_calendar_day_window(spark):
    ccu_by_day = {0: 0, 6: 6, 7: 12, 13: 9}
    snapshots = table(
        spark,
        "ccu_snapshots",
        [(1, ccu_by_day[day], at(24 * day)) for day in ccu_by_day],
    )
    trend = history.with_weekly_trend(history.aggregate_daily_players(snapshots))
    assert [row[-2:] for row in collect_sorted_rows(trend)] == [
        (0, None),
        (3, None),
        (9, None),
        (10.5, 1.5),
    ]


def assert_close_counts(estimates, exact):
    assert list(estimates) == pytest.approx(list(exact), rel=0.05, abs=2)


def test_developer_count_includes_empty_strings_and_excludes_nulls(spark, folder):
    estimates = queries.tag_developers_approx(spark, folder)
    assert collect_sorted_rows(estimates) == [
        ("Idle", 10, 0),
        ("Negative", 10, 2),
        ("Played", 10, 1),
    ]


@pytest.mark.parametrize("catalogue", ["planted", "large_sample"], indirect=True)
def test_approx_developer_counts_are_within_tolerance(spark, catalogue):
    exact_rows = collect_sorted_rows(
        run_sql(
            f"""SELECT tag, count(*), count(DISTINCT developer)
            FROM {PAID_GAMES_BY_TAG} LEFT JOIN game_metadata USING (app_id)
            GROUP BY tag HAVING count(*) >= 10""",
            catalogue,
        )
    )
    approx_rows = collect_sorted_rows(queries.tag_developers_approx(spark, catalogue))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert_close_counts((row[2] for row in approx_rows), (row[2] for row in exact_rows))


@pytest.mark.parametrize("catalogue", ["planted", "large_sample"], indirect=True)
def test_revenue_quantile_rank_error_is_within_one_percent(spark, catalogue):
    revenues = dict(
        collect_sorted_rows(
            run_sql(
                f"""SELECT tag, list(revenue ORDER BY revenue) FROM {PAID_GAMES_BY_TAG}
            WHERE owners_min IS NOT NULL GROUP BY tag HAVING count(*) >= 10""",
                catalogue,
            )
        )
    )
    approx_rows = collect_sorted_rows(
        queries.tag_revenue_quantiles_approx(spark, catalogue)
    )
    assert [row[:2] for row in approx_rows] == [
        (tag, len(revenues[tag])) for tag in revenues
    ]
    for tag, n, *estimates in approx_rows:
        for quantile, estimate in zip((0.25, 0.5, 0.9), estimates):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in revenues[tag][min_rank - 1 : max_rank]


def test_active_games_per_day_and_trailing_week(spark, tmp_path):
    days = [0, 1, 2, 6, 7, 20]
    # Each day has 30,000 games with two readings each. Consecutive days overlap by a third.
    active_df = (
        spark.range(60_000)
        .select("id", F.explode(F.lit(days)).alias("day"))
        .select(
            F.expr("day * 20000 + id % 30000 AS app_id"),
            F.lit(1).alias("ccu"),
            F.timestamp_add("HOUR", F.col("day") * 24, F.lit(at(23))).alias(
                "collected_at"
            ),
        )
    )
    inactive_df = table(
        spark,
        "ccu_snapshots",
        [(-1, 0, at(0)), (-2, None, at(0)), (-3, -1, at(24 * 9))],
    )
    TableFolder(spark, str(tmp_path)).replace(
        "ccu_snapshots", active_df.union(inactive_df)
    )

    approx_rows = collect_sorted_rows(players.active_games_approx(spark, str(tmp_path)))
    assert [row[:2] for row in approx_rows] == [
        (at(24 * day).date(), 60_000) for day in days
    ]
    assert_close_counts((row[2] for row in approx_rows), [30_000] * len(days))
    expected_weekly_counts = [30_000, 50_000, 70_000, 100_000, 100_000, 30_000]
    assert_close_counts((row[3] for row in approx_rows), expected_weekly_counts)
