"""Tests for scoring logic and jobs, using a catalogue small enough to verify by hand."""

import csv
import math
from dataclasses import replace

import pytest

from nichescout.catalogue import MARKET_TABLES
from nichescout.functions.numbers import format_compact_dollars
from nichescout.reports import queries as reports
from nichescout.rules import LOW_EFFORT_TAGS, ScoringRules, Weights
from nichescout.scoring import features, jobs, queries, scores
from nichescout.scoring.browsing import RankingFilter, get_first_page, search_ranking
from nichescout.sources.csv_files import read_csv
from nichescout.sources.tables import TableFolder, read_table, read_tables
from tests.helpers import (
    assert_rows_equal,
    at,
    collect_sorted_rows,
    table,
    write_folder,
)

# app_id: price, (owners, peak players), (reviews, rating), tags. None indicates a missing row.
CATALOGUE = {
    1: (10, (20_000, 100), (100, 90), ["Puzzle", "2D", "Cute", "Casual"]),
    2: (20, (100_000, 2000), (2000, 80), ["MMORPG", "Open World", "Sandbox"]),
    3: (5, (0, 5), (10, 100), []),
    4: (3, None, (50, 60), ["RPG"]),
    5: (40, (50_000, 50), (500, 70), ["Action RPG", "Cozy"]),
    6: (0, (1_000_000, 9000), (9000, 85), ["Puzzle"]),
    7: (2.99, (20_000, 1), (100, 95), []),
    8: (15, (20_000, 1), (9, 100), []),
    9: (15, (20_000, 1), (100, 75), ["Nudity", "Puzzle"]),
    10: (math.nan, None, None, []),
    11: (60, None, None, []),
    12: (5, (0, 5), (10, 100), []),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    entries = CATALOGUE.items()
    return write_folder(
        tmp_path_factory.mktemp("catalogue"),
        games=[
            {
                "app_id": i,
                "name": f"Game {i}",
                "price_usd": price,
                "is_indie": i < 4 or None,
            }
            for i, (price, *_) in entries
        ],
        game_financials=[
            {"app_id": i, "owners_min": financials[0], "peak_ccu": financials[1]}
            for i, (_, financials, *_) in entries
            if financials
        ],
        game_reviews=[
            {"app_id": i, "total_reviews": reviews[0], "positive_pct": reviews[1]}
            for i, (*_, reviews, _) in entries
            if reviews
        ],
        game_tags=[(i, tag) for i, (*_, tags) in entries for tag in tags],
    )


@pytest.fixture(scope="module")
def ranking(spark, folder):
    return queries.opportunity_scoring(spark, folder)


def test_scores_and_ranks(ranking):
    actual_df = ranking.select(
        "rank",
        "app_id",
        "revenue_estimate",
        "revenue_per_review",
        "ccu_to_owners_ratio",
        "complexity_score",
        "opportunity_score",
    )
    assert_rows_equal(
        actual_df,
        [
            (1, 1, 70_000.0, 700.0, 0.005, 3.0, 100.0),
            (2, 5, 700_000.0, 1400.0, 0.001, 5.5, 50 / 5.5 / 17.5 * 100),
            (3, 3, 0.0, 0.0, 0.0, 5.0, 40.0),
            (4, 12, 0.0, 0.0, 0.0, 5.0, 40.0),
            (5, 2, 700_000.0, 350.0, 0.02, 10.0, 30.0),
            (6, 4, 0.0, 0.0, 0.0, 5.5, 0.0),
        ],
    )


def test_funnel_accounts_for_every_game(spark, folder):
    assert collect_sorted_rows(queries.eligibility_funnel(spark, folder)) == [
        (1, "priced", 1, 11),
        (2, "paid", 1, 10),
        (3, "min_price", 1, 9),
        (4, "min_reviews", 2, 7),
        (5, "not_adult", 1, 6),
    ]


def test_price_bands_and_market_kpis(spark, folder):
    assert_rows_equal(reports.market_kpis(spark, folder), [(12, 3, 17.599, 13)])
    assert_rows_equal(
        reports.price_band_summary(spark, folder),
        [
            (1, "Free to Play", 1, 1_000_000.0, 85.0, 9000.0),
            (2, "Up to $5", 4, 20_000 / 3, 88.75, 42.5),
            (3, "$5 - $10", 1, 20_000.0, 90.0, 100.0),
            (4, "$10 - $20", 3, 140_000 / 3, 85.0, 703.0),
            (5, "$20 - $40", 1, 50_000.0, 70.0, 500.0),
            (6, "Above $40", 1, None, None, None),
        ],
    )


def test_scoring_rules_are_configurable(spark, folder):
    rules = ScoringRules(
        min_price=1, min_reviews=100, blocked_tags=(), weights=Weights(0, 1, 0)
    )
    tables = read_tables(spark, folder, *MARKET_TABLES)
    ranked_df = scores.rank_games(
        scores.score_games(*tables, replace(rules, effort_tiers=()))
    )
    assert [
        app_id for _, app_id in collect_sorted_rows(ranked_df.select("rank", "app_id"))
    ] == [7, 1, 2, 9, 5]


def test_complexity_is_clamped_once_and_matches_tags_exactly(spark):
    tags = [(1, tag) for tag in (*LOW_EFFORT_TAGS[:10], "MMO")] + [
        (2, "mmo"),
        (2, "Sandbox "),
    ]
    tags += [(3, tag) for tag in LOW_EFFORT_TAGS] + [(99, "MMO")]
    games = table(spark, "games", [(1,), (2,), (3,), (4,)])
    tag_counts_df = features.with_tag_counts(games, table(spark, "game_tags", tags))
    scored_df = features.complexity_score(tag_counts_df)
    assert collect_sorted_rows(scored_df.select("app_id", "complexity_score")) == [
        (1, 2),
        (2, 5),
        (3, 1),
        (4, 5),
    ]


def test_score_ties_are_broken_by_lower_complexity_then_higher_rating(spark):
    columns = "app_id opportunity_score complexity_score positive_pct revenue_per_review".split()
    games = [
        (1, 80 + 1e-12, 2, 95, 9),
        (2, 80, 1.5, 90, 1),
        (3, 80, 1.5, 91, 1),
        (4, 80, 1.5, 90, 2),
    ]
    scored_df = table(
        spark, "opportunity_scores", [dict(zip(columns, game)) for game in games]
    )
    ranked_df = scores.rank_games(scored_df)
    top_df = scores.get_top_opportunities(scored_df, 2)
    assert collect_sorted_rows(ranked_df.select("rank", "app_id")) == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]
    assert collect_sorted_rows(top_df.select("position", "app_id")) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    "wanted, ranks",
    [
        (RankingFilter(), [1, 2, 3, 4, 6]),
        (RankingFilter(indie_only=True), [1, 3]),
        (RankingFilter(max_complexity=10, score_range=(30, 40)), [3, 4, 5]),
        (RankingFilter(max_complexity=10, tags=("RPG",)), [2, 5, 6]),
        (RankingFilter(max_complexity=10, tags=("RPG",), match="exact"), [6]),
        (RankingFilter(max_complexity=10, tags=("RPG", "Cozy")), [2]),
    ],
)
def test_search_preserves_original_ranks(spark, folder, ranking, wanted, ranks):
    matches = search_ranking(ranking, read_table(spark, folder, "game_tags"), wanted)
    page = get_first_page(matches, 4).select("rank", "total_matches")
    assert collect_sorted_rows(page) == [(rank, len(ranks)) for rank in ranks[:4]]


def test_unknown_match_mode_raises():
    with pytest.raises(ValueError, match="fuzzy"):
        RankingFilter(match="fuzzy")


def test_dollar_formatting_selects_unit_before_rounding(spark):
    expected = {
        999: "$999",
        999.5: "$1000",
        2500: "$2K",
        999_999: "$1000K",
        1_234_567: "$1.23M",
    }
    amounts = table(spark, "games", [{"price_usd": amount} for amount in expected])
    assert (
        dict(
            collect_sorted_rows(
                amounts.select("price_usd", format_compact_dollars("price_usd"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows, ranks", [(None, "12346"), (3, "123")])
def test_export_files_are_in_rank_order(
    spark, folder, tmp_path, many_partitions, rows, ranks
):
    jobs.export_ranking(spark, folder, str(tmp_path), rows=rows)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.glob("*.csv"))]
    records = [record for part in parts for record in csv.DictReader(part)]
    assert "".join(record["rank"] for record in records) == ranks
    assert list(records[0].values()) == [
        "1",
        "Game 1",
        "$10.00",
        "$70K",
        "90.0%",
        "3.0",
        "100.0",
        "2D, Casual, Cute, Puzzle",
    ]


def test_scoring_rerun_does_not_create_duplicates(spark, folder, tmp_path):
    target = str(tmp_path)
    assert jobs.run_scoring(spark, folder, target, at=at(0)) == {"eligible": 6}
    counts = jobs.run_scoring(spark, folder, target, at=at(1), merge=True)
    assert counts == {"eligible": 6, "inserted": 0, "updated": 6, "unchanged": 0}
    stored_df = read_table(spark, target, jobs.SCORE_TABLE)
    assert collect_sorted_rows(stored_df.select("collected_at")) == [(at(1),)] * 6
    scored_df = read_csv(spark, f"{target}/{jobs.SCORED_CSV}")
    assert scored_df.count() == 6 and "positive_pct_norm" in scored_df.columns


def test_merge_updates_only_metrics_and_retains_unmatched_target_rows(spark, tmp_path):
    columns = ("app_id", "price_usd", "opportunity_score", "rank")

    def make_scores(*games):
        return table(
            spark, "opportunity_scores", [dict(zip(columns, game)) for game in games]
        )

    tables = TableFolder(spark, str(tmp_path))
    jobs.merge_scores(tables, make_scores((1, 10, 40, 1), (2, 5, 9, 2)), at(0))
    updates_df = make_scores((1, 20, None, 2), (3, 7, 70, 1))
    assert [jobs.merge_scores(tables, updates_df, at(1)) for _ in range(2)] == [
        {"inserted": 1, "updated": 1, "unchanged": 1},
        {"inserted": 0, "updated": 0, "unchanged": 3},
    ]
    assert collect_sorted_rows(
        tables.read(jobs.SCORE_TABLE).select(*columns, "collected_at")
    ) == [
        (1, 10, None, 2, at(1)),
        (2, 5, 9, 2, at(0)),
        (3, 7, 70, 1, at(1)),
    ]
