"""Tests for report thresholds, ties and nulls on small catalogues with hand-computed results."""

import math
from collections import defaultdict
from datetime import date

import pytest

from nichescout.ingest import queries as ingest
from nichescout.mining import queries as mining
from nichescout.plans import queries as plans
from nichescout.reports import queries as reports
from nichescout.scoring import queries as scoring
from tests.helpers import (
    assert_rows_equal,
    at,
    make_player_response,
    make_review_response,
    make_store_response,
    write_folder,
)

UNPAID_PRICES = (0.0, -1.0, None, math.nan, math.inf)


class CatalogueBuilder:
    """Incrementally build a test catalogue, assigning sequential app IDs starting at 1."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = defaultdict(list)

    def add(self, n=1, tags=(), price=10.0, day=None, indie=None, mark=None, **kwargs):
        for _ in range(n):
            app_id = len(self.tables["games"]) + 1
            self.tables["games"].append((app_id, "Game", day, indie, True, price, mark))
            self.tables["game_tags"] += [(app_id, tag) for tag in tags]
            if "owners" in kwargs:
                financials = kwargs["owners"], None, None, 7, kwargs.get("players")
                self.tables["game_financials"].append((app_id, *financials))
            if "rating" in kwargs:
                self.tables["game_reviews"].append(
                    (app_id, 10, None, None, kwargs["rating"])
                )
            if "metadata" in kwargs:
                self.tables["game_metadata"].append(
                    {"app_id": app_id, **kwargs["metadata"]}
                )

    def add_unpaid(self, **kwargs):
        for price in UNPAID_PRICES:
            self.add(price=price, **kwargs)

    def run(self, query):
        if not self.folder.exists():
            write_folder(self.folder, **self.tables)
        return query(self.spark, str(self.folder))


@pytest.fixture
def market(spark, tmp_path):
    return CatalogueBuilder(spark, tmp_path / "market")


def test_review_velocity_uses_first_and_last_non_null_totals(market):
    market.add(5)
    missing_total = make_review_response(total_positive=1)
    null_total = make_review_response(total_reviews=None)
    responses_by_app = {
        1: [
            (0, missing_total),
            (1, 100),
            (20, 999),
            (49, 160),
            (60, null_total),
            (70, missing_total),
        ],
        2: [
            (0, 50),
            (24, 44),
            (30, {"success": 2, "query_summary": {"total_reviews": 9}}),
        ],
        3: [(0, 5), (23.9, 9), (99, missing_total)],
        4: [(0, 0), (0, 7), (48, 1), (48, 8)],
        9: [(0, 1), (48, 2)],
    }
    rows = [
        (app_id, *response)
        for app_id, responses in responses_by_app.items()
        for response in responses
    ]
    market.tables["review_responses"] = [
        (
            n,
            app_id,
            hour,
            make_review_response(total_reviews=body) if isinstance(body, int) else body,
        )
        for n, (app_id, hour, body) in enumerate(rows)
    ]
    assert_rows_equal(
        market.run(reports.review_velocity),
        [
            (1, at(1), at(49), 160, 60, 30),
            (2, at(0), at(24), 44, -6, -6),
            (4, at(0), at(48), 8, 8, 4),
        ],
    )


def test_tag_momentum_compares_only_games_with_stored_and_fetched_tags(market):
    market.add(3, tags="ab")
    market.add()
    responses = [
        (1, 0, "z"),
        (1, 1, "ac"),
        (1, 2, ""),
        (2, 0, "ab"),
        (4, 0, "c"),
        (9, 0, "c"),
    ]
    market.tables["ownership_responses"] = [
        (n, app_id, hour, {"tags": dict.fromkeys(tags, 1)})
        for n, (app_id, hour, tags) in enumerate(responses)
    ]
    assert_rows_equal(
        market.run(reports.tag_momentum),
        [("a", 2, 0, 0, 0.0), ("b", 1, 0, 1, -0.5), ("c", 0, 1, 0, None)],
    )


def test_critic_player_gap_requires_ten_games_with_both_scores(market):
    market.add(9, tags="ab", mark=70, rating=80.0)
    market.add(tags="a", mark=90, rating=50.0)
    market.add(tags="ab", mark=10, rating=math.nan)
    market.add(tags="ab", rating=10.0)
    market.add_unpaid(tags="ab", mark=1, rating=1.0)
    assert_rows_equal(
        market.run(reports.critic_player_gap), [("a", 10, 72.0, 77.0, 5.0)]
    )


@pytest.fixture
def scored(market):
    """Build a catalogue where rating alone scores games 1-9 at 100, game 10 at 50, the rest at 0."""
    market.add(9, tags=["b", "a", "nine"], rating=90.0, owners=0, indie=True)
    market.add(tags=["a", "b", "c", "one"], rating=70.0, owners=0)
    market.add(9, tags="c", rating=50.0, owners=0, indie=False)
    market.add(tags=["nine", "cheap"], price=2.99, rating=99.0)
    return market


def test_niche_opportunities_rank_tags_with_at_least_ten_scored_games(scored):
    assert_rows_equal(
        scored.run(scoring.niche_opportunities),
        [
            (1, "a", 10, 95.0, 5, 0, 0.9),
            (2, "b", 10, 95.0, 5, 0, 0.9),
            (3, "c", 10, 5.0, 5, 0, 0),
        ],
    )


def test_top_games_per_tag_returns_top_three_with_overall_ranks(scored):
    top_games = [(n, n, "Game", n, 100.0) for n in (1, 2, 3)]
    expected = [
        (tag, *game, n)
        for tag, n in (("a", 10), ("b", 10), ("nine", 9))
        for game in top_games
    ]
    expected += [
        ("c", 1, 10, "Game", 10, 50.0, 10),
        ("one", 1, 10, "Game", 10, 50.0, 1),
    ]
    expected += [("c", 2, 11, "Game", 11, 0.0, 10), ("c", 3, 12, "Game", 12, 0.0, 10)]
    assert_rows_equal(scored.run(scoring.top_games_per_tag), expected)


def test_each_weight_scenario_ranks_its_metric_leader_first(market):
    market.add(owners=200, players=0, rating=50.0)
    market.add(owners=100, players=0, rating=90.0)
    market.add(owners=100, players=10, rating=50.0)
    # Score ties are broken by rating, then by revenue per review.
    scenarios = {
        "base": [(100.0, 1), (200 / 3, 2), (0.0, 3)],
        "revenue": [(100.0, 1), (0.0, 2), (0.0, 3)],
        "rating": [(0.0, 2), (100.0, 1), (0.0, 3)],
        "retention": [(0.0, 3), (0.0, 2), (100.0, 1)],
    }
    expected = [
        (name, app_id, *score_and_rank, rank_spread)
        for name, results in scenarios.items()
        for app_id, score_and_rank, rank_spread in zip((1, 2, 3), results, (2, 1, 2))
    ]
    assert_rows_equal(market.run(scoring.score_weight_sensitivity), expected)


def test_rank_movement_classifies_every_change_type(market):
    for rating in (100.0, 90.0, 80.0, 10.0, 0.0):
        market.add(rating=rating)
    market.add()
    market.tables.update(
        catalog_responses=[(1, "0", 0, {"4": {"name": "Game"}})],
        store_responses=[
            (1, "4", 0, make_store_response(4, price_overview={"final": 299}))
        ],
        ownership_responses=[(1, 2, 0, {"tags": {"MMO": 1, "RPG": 1}})],
        review_responses=[
            (1, 6, 0, make_review_response(total_reviews=10, total_positive=2))
        ],
    )
    # Game 2's complexity rises from 5 to 7.5.
    assert_rows_equal(
        market.run(plans.rank_movement),
        [
            (1, 1, 1, 100.0, 100.0, "same", 0),
            (2, 2, 3, 90.0, 60.0, "down", -1),
            (3, 3, 2, 80.0, 80.0, "up", 1),
            (4, 4, None, 10.0, None, "left", None),
            (5, 5, 5, 0.0, 0.0, "same", 0),
            (6, None, 4, None, 20.0, "entered", None),
        ],
    )


def test_price_band_upper_bounds_are_inclusive(market):
    bands = {
        0.0: "Free to Play",
        -1.0: "Up to $5",
        5.0: "Up to $5",
        5.01: "$5 - $10",
        10.0: "$5 - $10",
        10.01: "$10 - $20",
        20.0: "$10 - $20",
        20.01: "$20 - $40",
        40.0: "$20 - $40",
    }
    for price in [*bands, None, math.nan, math.inf]:
        market.add(price=price)
    market.add(price=40.01, indie=True, owners=3, rating=math.nan)
    market.add(price=1.0, rating=80.0)
    price_only_games = list(enumerate(bands, 1))
    assert_rows_equal(
        market.run(reports.price_bands),
        [(n, "Game", price, *[None] * 5, bands[price]) for n, price in price_only_games]
        + [(13, "Game", 40.01, True, 3, 7, None, 10, "Above $40")]
        + [(14, "Game", 1.0, None, None, None, 80.0, 10, "Up to $5")],
    )
    assert_rows_equal(
        market.run(reports.price_rating_points),
        [(n, "Game", price, None, None, None) for n, price in price_only_games[2:]]
        + [(13, "Game", 40.01, None, 10, True), (14, "Game", 1.0, 80.0, 10, None)],
    )


def test_coverage_distinguishes_invalid_from_missing_responses(market):
    market.add(3)
    failed_poll = {"response": {"result": 42, "player_count": 5}}
    for feed, valid_body, invalid_bodies in [
        ("ownership_responses", {"any": None}, [{}, [1], "{"]),
        (
            "review_responses",
            make_review_response(any=1),
            [make_review_response(), {"success": "1"}, None],
        ),
        (
            "player_responses",
            make_player_response(0),
            [failed_poll, make_player_response(2**31), ""],
        ),
    ]:
        bodies = [
            (1, valid_body),
            (1, None),
            (9, valid_body),
            *((2, body) for body in invalid_bodies),
        ]
        market.tables[feed] = [
            (n, app_id, n, body) for n, (app_id, body) in enumerate(bodies)
        ]
    statuses = enumerate(["data", "no_data", "not_fetched"], 1)
    assert_rows_equal(
        market.run(ingest.enrichment_coverage),
        [(n, "Game", s, s, s) for n, s in statuses],
    )


def test_tags_per_game_sorts_by_code_point_without_normalizing(market):
    tags = ["2D", "RPG", "RPG ", "Zombies", "a, b", "é"]
    market.tables["game_tags"] = [(9, tag) for tag in reversed(tags)]
    market.add()
    joined = "2D, RPG, RPG , Zombies, a, b, é"
    assert_rows_equal(market.run(reports.tags_per_game), [(9, 6, tags, joined)])


def test_yearly_means_ignore_nulls_per_column(market):
    market.add(day=date(2010, 1, 1), price=4.0, indie=True, owners=10, rating=math.nan)
    market.add(day=date(2010, 6, 1), price=8.0, indie=False, owners=30, rating=60.0)
    market.add(day=date(2010, 6, 1), price=9.0)
    for release_date in (
        date(2025, 12, 31),
        date(2009, 12, 31),
        date(2026, 1, 1),
        None,
    ):
        market.add(day=release_date)
    market.add_unpaid(day=date(2015, 1, 1))
    assert_rows_equal(
        market.run(reports.yearly_trends),
        [(2010, 3, 7.0, 60.0, 20.0, 40, 1), (2025, 1, 10.0, None, None, None, 0)],
    )


def test_tag_trends_require_five_games_per_year_and_break_ties_by_name(market):
    tied_tags = [f"t{n:02d}" for n in range(31)]
    market.add(5, tags=["z", *tied_tags], day=date(2018, 1, 1))
    market.add(tags="z", day=date(2018, 12, 31))
    market.add(4, tags="z", day=date(2020, 1, 1))
    market.add_unpaid(tags="z", day=date(2020, 1, 1))
    market.add(5, tags=["t30"], day=date(2025, 12, 31))
    for release_date in (date(2017, 12, 31), date(2026, 1, 1), None):
        market.add(5, tags="z", day=release_date)

    yearly_counts = [(2018, "z", 6, 1), (2025, "t30", 5, 1)]
    yearly_counts += [(2018, tag, 5, rank) for rank, tag in enumerate(tied_tags, 2)]
    assert_rows_equal(market.run(reports.tag_year_counts), yearly_counts)
    top_ten_per_year = [
        (year, rank, tag, n) for year, tag, n, rank in yearly_counts[:11]
    ]
    assert_rows_equal(market.run(reports.top_tags_per_year), top_ten_per_year)
    top_overall = [
        (1, "t30", 10),
        (2, "z", 6),
        *((n, tag, 5) for n, tag in enumerate(tied_tags[:28], 3)),
    ]
    assert_rows_equal(market.run(reports.leading_tags), top_overall)


@pytest.fixture
def niches(market):
    market.add(10, tags="a", price=4.0, owners=10, rating=90.0)
    market.add(29, tags="b", rating=50.0)
    market.add(tags="b", owners=6, rating=math.inf)
    market.add(10, tags=["Unrated"], owners=0)
    market.add(10, tags=["unowned"], rating=90.0)
    market.add(9, tags=["nine"], owners=1, rating=99.0)
    market.add_unpaid(tags=["nine", "a"], owners=1, rating=1.0)
    return market


def test_niche_map_benchmark_is_unweighted_mean_of_included_tags(niches):
    assert_rows_equal(
        niches.run(reports.niche_map),
        [
            ("a", 10, 4, 10, 90, 70),
            ("b", 30, 10, 6, 50, 70),
            ("Unrated", 10, 10, 0, None, 70),
        ],
    )


def test_leaderboards_return_top_twenty_with_null_ratings_last(niches):
    filler_rows = [(f"z{n:02d}", 10, None) for n in range(17)]
    niches.add(10, tags=[tag for tag, *_ in filler_rows])
    a, b = ("a", 10, 90), ("b", 30, 50)
    unrated = ("Unrated", 10, None)
    unowned = ("unowned", 10, 90)
    boards = {
        "most_common": [b, unrated, a, unowned],
        "best_rated": [a, unowned, b, unrated],
    }
    assert_rows_equal(
        niches.run(reports.tag_leaderboards),
        [
            (name, n, *row)
            for name in boards
            for n, row in enumerate(boards[name] + filler_rows[:16], 1)
        ],
    )


def test_engine_share_denominator_excludes_null_engines(market):
    release_date = date(2010, 1, 1)
    for engine, indie in [
        ("E", True),
        ("E", None),
        ("e", False),
        ("", True),
        (None, True),
    ]:
        market.add(day=release_date, indie=indie, metadata={"engine": engine})
    market.add_unpaid(day=release_date, metadata={"engine": "E"})
    for release_date in (
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2009, 12, 31),
        None,
    ):
        market.add(day=release_date, metadata={"engine": "E"})
    assert_rows_equal(
        market.run(reports.engine_share_by_year),
        [(2010, "E", 2, 1, 0.5), (2010, "e", 1, 0, 0.25), (2010, "", 1, 1, 0.25)]
        + [(2025, "E", 1, 0, 1)],
    )


def test_portfolios_include_free_games_and_break_ties_by_lowest_id(market):
    market.add(metadata={"publisher": "P", "developer": "D"}, rating=40.0)
    market.add(
        metadata={"publisher": "P", "developer": "D"},
        price=0.0,
        owners=100,
        rating=80.0,
    )
    market.add(
        metadata={"publisher": "P", "developer": "d"}, owners=100, rating=math.nan
    )
    market.add(metadata={"publisher": "P"}, price=math.inf, owners=5)
    market.add(2, metadata={"publisher": "P "})
    market.add(metadata={"developer": "D"}, owners=1)
    market.tables["game_metadata"].append({"app_id": 99, "publisher": "P"})
    assert_rows_equal(
        market.run(reports.publisher_portfolios),
        [("P", 4, 2, 350.0, 60, 2), ("P ", 2, 0, 0, None, 5)],
    )


def test_best_price_band_requires_ten_games_and_breaks_ties_by_lowest_price(market):
    market.add(10, tags="a", price=5.0, owners=1)
    market.add(11, tags="a", price=10.0, owners=8)
    market.add(10, tags="a", price=20.0, owners=8)
    market.add(9, tags="ab", price=50.0, owners=99)
    market.add(tags="ab", price=50.0, owners=None)
    market.add(10, tags="ab", price=0.0, owners=99)
    assert_rows_equal(
        market.run(reports.best_price_band_per_tag), [("a", "$5 - $10", 11, 8.0, 3)]
    )


def test_genre_revenue_counts_an_indie_game_once_per_genre(market):
    for owners, genres in {
        0: ["a"],
        2: ["a", "a", None],
        4: ["a", "A"],
        100: ["a"],
        9: [],
    }.items():
        market.add(indie=True, owners=owners, metadata={"genres": genres})
    for indie, owners in [(False, 9), (None, 9), (True, None)]:
        market.add(indie=indie, owners=owners, metadata={"genres": ["a"]})
    market.add_unpaid(indie=True, owners=9, metadata={"genres": ["a"]})
    expected = [("a", 4, 371.0, 10.5), ("A", 1, 14.0, 14.0)]
    assert_rows_equal(market.run(reports.indie_genre_revenue), expected)


def test_concentration_counts_equal_revenues_separately(market):
    market.add(tags=["a", "nine"], owners=8)
    market.add(6, tags=["a", "nine"], owners=2)
    market.add(2, tags=["a", "nine", "poor"])
    market.add(tags=["a", "poor"], owners=None)
    market.add(7, tags=["poor"], owners=0)
    market.add_unpaid(tags=["a", "nine"], owners=50)
    assert_rows_equal(
        market.run(reports.niche_concentration),
        [("a", 10, 70.0, 0.8, 0.4**2 + 6 * 0.1**2), ("poor", 10, 0.0, None, None)],
    )


def test_lift_is_computed_over_tagged_paid_games(market):
    market.add(9, tags="aBc", rating=80.0)
    market.add(tags="aB", rating=math.nan)
    market.add(10, tags="ad")
    market.add(20, tags="e")
    market.add(7)
    market.add_unpaid(tags="aBc", rating=1.0)
    expected = [("B", "a", 10, 2, 80), ("a", "d", 10, 2, None)]
    assert_rows_equal(market.run(mining.tag_pair_niches), expected)
