"""Test JSON parsing of the feeds. All responses, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from nichescout.ingest import (
    discovery,
    metadata,
    monitoring,
    ownership,
    player_counts,
    reviews,
    store,
)
from tests.helpers import (
    feed,
    make_player_response,
    make_review_response,
    collect_sorted_rows,
    make_store_response,
    table,
)

MALFORMED_BODIES = [
    "null",
    "12",
    '"text"',
    " ",
    "<html>Bad gateway</html>",
    '{"a": 1',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1} more',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1},',
    "[1, 2",
]


def create_responses_df(spark, feed_name, bodies, request_key_fn=lambda index: index):
    """Create a feed DataFrame with one response per body, using distinct request keys by default."""
    return feed(
        spark,
        feed_name,
        [(i, request_key_fn(i), 0, body) for i, body in enumerate(bodies)],
    )


def parse_store_column(spark, column, details):
    bodies = [make_store_response(index, **data) for index, data in enumerate(details)]
    parsed = store.parse_game_details(
        create_responses_df(spark, "store_responses", bodies, str)
    )
    return [value for _, value in collect_sorted_rows(parsed.select("app_id", column))]


def test_well_formed_body_must_be_single_json_object_or_array(spark):
    valid = [
        "{}",
        "[]",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '[{"a": 1e400}]',
        "[" + "9" * 60 + "]",
    ]
    bodies = [*MALFORMED_BODIES, *valid, None, ""]
    responses = create_responses_df(
        spark, "player_responses", bodies, lambda index: index % 2
    )
    health = monitoring.compute_daily_feed_health(
        {"player_responses": responses.union(responses)}
    )
    n = len(bodies)
    counts = (2 * n, n, 2, 2, len(MALFORMED_BODIES))
    assert collect_sorted_rows(health) == [
        ("player_responses", date(2026, 2, 2), *counts)
    ]


def test_discovery_filters_invalid_keys_and_blocklisted_names(spark):
    names = dict(
        zip(
            "123456", ["Blue DEMO", "Ghost Town", " Blue Bolt", None, 7, "Season  Pass"]
        )
    )
    invalid_keys = ["007", "+8", " 9", "1.0", "-0", "app-1", "", str(2**63)]
    first_page = {key: {"name": name} for key, name in names.items()} | dict.fromkeys(
        invalid_keys, {}
    )
    first_page |= {"-7": "not an object", str(2**63 - 1): None}
    second_page = {"1": {"name": "Blue"}, "3": {"name": "Bolt Soundtrack"}, "6": {}}
    pages = [
        (9, "0", 0, first_page),
        (2, "1", 1, second_page),
        (2, "1", 1, second_page),
        (3, "2", 2, [first_page]),
    ]
    assert collect_sorted_rows(
        discovery.discover_apps(feed(spark, "catalog_responses", pages))
    ) == [
        (-7, None, 1),
        (1, "Blue", 1),
        (3, " Blue Bolt", 1),
        (4, None, 1),
        (5, None, 1),
        (6, None, 2),
        (2**63 - 1, None, 1),
    ]


@pytest.mark.parametrize("terms, kept", [(["C++", "a.b"], [2, 3]), ([], [1, 2, 3])])
def test_blocklist_terms_are_matched_literally(spark, terms, kept):
    games = table(spark, "games", [(1, "Learn c++"), (2, "axb"), (3, None)])
    assert collect_sorted_rows(
        discovery.drop_blocklisted_names(games, terms).select("app_id")
    ) == [(i,) for i in kept]


def test_parses_only_successful_game_responses(spark):
    game = {"type": "game", "store_appid": 2**40}
    bodies = [
        {"1": {"success": True, "data": game}, "2": "something else"},
        {"1": {"success": False, "data": game}},
        {"1": {"success": 1, "data": game}},
        {"1": {"success": "true", "data": game}},
        {"1": {"success": True, "data": []}},
        make_store_response(2),
        make_store_response(1, type="dlc"),
        make_store_response(1, type="Game"),
        make_store_response(1, app_id="1"),
        make_store_response(1, app_id=1.0),
        make_store_response(1, app_id=2**63),
        [make_store_response(1)],
        json.dumps(make_store_response(1))[:-1],
        json.dumps(make_store_response(1)) + "}",
        None,
        *MALFORMED_BODIES,
    ]
    parsed = store.parse_game_details(
        create_responses_df(spark, "store_responses", bodies, lambda _: "1")
    )
    assert collect_sorted_rows(parsed.select("response_id", "app_id")) == [(0, 2**40)]


def test_parses_release_dates(spark):
    day = date(2023, 8, 21)
    valid = {
        "21 Aug, 2023": day,
        "Aug 21, 2023": day,
        "21 AUG, 2023": day,
        "aug  21,\t 2023": day,
        "2023": date(2023, 1, 1),
        "01 May, 1999": date(1999, 5, 1),
        "Feb 29, 2024": date(2024, 2, 29),
        "0001": date(1, 1, 1),
    }
    invalid = [
        "Coming soon",
        "Aug 2023",
        "21 August, 2023",
        "31 Feb, 2023",
        "Feb 29, 2023",
        "2023-08-21",
        "0000",
        "1 Jan, 0000",
        "",
        " 2023",
        "21 Aug, 2023 ",
        "2023\n",
        "021 Aug, 2023",
        "0 Aug, 2023",
        "21 Abc, 2023",
        "21 Aug,2023",
        "12023",
        "٢٠٢٣",
        2023,
        None,
    ]
    details = [{"release_date": {"date": text}} for text in [*valid, *invalid]]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert parse_store_column(spark, "release_date", details) == expected


def test_missing_price_is_zero_and_invalid_price_is_null(spark):
    final_prices = [
        {"price_overview": {"final": price}}
        for price in (1999, 50.5, None, "1999", True)
    ]
    missing = [
        {},
        *({"price_overview": overview} for overview in (None, {}, {"initial": 5})),
    ]
    assert parse_store_column(spark, "price_usd", final_prices) == [
        19.99,
        0.505,
        None,
        None,
        None,
    ]
    assert parse_store_column(spark, "price_usd", missing) == [0, 0, 0, 0]
    falsy = [{"price_overview": overview} for overview in (False, 0, 0.0, "", [])]
    assert parse_store_column(spark, "price_usd", falsy) == [0] * 5
    wrong_types = ["$9.99", "0", "null", 999, True, [{"final": 999}]]
    prices = parse_store_column(
        spark, "price_usd", [{"price_overview": value} for value in wrong_types]
    )
    assert prices == [None] * 6


def test_missing_flag_is_false_and_type_mismatches_are_null(spark):
    free_flags = [
        {},
        {"is_free": True},
        {"is_free": None},
        {"is_free": "true"},
        {"is_free": 1},
    ]
    assert parse_store_column(spark, "is_free", free_flags) == [
        False,
        True,
        None,
        None,
        None,
    ]
    names = [
        {"name": name} for name in (' "Ölmühle" 😀 ', "", 7, True, ["x"], {"a": 1})
    ]
    assert parse_store_column(spark, "name", names) == [
        ' "Ölmühle" 😀 ',
        "",
        None,
        None,
        None,
        None,
    ]
    scores = [{"metacritic": {"score": score}} for score in (88, 88.5, "88", 2**31)]
    scores.append({"metacritic": 8})
    assert parse_store_column(spark, "metacritic_score", scores) == [
        88,
        None,
        None,
        None,
        None,
    ]


def test_indie_label_requires_full_match_and_ignores_malformed_elements(spark):
    details = [
        {"genres": [{"description": "INDIE"}]},
        {
            "categories": [3, None, [], {"description": 5}, {"description": "Indie"}],
            "genres": 7,
        },
        {"genres": [{"description": "Indie Rock"}, {"description": "indie "}, {}]},
        {"genres": {"description": "Indie"}},
        {},
    ]
    assert parse_store_column(spark, "is_indie", details) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_parses_owner_ranges(spark):
    valid = {
        "1,000,000 .. 2,000,000": (1_000_000, 2_000_000),
        "1 .. 2 .. many": (1, 2),
        " 0..5,000,000,000\t": (0, 5_000_000_000),
        "9\u00a0..\u00a03": (9, 3),
    }
    invalid = [
        "20,000",
        "10 .. many",
        " .. 5",
        "1.5 .. 2",
        "1 0 .. 20",
        f"1 .. {2**63}",
    ]
    invalid += ["", 5, None]
    bodies = [{"owners": text} for text in [*valid, *invalid]] + [
        "{}",
        "[1]",
        *MALFORMED_BODIES,
    ]
    parsed = ownership.parse_ownership_responses(
        create_responses_df(spark, "ownership_responses", bodies)
    )
    ranges = [
        row[1:]
        for row in collect_sorted_rows(
            parsed.select("app_id", "owners_min", "owners_max")
        )
    ]
    assert ranges == [*valid.values(), *[(None, None)] * len(invalid)]


def test_tags_are_the_distinct_keys_of_an_object(spark):
    bodies = [
        '{"tags": {"Puzzle": 9, "2D": null, "Puzzle": {}, "caf\\u00e9, \\"x\\" ": 1}}',
        {"tags": ["Puzzle"]},
        {"tags": {}},
        {"ccu": 1},
    ]
    parsed = ownership.parse_ownership_responses(
        create_responses_df(spark, "ownership_responses", bodies)
    )
    assert parsed.count() == 4
    exploded = ownership.explode_tags(parsed)["app_id", "tag"]
    assert collect_sorted_rows(exploded) == [
        (0, "2D"),
        (0, "Puzzle"),
        (0, 'café, "x" '),
    ]


def test_review_counts_distinguish_missing_from_invalid(spark):
    bodies = [
        make_review_response(
            total_reviews=3, total_positive=2, total_negative=1, review_score_desc="OK"
        ),
        make_review_response(num_reviews=0),
        make_review_response(
            total_reviews=5,
            total_positive=None,
            total_negative="1",
            review_score_desc=4,
        ),
        make_review_response(total_reviews=2**31, total_positive=1.5),
        make_review_response(),
        {"success": 2, "query_summary": {"total_reviews": 1}},
        {"success": True, "query_summary": {"total_reviews": 1}},
        {"success": 1, "query_summary": [1]},
    ]
    parsed = reviews.earliest_reviews(
        create_responses_df(spark, "review_responses", bodies)
    )
    assert [row[:6] for row in collect_sorted_rows(parsed)] == [
        (0, 3, 2, 1, 66.67, "OK"),
        (1, 0, 0, 0, None, None),
        (2, 5, None, None, None, None),
        (3, None, None, 0, None, None),
    ]


def test_positive_pct_matches_python_float_rounding(spark):
    totals = (32, 160, 800, 4000, 20_000)
    counts = [
        (positive, total) for total in totals for positive in range(min(total, 400))
    ]
    bodies = [
        make_review_response(total_reviews=total, total_positive=positive)
        for positive, total in counts
    ]
    parsed = reviews.earliest_reviews(
        create_responses_df(spark, "review_responses", bodies)
    )
    percentages = [
        pct for _, pct in collect_sorted_rows(parsed.select("app_id", "positive_pct"))
    ]
    assert percentages == [
        round(positive / total * 100, 2) for positive, total in counts
    ]


def test_player_count_requires_success_result_and_integer_value(spark):
    invalid = [make_player_response(count) for count in (None, "5", 5.5, 2**31, True)]
    invalid += [
        {"response": {"result": result, "player_count": 5}}
        for result in (42, "1", True)
    ]
    bodies = [make_player_response(0), {"response": {"result": 1.0, "player_count": 7}}]
    compact_json = '{"response":{"player_count":%s,"result":1}}'
    bodies += [
        compact_json % count
        for count in (0, 999_999_999, 2**31 - 1, -4, 2**31, "07", "1.0")
    ]
    bodies += [compact_json % 1 + "}", "x" + compact_json % 1, *invalid, None]
    parsed = player_counts.readings(
        create_responses_df(spark, "player_responses", bodies + MALFORMED_BODIES)
    )
    assert collect_sorted_rows(parsed.select("app_id", "ccu")) == [
        (0, 0),
        (1, 7),
        (2, 0),
        (3, 999_999_999),
        (4, 2**31 - 1),
        (5, -4),
    ]


def test_metadata_uses_first_hit_first_engine_and_last_companies(spark):
    def make_company(name, **roles):
        return {"company": {"name": name} if name else {}, **roles}

    full_hit = {
        "id": 5,
        "game_engines": [{"name": "E1"}, {"name": "E2"}],
        "genres": [{"name": "G"}, {"id": 1}, 3, {"name": "G"}],
        "themes": "none",
        "involved_companies": [
            make_company("A", developer=True, publisher=True),
            make_company("B", developer=True, publisher=1),
            None,
        ],
    }
    unnamed_company_hit = {
        "involved_companies": [
            make_company("A", developer=True),
            make_company(None, developer=True),
        ]
    }
    no_hits = [[], [{}, full_hit], [7], {"message": "error"}, *MALFORMED_BODIES]
    bodies = [[full_hit, {"id": 6}], [unnamed_company_hit], *no_hits]
    hits = metadata.flatten_metadata_responses(
        create_responses_df(spark, "metadata_responses", bodies, str)
    )
    assert collect_sorted_rows(hits.drop("fetched_at", "response_id", "hit_name")) == [
        ("0", "B", "A", "E1", ["G", None, None, "G"], [], [], 5),
        ("1", None, None, None, [], [], [], None),
    ]


def test_match_audit_measures_edit_distance_in_code_points(spark):
    hits = {
        " Ölmühle": "ÖLMÜHLE  ",
        "灯台😀x": "灯台😁y",
        "abc": "axy",
        "": "",
        "nameless": 5,
    }
    games = table(spark, "games", [*enumerate(hits), (8, None), (9, "never searched")])
    responses = [
        (i, name, 0, [{"name": hit}]) for i, (name, hit) in enumerate(hits.items())
    ]
    audit = metadata.audit_name_matches(
        games, feed(spark, "metadata_responses", responses)
    )
    assert collect_sorted_rows(audit.select("app_id", "edit_distance", "suspect")) == [
        (0, 0, False),
        (1, 2, False),
        (2, 2, True),
        (3, 0, False),
        (4, None, True),
    ]


def test_rejects_body_with_injected_end_sentinel(spark):
    injected_body = json.dumps(make_player_response(5)) + ',"end-7c1f09b2"]junk'
    assert player_counts.readings(
        create_responses_df(spark, "player_responses", [injected_body])
    ).isEmpty()


def test_counts_valid_bodies_exceeding_parser_limits(spark):
    within_limits = [
        "{}",
        "{" + " " * 5000,
        None,
        json.dumps({"a": "x" * 10**6}),
        json.dumps([[]] * 2000),
    ]
    over_limits = [
        {"a": "x" * 21_000_000},
        {"k" * 60_000: 1},
        "[" * 1100 + "]" * 1100,
        [10**1100],
    ]
    responses = create_responses_df(
        spark, "player_responses", within_limits + over_limits
    )
    rejection_counts = monitoring.count_parser_rejections({"polls": responses})
    assert collect_sorted_rows(rejection_counts) == [("polls", 9, 21_000_009, 5, 4, 5)]
