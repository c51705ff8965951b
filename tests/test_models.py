"""Test the models against closed-form solutions and on held-out games and dates."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from nichescout.models import forecast, hits, queries, regressions, tagging
from nichescout.scoring.plain_sql import CATALOG_WIDE
from nichescout.sources.tables import read_tables
from tests.helpers import (
    KNOWN_GAMES_BY_TAG,
    assert_rows_equal,
    at,
    build_incidence_matrix,
    collect_sorted_rows,
    run_sql,
    table,
    get_tags_by_game,
)

OLD, RECENT = date(2023, 12, 31), date(2024, 1, 1)


def test_owner_regression_requires_two_distinct_review_counts(spark):
    games = [{"app_id": i, "is_indie": i <= 3 or None} for i in range(1, 7)]
    owners = [
        (1, 0, 600),
        (2, 20_000, 40_000),
        (3, -1, 5),
        (4, 1, 9),
        (5, 2**62, 2**62),
    ]
    estimates = regressions.estimate_owners_from_reviews(
        table(spark, "games", games),
        table(spark, "game_financials", owners),
        table(
            spark,
            "game_reviews",
            [(1, 10), (2, 100), (3, 1000), (4, 7), (5, 7), (6, 0)],
        ),
    )
    expected_indie = [(i, "indie", math.log(3), 2.0, 3.0 * 100**i) for i in (1, 2, 3)]
    assert_rows_equal(
        estimates,
        [
            *expected_indie,
            (4, "other", None, None, None),
            (5, "other", None, None, None),
        ],
    )


def test_rating_effects_match_closed_form_ridge_solution(spark, catalogue):
    training_filter = (
        "price_usd > 0 AND total_reviews >= 10 AND positive_pct IS NOT NULL"
    )
    training_sql = (
        f"SELECT app_id, positive_pct FROM ({CATALOG_WIDE}) WHERE {training_filter}"
    )
    ratings = dict(collect_sorted_rows(run_sql(training_sql, catalogue)))
    tag_sets = get_tags_by_game("game_tags", catalogue)
    tags, incidence = build_incidence_matrix(
        {game: tag_sets.get(game, set()) for game in ratings}
    )
    features = np.flatnonzero(incidence.sum(axis=0) >= 10)
    design = np.column_stack([np.ones(len(incidence)), incidence[:, features]])
    penalty = np.sqrt(10) * np.eye(len(features) + 1)[1:]
    targets = [*ratings.values(), *[0] * len(features)]
    intercept, *effects = np.linalg.lstsq(np.vstack([design, penalty]), targets)[
        0
    ].tolist()
    assert_rows_equal(
        queries.tag_rating_effects(spark, catalogue),
        [
            (tags[feature], int(incidence[:, feature].sum()), effect, intercept)
            for feature, effect in zip(features, effects)
        ],
    )


def test_hit_probabilities_rank_held_out_games_without_label_leakage(spark, catalogue):
    games, financials, tags = read_tables(
        spark, catalogue, "games", "game_financials", "game_tags"
    )
    predictions = collect_sorted_rows(
        hits.predict_hit_probabilities(games, financials, tags)
    )
    holdout_sql = f"""SELECT app_id, owners_min >= 50000 FROM ({CATALOG_WIDE})
                 WHERE price_usd > 0 AND year(release_date) >= 2024"""
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        run_sql(holdout_sql, catalogue)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    positive_scores = [probability for _, is_hit, probability in predictions if is_hit]
    negative_scores = [
        probability for _, is_hit, probability in predictions if is_hit is False
    ]
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.65

    training_financials = financials.join(
        games.filter(F.col("release_date") < RECENT), "app_id", "semi"
    )
    unlabelled = collect_sorted_rows(
        hits.predict_hit_probabilities(games, training_financials, tags)
    )
    assert [row[2] for row in unlabelled] == pytest.approx(
        [row[2] for row in predictions], abs=1e-6
    )


@pytest.mark.parametrize("owners", [[], [0, 0], [50_000, 50_000], [0, 50_000]])
def test_hit_probabilities_handle_empty_or_minimal_training_data(spark, owners):
    games = [
        {"app_id": game, "release_date": day, "price_usd": 5.0}
        for game, day in enumerate([OLD, OLD, RECENT, None])
    ]
    [(game, is_hit, probability)] = collect_sorted_rows(
        hits.predict_hit_probabilities(
            table(spark, "games", games),
            table(spark, "game_financials", enumerate(owners)),
            table(spark, "game_tags", [(2, "Never seen before")]),
        )
    )
    assert (game, is_hit) == (2, None) and 0 < probability < 1


def test_tag_suggestions_beat_popularity_baseline_without_label_leakage(
    spark, catalogue
):
    games, metadata, tags = read_tables(
        spark, catalogue, "games", "game_metadata", "game_tags"
    )
    suggestions = collect_sorted_rows(tagging.suggest_tags(games, metadata, tags))
    true_tags = get_tags_by_game("game_tags", catalogue)
    training = get_tags_by_game(
        f"{KNOWN_GAMES_BY_TAG} WHERE year(release_date) < 2024", catalogue
    )
    holdout_ids = [
        game
        for (game,) in collect_sorted_rows(games.select("app_id"))
        if game not in training
    ]
    tag_counts = Counter(tag for game_tags in training.values() for tag in game_tags)

    assert [row[:2] for row in suggestions] == [
        (game, n) for game in holdout_ids for n in range(1, 6)
    ]
    assert len(
        {(game, tag) for game, _, tag in suggestions if tag in tag_counts}
    ) == len(suggestions)
    n_correct = sum(tag in true_tags.get(game, ()) for game, _, tag in suggestions)
    top_tags = {tag for tag, _ in tag_counts.most_common(5)}
    n_baseline_correct = sum(
        len(top_tags & true_tags.get(game, set())) for game in holdout_ids
    )
    assert n_correct >= 1.1 * n_baseline_correct
    training_tags = tags.join(
        games.filter(F.col("release_date") < RECENT), "app_id", "left_semi"
    )
    assert (
        collect_sorted_rows(tagging.suggest_tags(games, metadata, training_tags))
        == suggestions
    )


def test_tag_suggestions_are_limited_to_training_vocabulary(spark):
    suggestions = tagging.suggest_tags(
        table(spark, "games", [(1, None, OLD), (2, None, OLD), (3, None, None)]),
        table(spark, "game_metadata", [{"app_id": 3, "genres": [None]}]),
        table(spark, "game_tags", [(1, "a"), (1, "b"), (3, "c")]),
    )
    assert collect_sorted_rows(suggestions) == [
        (2, 1, "a"),
        (2, 2, "b"),
        (3, 1, "a"),
        (3, 2, "b"),
    ]


def test_forecasts_beat_last_value_baseline(spark, catalogue):
    baseline = collect_sorted_rows(
        run_sql(
            """
        WITH levels AS (
            SELECT app_id, collected_at::DATE AS day, avg(ccu) AS level
            FROM ccu_snapshots GROUP BY ALL
        ), week AS (SELECT max(day) - 6 AS first_day FROM levels)
        SELECT app_id, day, level, last_level
        FROM (
            SELECT app_id, first_day + unnest(range(7))::INT AS day,
                   arg_max(level, day) AS last_level
            FROM levels JOIN week ON day < first_day
            GROUP BY app_id, first_day HAVING count(level) >= 14
        ) LEFT JOIN levels USING (app_id, day)
        """,
            catalogue,
        )
    )
    predictions = collect_sorted_rows(queries.players_forecast(spark, catalogue))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]

    def sum_abs_log_errors(rows):
        pairs = [
            (predicted, actual) for *_, actual, predicted in rows if actual is not None
        ]
        return sum(
            abs(math.log1p(predicted) - math.log1p(actual))
            for predicted, actual in pairs
        )

    assert sum_abs_log_errors(predictions) <= 0.85 * sum_abs_log_errors(baseline)


def test_forecasts_are_finite_and_independent_of_holdout_values(spark):
    def run_backtest(holdout_ccu):
        history = [(1, 0 if day < 7 else 2**31 - 1, at(24 * day)) for day in range(14)]
        history += [(2, -5, at(24 * day)) for day in range(14)]
        history += [(3, 9 if day else None, at(24 * day)) for day in range(14)]
        history += [(4, 3**day, at(24 * (day - 40_000))) for day in range(14)]
        holdout_rows = [
            (1, holdout_ccu, at(24 * 14)),
            (3, 9, at(24 * 15)),
            (9, None, at(24 * 20)),
        ]
        snapshots = table(spark, "ccu_snapshots", history + holdout_rows)
        return collect_sorted_rows(forecast.backtest(snapshots).drop("actual_ccu"))

    predictions = run_backtest(0)
    holdout_dates = [date(2026, 2, day) for day in range(16, 23)]
    assert [row[:2] for row in predictions] == [
        (game, day) for game in (1, 2, 4) for day in holdout_dates
    ]
    assert all(0 <= ccu < math.inf for *_, ccu in predictions)
    assert [row[2] for row in run_backtest(1_000_000)] == pytest.approx(
        [row[2] for row in predictions]
    )
