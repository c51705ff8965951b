"""DuckDB reference queries for scoring. Tests compare the Spark jobs' output against them."""

from __future__ import annotations

from collections.abc import Iterable

from nichescout.rules import (
    ADULT_TAGS,
    HIGH_EFFORT_TAGS,
    LOW_EFFORT_TAGS,
    MEDIUM_EFFORT_TAGS,
)


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _norm(column: str) -> str:
    value_range = f"nullif(max({column}) OVER () - min({column}) OVER (), 0)"
    return f"coalesce(({column} - min({column}) OVER ()) / {value_range} * 100, 0)"


CATALOG_WIDE = """
SELECT app_id, name, release_date, is_indie, is_free, price_usd, metacritic_score,
       owners_min, owners_max, average_playtime, median_playtime, peak_ccu,
       total_reviews, positive_reviews, negative_reviews,
       CASE WHEN isfinite(positive_pct) THEN positive_pct END AS positive_pct, review_score_desc
FROM games LEFT JOIN game_financials USING (app_id) LEFT JOIN game_reviews USING (app_id)
WHERE isfinite(price_usd)
"""

COMPLEXITY_SCORES = f"""
SELECT *, greatest(1, least(10, 5 + 2 * n_high + 0.5e0 * n_medium - 0.5e0 * n_low))
              AS complexity_score
FROM (
    SELECT app_id,
           count(*) FILTER (tag IN ({_to_sql_list(HIGH_EFFORT_TAGS)})) AS n_high,
           count(*) FILTER (tag IN ({_to_sql_list(MEDIUM_EFFORT_TAGS)})) AS n_medium,
           count(*) FILTER (tag IN ({_to_sql_list(LOW_EFFORT_TAGS)})) AS n_low
    FROM games LEFT JOIN game_tags USING (app_id) GROUP BY app_id
)
"""

_IS_ADULT = f"app_id IN (SELECT app_id FROM game_tags WHERE tag IN ({_to_sql_list(ADULT_TAGS)}))"

ELIGIBILITY_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN NOT coalesce(isfinite(price_usd), false) THEN 1
                WHEN price_usd <= 0 THEN 2
                WHEN price_usd < 3 THEN 3
                WHEN coalesce(total_reviews, 0) < 10 THEN 4
                WHEN {_IS_ADULT} THEN 5
                ELSE 6 END AS dropped_at
    FROM games LEFT JOIN game_reviews USING (app_id)
)
SELECT step, filter_name,
       (SELECT count(*) FROM fates WHERE dropped_at = step) AS n_dropped,
       (SELECT count(*) FROM fates WHERE dropped_at > step) AS n_left
FROM (VALUES (1, 'priced'), (2, 'paid'), (3, 'min_price'), (4, 'min_reviews'), (5, 'not_adult'))
     AS steps(step, filter_name)
"""

_RESCALED = f"""
SELECT *,
       {_norm("revenue_estimate")} AS revenue_estimate_norm,
       {_norm("revenue_per_review")} AS revenue_per_review_norm,
       {_norm("positive_pct")} AS positive_pct_norm,
       {_norm("ccu_to_owners_ratio")} AS ccu_to_owners_ratio_norm
FROM (
    SELECT app_id, name, release_date, is_indie, is_free, price_usd, owners_min, total_reviews,
           coalesce(positive_pct, 0) AS positive_pct,
           coalesce(owners_min * price_usd * 0.35e0, 0) AS revenue_estimate,
           revenue_estimate / total_reviews AS revenue_per_review,
           coalesce(CASE WHEN owners_min > 0 THEN peak_ccu / owners_min END, 0)
               AS ccu_to_owners_ratio,
           complexity_score
    FROM ({CATALOG_WIDE}) JOIN ({COMPLEXITY_SCORES}) USING (app_id)
    WHERE price_usd >= 3 AND total_reviews >= 10 AND NOT {_IS_ADULT}
)
"""


def _weighted_score_sql(
    revenue: float = 0.40, rating: float = 0.35, retention: float = 0.25
) -> str:
    return f"""
    SELECT *, ({revenue}e0 * revenue_per_review_norm + {rating}e0 * positive_pct_norm
               + {retention}e0 * ccu_to_owners_ratio_norm) / complexity_score AS raw_score
    FROM ({_RESCALED})
    """


def _ranking_sql(weighted_sql: str) -> str:
    return f"""
    SELECT app_id, name, release_date, is_indie, is_free, price_usd, owners_min, total_reviews,
           positive_pct, revenue_estimate, revenue_per_review, ccu_to_owners_ratio,
           complexity_score, opportunity_score,
           row_number() OVER (
               ORDER BY round(opportunity_score, 9) DESC, complexity_score,
                        round(positive_pct, 9) DESC, round(revenue_per_review, 9) DESC, app_id
           ) AS rank
    FROM (SELECT *, {_norm("raw_score")} AS opportunity_score FROM ({weighted_sql}))
    """


SCALED_FEATURES = f"""
SELECT app_id, revenue_estimate_norm, revenue_per_review_norm, positive_pct_norm,
       ccu_to_owners_ratio_norm, raw_score
FROM ({_weighted_score_sql()})
"""

OPPORTUNITY_SCORING = _ranking_sql(_weighted_score_sql())

TOP_OPPORTUNITIES = f"""
SELECT row_number() OVER (ORDER BY round(opportunity_score, 9) DESC, app_id)::INT AS position,
       app_id, name, price_usd, revenue_estimate, positive_pct, complexity_score, opportunity_score
FROM ({OPPORTUNITY_SCORING}) QUALIFY position <= 20
"""

RANKING_WITH_TAGS = f"""
SELECT ranking.*, coalesce(tags, '') AS tags
FROM ({OPPORTUNITY_SCORING}) AS ranking
LEFT JOIN (SELECT app_id, string_agg(tag, ', ' ORDER BY tag) AS tags FROM game_tags GROUP BY app_id)
     USING (app_id)
"""

RANKING_TAG_SEARCH = f"""
WITH shortlist AS (
    SELECT rank, app_id, name, complexity_score, opportunity_score, tags
    FROM ({RANKING_WITH_TAGS})
    WHERE is_indie AND complexity_score <= 6 AND round(opportunity_score, 9) BETWEEN 10 AND 100
), matches AS (
    SELECT 'substring' AS match_mode, * FROM shortlist
    WHERE contains(tags, 'Singleplayer') AND contains(tags, 'RPG')
    UNION ALL
    SELECT 'exact', * FROM shortlist
    WHERE app_id IN (SELECT app_id FROM game_tags WHERE tag = 'Singleplayer')
      AND app_id IN (SELECT app_id FROM game_tags WHERE tag = 'RPG')
)
SELECT *, count(*) OVER (PARTITION BY match_mode) AS total_matches
FROM matches QUALIFY row_number() OVER (PARTITION BY match_mode ORDER BY rank) <= 25
"""

RANKING_EXPORT = f"""
SELECT rank, name, printf('$%.2f', price_usd) AS price,
       CASE WHEN revenue_estimate >= 1e6 THEN printf('$%.2fM', revenue_estimate / 1e6)
            WHEN revenue_estimate >= 1e3 THEN printf('$%.0fK', revenue_estimate / 1e3)
            ELSE printf('$%.0f', revenue_estimate) END AS revenue,
       printf('%.1f%%', positive_pct) AS rating, complexity_score,
       printf('%.1f', round(opportunity_score, 9)) AS score, tags
FROM ({RANKING_WITH_TAGS}) WHERE complexity_score <= 6
"""

TOP_GAMES_PER_TAG = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY rank)::INT AS position,
       app_id, name, rank, opportunity_score, count(*) OVER (PARTITION BY tag) AS n_scored
FROM ({OPPORTUNITY_SCORING}) JOIN game_tags USING (app_id) QUALIFY position <= 3
"""

SCORE_WEIGHT_SENSITIVITY = f"""
SELECT scenario, app_id, opportunity_score, rank,
       max(rank) OVER game - min(rank) OVER game AS rank_spread
FROM (
    SELECT 'base' AS scenario, * FROM ({OPPORTUNITY_SCORING})
    UNION ALL SELECT 'revenue', * FROM ({_ranking_sql(_weighted_score_sql(0.6, 0.2, 0.2))})
    UNION ALL SELECT 'rating', * FROM ({_ranking_sql(_weighted_score_sql(0.2, 0.6, 0.2))})
    UNION ALL SELECT 'retention', * FROM ({_ranking_sql(_weighted_score_sql(0.2, 0.2, 0.6))})
)
WINDOW game AS (PARTITION BY app_id)
"""

NICHE_OPPORTUNITIES = f"""
SELECT row_number() OVER (ORDER BY round(avg_score, 9) DESC, tag)::INT AS position, *
FROM (
    SELECT tag, count(*) AS n_games, avg(opportunity_score) AS avg_score,
           avg(complexity_score) AS avg_complexity, avg(revenue_estimate) AS avg_revenue,
           count(*) FILTER (is_indie) / count(*) AS indie_share
    FROM ({OPPORTUNITY_SCORING}) JOIN game_tags USING (app_id) GROUP BY tag HAVING n_games >= 10
)
"""
