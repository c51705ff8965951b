"""DuckDB reference queries for the reports, used by the tests to validate the Spark jobs."""

from nichescout.ingest.plain_sql import LANDED_TAG_SETS, REVIEW_ANSWERS
from nichescout.scoring.plain_sql import CATALOG_WIDE

_BAND_LABELS = (
    "['Free to Play', 'Up to $5', '$5 - $10', '$10 - $20', '$20 - $40', 'Above $40']"
)

_PRICED = f"""(
    SELECT *, year(release_date)::INT AS release_year, owners_min * price_usd * 0.35e0 AS revenue,
           CASE WHEN price_usd = 0 THEN 1 WHEN price_usd <= 5 THEN 2 WHEN price_usd <= 10 THEN 3
                WHEN price_usd <= 20 THEN 4 WHEN price_usd <= 40 THEN 5 ELSE 6 END AS band_order,
           {_BAND_LABELS}[band_order] AS price_band
    FROM ({CATALOG_WIDE})
)"""
_PAID = f"(SELECT * FROM {_PRICED} WHERE price_usd > 0)"
PAID_GAMES_BY_TAG = f"(SELECT * FROM {_PAID} JOIN game_tags USING (app_id))"

MARKET_KPIS = f"""
SELECT count(*) AS n_games, count(*) FILTER (is_indie) AS n_indie,
       (SELECT avg(price_usd) FROM {_PAID}) AS avg_price,
       (SELECT count(*) FROM game_tags) AS n_tag_rows
FROM games
"""

ENGINE_SHARE_BY_YEAR = f"""
SELECT release_year, engine, count(*) AS n_games, count(*) FILTER (is_indie) AS n_indie,
       count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS year_share
FROM {_PAID} JOIN game_metadata USING (app_id)
WHERE release_year BETWEEN 2010 AND 2025 AND engine IS NOT NULL
GROUP BY release_year, engine
"""

PUBLISHER_PORTFOLIOS = """
SELECT publisher, count(*) AS n_games, count(DISTINCT developer) AS n_developers,
       coalesce(sum(owners_min * price_usd * 0.35e0) FILTER (isfinite(price_usd)), 0)
           AS total_revenue,
       avg(positive_pct) FILTER (isfinite(positive_pct)) AS avg_rating,
       first(app_id ORDER BY owners_min DESC NULLS LAST, app_id) AS top_app_id
FROM games JOIN game_metadata USING (app_id)
LEFT JOIN game_financials USING (app_id) LEFT JOIN game_reviews USING (app_id)
WHERE publisher IS NOT NULL GROUP BY publisher
"""

TAGS_PER_GAME = """
SELECT app_id, count(*)::INT AS n_tags, list(tag ORDER BY tag) AS tags,
       string_agg(tag, ', ' ORDER BY tag) AS tag_string
FROM game_tags GROUP BY app_id
"""

FREQUENT_TAGS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS position, tag, count(*) AS n_games
FROM game_tags GROUP BY tag HAVING n_games >= 10
"""

TAG_STATS = f"""
SELECT row_number() OVER (ORDER BY n_games DESC, tag)::INT AS position,
       * REPLACE (CASE WHEN avg_playtime < 0 THEN 0 ELSE avg_playtime END AS avg_playtime)
FROM (
    SELECT tag, count(*) AS n_games, avg(price_usd) AS avg_price, avg(owners_min) AS avg_owners,
           avg(positive_pct) AS avg_rating, avg(nullif(median_playtime, 0)) AS avg_playtime
    FROM {PAID_GAMES_BY_TAG} GROUP BY tag HAVING n_games >= 10
)
"""

TAG_LEADERBOARDS = f"""
SELECT * FROM (
    SELECT 'most_common' AS board, position, tag, n_games, avg_rating FROM ({TAG_STATS})
    UNION ALL
    SELECT 'best_rated',
           row_number() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST, tag)::INT,
           tag, n_games, avg_rating
    FROM ({TAG_STATS})
)
WHERE position <= 20
"""

NICHE_MAP = f"""
SELECT tag, n_games, avg_price, avg_owners, avg_rating, avg(avg_rating) OVER () AS benchmark_rating
FROM ({TAG_STATS}) WHERE avg_owners IS NOT NULL
"""

NICHE_REPORT = f"""
WITH niches AS ({NICHE_MAP})
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, tag)::INT AS position,
       * EXCLUDE (benchmark_rating), printf('%.1f%%', avg_rating) AS rating_text,
       printf('%,d', printf('%.0f', avg_owners)::HUGEINT) AS owners_text,
       printf('$%.2f', avg_price) AS price_text
FROM niches
WHERE round(avg_rating, 9) >= round(benchmark_rating, 9)
  AND n_games <= (SELECT round(quantile_cont(n_games, 0.35), 9) FROM niches)
"""

PRICE_BANDS = f"""
SELECT app_id, name, price_usd, is_indie, owners_min, median_playtime, positive_pct, total_reviews,
       price_band
FROM {_PRICED}
"""

PRICE_BAND_SUMMARY = f"""
SELECT * FROM (SELECT unnest(range(1, 7))::INT AS band_order, unnest({_BAND_LABELS}) AS price_band)
LEFT JOIN (
    SELECT band_order, count(*) AS n_games, avg(owners_min) AS avg_owners,
           avg(positive_pct) AS avg_rating, avg(total_reviews) AS avg_reviews
    FROM {_PRICED} GROUP BY band_order
) USING (band_order)
"""

PRICE_RATING_POINTS = f"""
SELECT app_id, name, price_usd, positive_pct, total_reviews, is_indie FROM {_PAID}
"""

BEST_PRICE_BAND_PER_TAG = f"""
SELECT tag, price_band, count(*) AS n_games, avg(owners_min) AS avg_owners,
       count(*) OVER (PARTITION BY tag) AS n_bands
FROM {PAID_GAMES_BY_TAG} WHERE owners_min IS NOT NULL
GROUP BY tag, band_order, price_band HAVING n_games >= 10
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY avg_owners DESC, band_order) = 1
"""

YEARLY_TRENDS = f"""
SELECT release_year, count(*) AS n_releases, avg(price_usd) AS avg_price,
       avg(positive_pct) AS avg_rating, avg(owners_min) AS avg_owners,
       try_cast(sum(owners_min) AS BIGINT) AS total_owners, count(*) FILTER (is_indie) AS n_indie
FROM {_PAID} WHERE release_year BETWEEN 2010 AND 2025 GROUP BY release_year
"""

TAG_YEAR_COUNTS = f"""
SELECT release_year, tag, count(*) AS n_games,
       row_number() OVER (PARTITION BY release_year ORDER BY count(*) DESC, tag)::INT AS position
FROM {PAID_GAMES_BY_TAG} WHERE release_year BETWEEN 2018 AND 2025
GROUP BY release_year, tag HAVING n_games >= 5
"""

TOP_TAGS_PER_YEAR = f"""
SELECT release_year, position, tag, n_games FROM ({TAG_YEAR_COUNTS}) WHERE position <= 10
"""

LEADING_TAGS = f"""
SELECT row_number() OVER (ORDER BY sum(n_games) DESC, tag)::INT AS position, tag,
       sum(n_games)::BIGINT AS n_games
FROM ({TAG_YEAR_COUNTS}) GROUP BY tag ORDER BY 1 LIMIT 30
"""

TAG_TREND_SERIES = f"""
SELECT tag, release_year, n_games FROM ({TAG_YEAR_COUNTS})
WHERE tag IN (SELECT tag FROM ({LEADING_TAGS}) WHERE position <= 6)
"""

TAG_GROWTH = f"""
SELECT tag, release_year,
       len([year FOR year IN years IF year = release_year]) AS n_games,
       len([year FOR year IN years IF year = release_year - 1]) AS n_previous,
       (n_games - n_previous) / nullif(n_previous, 0) AS growth, n_games / n_in_year AS year_share
FROM (
    SELECT tag, years, unnest(range(2019, 2026))::INT AS release_year
    FROM (
        SELECT tag, list(release_year) AS years FROM {PAID_GAMES_BY_TAG}
        WHERE release_year BETWEEN 2018 AND 2025 GROUP BY tag HAVING count(*) >= 10
    )
)
LEFT JOIN (SELECT release_year, count(*) AS n_in_year FROM {_PAID} GROUP BY release_year)
     USING (release_year)
"""

INDIE_GENRE_REVENUE = f"""
SELECT genre, count(*) AS n_games, sum(revenue) AS total_revenue, median(revenue) AS median_revenue
FROM (
    SELECT unnest(list_distinct(genres)) AS genre, revenue
    FROM {_PAID} JOIN game_metadata USING (app_id) WHERE is_indie AND owners_min IS NOT NULL
)
WHERE genre IS NOT NULL GROUP BY genre
"""

NICHE_CONCENTRATION = f"""
SELECT tag, len(revenues) AS n_games, total_revenue,
       CASE WHEN total_revenue > 0 THEN list_sum(revenues[:5]) / total_revenue END AS top5_share,
       CASE WHEN total_revenue > 0
            THEN list_sum([(revenue / total_revenue) ** 2 FOR revenue IN revenues]) END AS hhi
FROM (
    SELECT tag, list_reverse_sort(list(coalesce(revenue, 0))) AS revenues,
           sum(coalesce(revenue, 0)) AS total_revenue
    FROM {PAID_GAMES_BY_TAG} GROUP BY tag HAVING count(*) >= 10
)
"""

REVIEW_BASED_REVENUE = f"""
SELECT app_id, total_reviews * low AS owners_low, total_reviews * (low + 10) AS owners_high,
       owners_low * price_usd * 0.35e0 AS revenue_low,
       owners_high * price_usd * 0.35e0 AS revenue_high,
       CASE WHEN owners_min IS NOT NULL AND owners_max IS NOT NULL
            THEN owners_low <= owners_max AND owners_high >= owners_min END AS agrees
FROM (
    SELECT *, (CASE WHEN total_reviews < 100 THEN 70 WHEN total_reviews < 1000 THEN 50
                    WHEN total_reviews <= 10000 THEN 40 ELSE 30 END)::BIGINT AS low
    FROM {_PAID} WHERE total_reviews > 0
)
"""

RECENT_POINT_AND_CLICK_GAMES = f"""
SELECT app_id, name, price_usd, total_reviews FROM {PAID_GAMES_BY_TAG}
WHERE tag = 'Point & Click' AND release_date >= DATE '2018-01-01' AND price_usd >= 5
"""

CRITIC_PLAYER_GAP = f"""
SELECT tag, count(*) AS n_games, avg(metacritic_score) AS avg_critic_score,
       avg(positive_pct) AS avg_rating, avg(positive_pct - metacritic_score) AS avg_gap
FROM {PAID_GAMES_BY_TAG} WHERE metacritic_score IS NOT NULL AND positive_pct IS NOT NULL
GROUP BY tag HAVING n_games >= 10
"""

TAG_MOMENTUM = f"""
WITH landed AS (
    SELECT app_id, unnest(tags) AS tag, true AS has
    FROM ({LANDED_TAG_SETS}) SEMI JOIN game_tags USING (app_id)
), stored AS (
    SELECT DISTINCT app_id, tag, true AS had FROM game_tags SEMI JOIN landed USING (app_id)
)
SELECT tag, count(had AND has) AS n_kept, count(*) - count(had) AS n_gained,
       count(*) - count(has) AS n_lost, (n_gained - n_lost) / nullif(count(had), 0) AS growth
FROM stored FULL JOIN landed USING (app_id, tag) GROUP BY tag
"""

REVIEW_VELOCITY = f"""
SELECT app_id, first_at, last_at, totals[-1] AS total_reviews,
       totals[-1]::BIGINT - totals[1] AS new_reviews, new_reviews / days AS reviews_per_day
FROM (
    SELECT app_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
           (epoch_us(last_at) - epoch_us(first_at)) / 86400e6 AS days,
           list(total ORDER BY fetched_at, response_id) AS totals
    FROM ({REVIEW_ANSWERS}) WHERE stated_total IS NOT NULL GROUP BY app_id
)
WHERE days >= 1
"""
