"""Reference DuckDB SQL for the time-series jobs, used by the tests to validate the Spark output."""

from nichescout.ingest.plain_sql import PLAYER_POLLS, STORE_DETAILS_PARSE

CCU_DAILY_TREND = """
SELECT *, avg(avg_ccu) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS moving_avg_7d,
       avg_ccu / nullif(max(avg_ccu) OVER (
           days RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
       ), 0) AS week_ratio
FROM (
    SELECT app_id, make_timestamp(epoch_us(collected_at))::DATE AS reading_day,
           count(*) AS n_readings, avg(ccu) AS avg_ccu, max(ccu) AS max_ccu
    FROM ccu_snapshots WHERE ccu IS NOT NULL GROUP BY ALL
)
WINDOW days AS (PARTITION BY app_id ORDER BY reading_day)
"""

OBSERVED_RETENTION = """
SELECT observed.*, CASE WHEN owners_min > 0 THEN avg_ccu / owners_min END AS observed_ratio,
       CASE WHEN owners_min > 0 THEN peak_ccu / owners_min END AS reported_ratio
FROM (
    SELECT app_id, count(*) AS n_readings, avg(ccu) AS avg_ccu, median(ccu::DOUBLE) AS median_ccu,
           max(ccu) AS max_ccu
    FROM (SELECT DISTINCT * FROM ccu_snapshots WHERE ccu IS NOT NULL) GROUP BY app_id
) AS observed
JOIN games USING (app_id) LEFT JOIN game_financials USING (app_id)
"""

CCU_COLLECTION_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM (
    SELECT app_id, lag(collected_at) OVER (PARTITION BY app_id ORDER BY collected_at) AS gap_start,
           collected_at AS gap_end
    FROM ccu_snapshots WHERE ccu IS NOT NULL
)
WHERE gap_hours > 48
"""

PRICE_HISTORY = f"""
WITH observations AS (
    SELECT app_id, fetched_at, arg_max(price_usd, response_id) AS price_usd
    FROM ({STORE_DETAILS_PARSE}) WHERE price_usd IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY app_id, price_usd ORDER BY fetched_at) AS island
    FROM observations
)
SELECT app_id, valid_from, lead(valid_from) OVER game AS valid_to, price_usd,
       lag(price_usd) OVER game AS previous_price, n_observations
FROM (
    SELECT app_id, price_usd, min(fetched_at) AS valid_from, count(*) AS n_observations
    FROM islands GROUP BY app_id, price_usd, island
)
WINDOW game AS (PARTITION BY app_id ORDER BY valid_from)
"""

PRICE_CUT_PLAYER_LIFT = f"""
SELECT *, avg_after / nullif(avg_before, 0) AS lift
FROM (
    SELECT cuts.app_id, valid_from AS cut_at, previous_price, price_usd,
           count(ccu) FILTER (fetched_at < valid_from) AS n_before,
           avg(ccu) FILTER (fetched_at < valid_from) AS avg_before,
           count(ccu) FILTER (fetched_at >= valid_from) AS n_after,
           avg(ccu) FILTER (fetched_at >= valid_from) AS avg_after
    FROM ({PRICE_HISTORY}) AS cuts
    LEFT JOIN (SELECT DISTINCT * FROM ({PLAYER_POLLS})) AS polls
           ON polls.app_id = cuts.app_id
          AND epoch_us(fetched_at) - epoch_us(valid_from) >= -48 * 3600e6
          AND epoch_us(fetched_at) - epoch_us(valid_from) < 48 * 3600e6
    WHERE 0 < price_usd AND price_usd < previous_price
    GROUP BY ALL
)
"""
