"""DuckDB reference queries that define the expected output of the poll streams in tests.

The other streams must match their batch loads; see `nichescout.ingest.plain_sql`.
"""

from nichescout.ingest.plain_sql import PLAYER_POLLS

_READINGS = f"(SELECT DISTINCT * FROM ({PLAYER_POLLS}) WHERE ccu IS NOT NULL)"

HOURLY_PLAYERS = f"""
SELECT app_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_readings, min(ccu) AS min_ccu, max(ccu) AS max_ccu, avg(ccu) AS avg_ccu
FROM {_READINGS} GROUP BY ALL
"""

LIVE_PLAYERS = f"""
SELECT live.*, CASE WHEN owners_min > 0 THEN latest_ccu / owners_min END AS live_ratio
FROM (
    SELECT app_id, last(ccu ORDER BY fetched_at, response_id) AS latest_ccu,
           max(fetched_at) AS latest_at, max(ccu) AS record_ccu,
           first(fetched_at ORDER BY ccu DESC, fetched_at) AS record_at
    FROM {_READINGS} GROUP BY app_id
) AS live
JOIN games USING (app_id) LEFT JOIN game_financials USING (app_id)
"""

POLL_OUTAGES = f"""
WITH failures AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER game) AS pause
    FROM (SELECT DISTINCT * FROM ({PLAYER_POLLS}) WHERE ccu IS NULL)
    WINDOW game AS (PARTITION BY app_id ORDER BY fetched_at)
)
SELECT app_id, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at,
       count(*) AS n_failures
FROM (
    SELECT *, count(*) FILTER (pause > 3 * 3600e6) OVER (PARTITION BY app_id ORDER BY fetched_at)
                  AS episode
    FROM failures
)
GROUP BY app_id, episode
"""

TAG_AUDIENCE = f"""
SELECT tag, reading_day, count(*) AS n_games, sum(peak)::BIGINT AS audience
FROM (
    SELECT app_id, make_timestamp(epoch_us(fetched_at))::DATE AS reading_day, max(ccu) AS peak
    FROM {_READINGS} GROUP BY ALL
)
JOIN games USING (app_id) JOIN game_tags USING (app_id) GROUP BY ALL
"""
