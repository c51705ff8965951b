"""Brute-force DuckDB reference queries for testing the mining jobs that SQL can express."""

from nichescout.reports.plain_sql import PAID_GAMES_BY_TAG

GAME_SIMILARITIES = """
WITH tagged AS (
    SELECT app_id, tag, count(*) OVER (PARTITION BY app_id) AS n_tags
    FROM (SELECT DISTINCT * FROM game_tags) JOIN games USING (app_id) QUALIFY n_tags >= 10
)
SELECT a.app_id, b.app_id AS competitor_id, count(*)::INT AS n_shared,
       n_shared / (a.n_tags + b.n_tags - n_shared) AS similarity
FROM tagged AS a JOIN tagged AS b ON a.tag = b.tag AND a.app_id <> b.app_id
GROUP BY a.app_id, b.app_id, a.n_tags, b.n_tags
"""

CLOSEST_COMPETITORS = f"""
SELECT app_id,
       row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, competitor_id)::INT
           AS position,
       competitor_id, n_shared, similarity
FROM ({GAME_SIMILARITIES}) WHERE similarity >= 0.8e0 QUALIFY position <= 5
"""

TAG_PAIR_NICHES = f"""
WITH tagged AS (
    SELECT app_id, tag, positive_pct, count(*) OVER (PARTITION BY tag) AS n_with_tag
    FROM (SELECT DISTINCT * FROM {PAID_GAMES_BY_TAG})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_games,
       count(*) * (SELECT count(DISTINCT app_id) FROM tagged) / (a.n_with_tag * b.n_with_tag)
           AS lift,
       avg(a.positive_pct) AS avg_rating
FROM tagged AS a JOIN tagged AS b ON a.app_id = b.app_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n_with_tag, b.n_with_tag HAVING n_games >= 10
"""

STUDIO_GROUPS = """
WITH RECURSIVE links AS (
    SELECT developer AS company, publisher AS other FROM game_metadata
    UNION SELECT publisher, developer FROM game_metadata
), reach(company, origin) AS (
    SELECT company, company FROM links WHERE company IS NOT NULL
    UNION SELECT other, origin FROM reach JOIN links USING (company) WHERE origin < other
), grouped AS (
    SELECT company, min(origin) AS group_name FROM reach GROUP BY company
)
SELECT company, group_name, count(*) OVER (PARTITION BY group_name) AS n_companies, n_games
FROM grouped JOIN (
    SELECT group_name, count(*) AS n_games
    FROM game_metadata JOIN grouped ON company = coalesce(publisher, developer) GROUP BY group_name
) USING (group_name)
"""
