"""Reference implementations of the ingest jobs in DuckDB SQL, used to test the Spark jobs."""

from __future__ import annotations

from nichescout.rules import NON_GAME_TERMS
from nichescout.schemas import FEED_REQUESTS

_ORDER_BY_EARLIEST = "ORDER BY fetched_at, response_id"
_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC"
_IS_KNOWN_GAME = "app_id IN (SELECT app_id FROM games)"


def _parse_feed(feed: str) -> str:
    return f"(SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM {feed})"


def _extract_typed(
    doc: str, path: str, json_types: str, sql_type: str, absent: str = "NULL"
) -> str:
    return f"""(CASE WHEN json_type({doc}, '{path}') IN ({json_types})
                     THEN try_cast(json_extract_string({doc}, '{path}') AS {sql_type})
                     WHEN json_type({doc}, '{path}') IS NULL THEN {absent} END)"""


def _text(doc: str, path: str) -> str:
    return _extract_typed(doc, path, "'VARCHAR'", "VARCHAR")


def _extract_boolean(doc: str, path: str, absent: str = "NULL") -> str:
    return _extract_typed(doc, path, "'BOOLEAN'", "BOOLEAN", absent)


def _extract_integer(
    doc: str, path: str, sql_type: str = "INT", absent: str = "NULL"
) -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT'", sql_type, absent)


def _extract_number(doc: str, path: str, absent: str = "NULL") -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE", absent)


def _is_nonempty_object(doc: str, path: str) -> str:
    return f"coalesce(len(json_keys({doc}, '{path}')) > 0, false)"


def _transform_array(
    doc: str, path: str, item_expr: str, condition: str = "true"
) -> str:
    return f"[{item_expr} FOR item IN json_extract({doc}, '{path}[*]') IF {condition}]"


CATALOG_DISCOVERY = f"""
SELECT app_id, first(name {_ORDER_BY_LATEST}) AS name, count(DISTINCT response_id) AS n_listings
FROM (
    SELECT *, try_cast(key AS BIGINT) AS app_id, {_text("entry", "$.name")} AS name
    FROM (
        SELECT response_id, fetched_at, unnest(json_keys(doc)) AS key,
               unnest(json_extract(doc, '$.*')) AS entry
        FROM {_parse_feed("catalog_responses")}
    )
)
WHERE app_id::VARCHAR = key
  AND NOT regexp_matches(lower(coalesce(name, '')), '{"|".join(NON_GAME_TERMS)}')
GROUP BY app_id
"""

_LABEL = f"lower({_text('item', '$.description')})"

STORE_DETAILS_PARSE = rf"""
SELECT DISTINCT response_id, request_key, fetched_at,
       {_extract_integer("entry", "$.data.store_appid", "BIGINT")} AS app_id,
       {_text("entry", "$.data.name")} AS name,
       CASE WHEN regexp_full_match(spaced, '(\d\d? [A-Za-z]{{3}}, |[A-Za-z]{{3}} \d\d?, )?\d{{4}}')
                 AND spaced NOT LIKE '%0000'
            THEN try_strptime(spaced, ['%d %b, %Y', '%b %d, %Y', '%Y'])::DATE END AS release_date,
       list_contains({_transform_array("entry", "$.data.categories", _LABEL)}
                     || {_transform_array("entry", "$.data.genres", _LABEL)}, 'indie') AS is_indie,
       {_extract_boolean("entry", "$.data.is_free", absent="false")} AS is_free,
       CASE WHEN json_type(entry, '$.data.price_overview') = 'OBJECT'
            THEN {_extract_number("entry", "$.data.price_overview.final", absent="0")} / 100
            WHEN coalesce(json_extract(entry, '$.data.price_overview')::VARCHAR, 'null')
                 IN ('null', 'false', '0', '0.0', '""', '[]') THEN 0 END AS price_usd,
       {_extract_integer("entry", "$.data.metacritic.score")} AS metacritic_score,
       {_text("entry", "$.data.short_description")} AS short_description
FROM (
    SELECT *, json_extract(doc, '$.*')[list_position(json_keys(doc), request_key)] AS entry,
           regexp_replace({_text("entry", "$.data.release_date.date")}, '[\s\p{{Z}}]+', ' ', 'g')
               AS spaced
    FROM {_parse_feed("store_responses")}
)
WHERE {_extract_boolean("entry", "$.success")} AND {_text("entry", "$.data.type")} = 'game'
  AND app_id IS NOT NULL
"""

STORE_INGEST_OUTCOMES = f"""
SELECT count(*) AS total,
       count(*) FILTER (app_id::VARCHAR IN (SELECT request_key FROM ({STORE_DETAILS_PARSE})))
           AS saved,
       total - saved AS ignored,
       count(*) FILTER (app_id::VARCHAR NOT IN (SELECT request_key FROM store_responses))
           AS unanswered
FROM ({CATALOG_DISCOVERY})
"""

STORE_INGEST = f"""
WITH batch AS (
    SELECT * EXCLUDE (response_id, request_key, fetched_at), fetched_at AS collected_at
    FROM ({STORE_DETAILS_PARSE})
    WHERE request_key IN (SELECT app_id::VARCHAR FROM ({CATALOG_DISCOVERY}))
    QUALIFY row_number() OVER (PARTITION BY app_id {_ORDER_BY_LATEST}) = 1
)
SELECT * REPLACE (CASE WHEN isfinite(price_usd) THEN price_usd END AS price_usd)
FROM games ANTI JOIN batch USING (app_id)
UNION ALL SELECT * FROM batch
"""


def _build_financials_sql(order: str) -> str:
    return rf"""
    SELECT app_id,
           CASE WHEN ends[2] IS NOT NULL THEN ends[1] END AS owners_min,
           CASE WHEN ends[1] IS NOT NULL THEN ends[2] END AS owners_max,
           {_extract_integer("doc", "$.average_forever")} AS average_playtime,
           {_extract_integer("doc", "$.median_forever")} AS median_playtime,
           {_extract_integer("doc", "$.ccu")} AS peak_ccu
    FROM (
        SELECT *, [try_cast(regexp_extract(part, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
                   FOR part IN split(replace({_text("doc", "$.owners")}, ',', ''), '..')] AS ends
        FROM {_parse_feed("ownership_responses")}
    )
    WHERE {_is_nonempty_object("doc", "$")} AND {_IS_KNOWN_GAME}
    QUALIFY row_number() OVER (PARTITION BY app_id {order}) = 1
    """


LOADED_FINANCIALS = f"""
SELECT * FROM game_financials
UNION ALL SELECT * FROM ({_build_financials_sql(_ORDER_BY_EARLIEST)}) ANTI JOIN game_financials USING (app_id)
"""

LANDED_TAG_SETS = f"""
SELECT app_id, list_distinct(json_keys(doc, '$.tags')) AS tags
FROM {_parse_feed("ownership_responses")} WHERE {_is_nonempty_object("doc", "$.tags")} AND {_IS_KNOWN_GAME}
QUALIFY row_number() OVER (PARTITION BY app_id {_ORDER_BY_LATEST}) = 1
"""

LOADED_TAGS = f"""
WITH sets AS ({LANDED_TAG_SETS})
SELECT * FROM game_tags ANTI JOIN sets USING (app_id)
UNION ALL SELECT app_id, unnest(tags) FROM sets
"""

OWNERSHIP_INGEST = f"""
SELECT * REPLACE (coalesce(tags, []) AS tags)
FROM ({LOADED_FINANCIALS})
FULL JOIN (SELECT app_id, list(tag ORDER BY tag) AS tags FROM ({LOADED_TAGS}) GROUP BY app_id)
     USING (app_id)
"""

FINANCIALS_REFRESH_LATEST = f"""
WITH changed AS (SELECT * FROM ({_build_financials_sql(_ORDER_BY_LATEST)}) EXCEPT SELECT * FROM game_financials)
SELECT *, CASE WHEN app_id IN (SELECT app_id FROM game_financials) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM game_financials ANTI JOIN changed USING (app_id)
"""

_HAS_REVIEWS = f"{_extract_number('doc', '$.success')} = 1 AND {_is_nonempty_object('doc', '$.query_summary')}"

REVIEW_ANSWERS = f"""
SELECT app_id, fetched_at, response_id,
       {_extract_integer("doc", "$.query_summary.total_reviews", absent="0")} AS total,
       {_extract_integer("doc", "$.query_summary.total_reviews")} AS stated_total,
       {_extract_integer("doc", "$.query_summary.total_positive", absent="0")} AS positive,
       {_extract_integer("doc", "$.query_summary.total_negative", absent="0")} AS negative,
       {_text("doc", "$.query_summary.review_score_desc")} AS description
FROM {_parse_feed("review_responses")} WHERE {_HAS_REVIEWS} AND {_IS_KNOWN_GAME}
"""

REVIEWS_INGEST = f"""
SELECT * REPLACE (CASE WHEN isfinite(positive_pct) THEN positive_pct END AS positive_pct)
FROM game_reviews
UNION ALL
SELECT app_id, total, positive, negative,
       CASE WHEN total > 0 THEN printf('%.2f', positive / total * 100)::DOUBLE END, description
FROM ({REVIEW_ANSWERS}) ANTI JOIN game_reviews USING (app_id)
QUALIFY row_number() OVER (PARTITION BY app_id {_ORDER_BY_EARLIEST}) = 1
"""

PLAYER_POLLS = f"""
SELECT response_id, app_id, fetched_at,
       CASE WHEN {_extract_number("doc", "$.response.result")} = 1
            THEN {_extract_integer("doc", "$.response.player_count")} END AS ccu
FROM {_parse_feed("player_responses")}
"""

NEW_SNAPSHOTS = f"""
SELECT app_id, ccu, fetched_at AS collected_at
FROM ({PLAYER_POLLS}) WHERE ccu IS NOT NULL AND {_IS_KNOWN_GAME}
"""

PLAYER_COUNTS_INGEST = f"SELECT * FROM ccu_snapshots UNION ALL {NEW_SNAPSHOTS}"

METADATA_PENDING = (
    "SELECT app_id, name FROM games ANTI JOIN game_metadata USING (app_id)"
)

_METADATA_HITS = f"""
SELECT request_key AS name, json_extract(doc, '$[0]') AS hit
FROM {_parse_feed("metadata_responses")} WHERE {_is_nonempty_object("doc", "$[0]")}
QUALIFY row_number() OVER (PARTITION BY request_key {_ORDER_BY_EARLIEST}) = 1
"""

_COMPANY = _text("item", "$.company.name")

METADATA_INGEST = f"""
SELECT * FROM game_metadata
UNION ALL
SELECT app_id,
       ({_transform_array("hit", "$.involved_companies", _COMPANY, _extract_boolean("item", "$.developer"))})[-1],
       ({_transform_array("hit", "$.involved_companies", _COMPANY, _extract_boolean("item", "$.publisher"))})[-1],
       {_text("hit", "$.game_engines[0].name")},
       {_transform_array("hit", "$.genres", _text("item", "$.name"))},
       {_transform_array("hit", "$.themes", _text("item", "$.name"))},
       {_transform_array("hit", "$.game_modes", _text("item", "$.name"))},
       {_extract_integer("hit", "$.id", "BIGINT")}
FROM ({METADATA_PENDING}) JOIN ({_METADATA_HITS}) USING (name)
"""

# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
METADATA_MATCH_AUDIT = f"""
SELECT app_id, name, hit_name,
       levenshtein(translate(searched, letters, bytes), translate(found, letters, bytes))::INT
           AS edit_distance,
       hit_name IS NULL OR 2 * edit_distance > greatest(length(searched), length(found)) AS suspect
FROM (
    SELECT app_id, name, {_text("hit", "$.name")} AS hit_name,
           lower(trim(name, ' ')) AS searched, lower(trim(hit_name, ' ')) AS found,
           array_to_string(list_distinct(split(searched || found, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM games JOIN ({_METADATA_HITS}) USING (name)
)
"""


def _build_status_sql(responses: str, is_valid: str) -> str:
    return f"""CASE WHEN app_id IN (SELECT app_id FROM {responses} WHERE {is_valid}) THEN 'data'
                    WHEN app_id IN (SELECT app_id FROM {responses}) THEN 'no_data'
                    ELSE 'not_fetched' END"""


ENRICHMENT_COVERAGE = f"""
SELECT app_id, name,
       {_build_status_sql(_parse_feed("ownership_responses"), _is_nonempty_object("doc", "$"))} AS ownership_status,
       {_build_status_sql(_parse_feed("review_responses"), _HAS_REVIEWS)} AS review_status,
       {_build_status_sql(f"({PLAYER_POLLS})", "ccu IS NOT NULL")} AS player_status
FROM games
"""

FEED_HEALTH_DAILY = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
           count(*) AS n_rows, count(DISTINCT response_id) AS n_responses,
           count(DISTINCT {request_col}) AS n_requests,
           count(DISTINCT response_id) FILTER (coalesce(body, '') = '') AS n_no_body,
           count(DISTINCT response_id)
               FILTER (body <> '' AND coalesce(json_type(doc), '') NOT IN ('OBJECT', 'ARRAY'))
               AS n_malformed
    FROM {_parse_feed(feed)} GROUP BY fetch_day
    """ for feed, (request_col, _) in FEED_REQUESTS.items())
