"""Reference DuckDB SQL for the composite jobs, used by the tests to validate the Spark output."""

from __future__ import annotations

from nichescout.ingest import plain_sql as loads
from nichescout.reports import plain_sql as reports
from nichescout.scoring.plain_sql import OPPORTUNITY_SCORING, RANKING_WITH_TAGS


def with_tables(statement: str, **table_queries: str) -> str:
    """Wrap `statement` in CTEs that shadow the named tables with the given queries."""
    materialized_ctes = ", ".join(
        f"next_{name} AS MATERIALIZED ({query})"
        for name, query in table_queries.items()
    )
    alias_ctes = ", ".join(
        f"{name} AS (SELECT * FROM next_{name})" for name in table_queries
    )
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"


FULL_REFRESH = with_tables(
    with_tables(
        OPPORTUNITY_SCORING,
        game_financials=loads.LOADED_FINANCIALS,
        game_tags=loads.LOADED_TAGS,
        game_reviews=loads.REVIEWS_INGEST,
    ),
    games=loads.STORE_INGEST,
)

RANK_MOVEMENT = f"""
SELECT app_id, before.rank AS old_rank, after.rank AS new_rank,
       before.opportunity_score AS old_score, after.opportunity_score AS new_score,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
            ELSE 'same' END AS movement,
       old_rank - new_rank AS places_gained
FROM ({OPPORTUNITY_SCORING}) AS before FULL JOIN ({FULL_REFRESH}) AS after USING (app_id)
"""

DASHBOARD_REPORTS = {
    "market_kpis": reports.MARKET_KPIS,
    "ranking_with_tags": RANKING_WITH_TAGS,
    "frequent_tags": reports.FREQUENT_TAGS,
    "tag_stats": reports.TAG_STATS,
    "price_bands": reports.PRICE_BANDS,
    "price_band_summary": reports.PRICE_BAND_SUMMARY,
    "niche_map": reports.NICHE_MAP,
    "niche_report": reports.NICHE_REPORT,
    "yearly_trends": reports.YEARLY_TRENDS,
    "tag_year_counts": reports.TAG_YEAR_COUNTS,
    "tag_trend_series": reports.TAG_TREND_SERIES,
}

DASHBOARD_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({query})"
    for name, query in DASHBOARD_REPORTS.items()
)
