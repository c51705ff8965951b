"""Every query on a sample catalogue: its plans, and its rows against DuckDB where it has SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nichescout.cli import discover_queries
from nichescout.ingest import plain_sql as ingest_sql
from nichescout.ingest import queries as ingest
from nichescout.maintenance import plain_sql as maintenance_sql
from nichescout.maintenance import queries as maintenance
from nichescout.mining import plain_sql as mining_sql
from nichescout.mining import queries as mining
from nichescout.models import plain_sql as models_sql
from nichescout.models import queries as models
from nichescout.plans import plain_sql as plans_sql
from nichescout.plans import queries as plans
from nichescout.players import plain_sql as players_sql
from nichescout.players import queries as players
from nichescout.reports import plain_sql as reports_sql
from nichescout.reports import queries as reports
from nichescout.scoring import plain_sql as scoring_sql
from nichescout.scoring import queries as scoring
from nichescout.streaming import plain_sql as streaming_sql
from nichescout.streaming import queries as streaming
from tests.event_log import EventLog, assert_plans_scale
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = {
    ingest.catalog_discovery: ingest_sql.CATALOG_DISCOVERY,
    ingest.store_details_parse: ingest_sql.STORE_DETAILS_PARSE,
    ingest.store_ingest_outcomes: ingest_sql.STORE_INGEST_OUTCOMES,
    ingest.store_ingest: ingest_sql.STORE_INGEST,
    ingest.ownership_ingest: ingest_sql.OWNERSHIP_INGEST,
    ingest.financials_refresh_latest: ingest_sql.FINANCIALS_REFRESH_LATEST,
    ingest.reviews_ingest: ingest_sql.REVIEWS_INGEST,
    ingest.player_counts_ingest: ingest_sql.PLAYER_COUNTS_INGEST,
    ingest.metadata_ingest: ingest_sql.METADATA_INGEST,
    ingest.metadata_pending: ingest_sql.METADATA_PENDING,
    ingest.metadata_match_audit: ingest_sql.METADATA_MATCH_AUDIT,
    ingest.enrichment_coverage: ingest_sql.ENRICHMENT_COVERAGE,
    ingest.feed_health_daily: ingest_sql.FEED_HEALTH_DAILY,
    scoring.catalog_wide: scoring_sql.CATALOG_WIDE,
    scoring.eligibility_funnel: scoring_sql.ELIGIBILITY_FUNNEL,
    scoring.complexity_scores: scoring_sql.COMPLEXITY_SCORES,
    scoring.scaled_features: scoring_sql.SCALED_FEATURES,
    scoring.opportunity_scoring: scoring_sql.OPPORTUNITY_SCORING,
    scoring.top_opportunities: scoring_sql.TOP_OPPORTUNITIES,
    scoring.ranking_with_tags: scoring_sql.RANKING_WITH_TAGS,
    scoring.ranking_tag_search: scoring_sql.RANKING_TAG_SEARCH,
    scoring.ranking_export: scoring_sql.RANKING_EXPORT,
    scoring.top_games_per_tag: scoring_sql.TOP_GAMES_PER_TAG,
    scoring.niche_opportunities: scoring_sql.NICHE_OPPORTUNITIES,
    scoring.score_weight_sensitivity: scoring_sql.SCORE_WEIGHT_SENSITIVITY,
    reports.market_kpis: reports_sql.MARKET_KPIS,
    reports.engine_share_by_year: reports_sql.ENGINE_SHARE_BY_YEAR,
    reports.publisher_portfolios: reports_sql.PUBLISHER_PORTFOLIOS,
    reports.tags_per_game: reports_sql.TAGS_PER_GAME,
    reports.frequent_tags: reports_sql.FREQUENT_TAGS,
    reports.tag_stats: reports_sql.TAG_STATS,
    reports.tag_leaderboards: reports_sql.TAG_LEADERBOARDS,
    reports.niche_map: reports_sql.NICHE_MAP,
    reports.niche_report: reports_sql.NICHE_REPORT,
    reports.critic_player_gap: reports_sql.CRITIC_PLAYER_GAP,
    reports.price_bands: reports_sql.PRICE_BANDS,
    reports.price_band_summary: reports_sql.PRICE_BAND_SUMMARY,
    reports.price_rating_points: reports_sql.PRICE_RATING_POINTS,
    reports.best_price_band_per_tag: reports_sql.BEST_PRICE_BAND_PER_TAG,
    reports.yearly_trends: reports_sql.YEARLY_TRENDS,
    reports.tag_year_counts: reports_sql.TAG_YEAR_COUNTS,
    reports.top_tags_per_year: reports_sql.TOP_TAGS_PER_YEAR,
    reports.leading_tags: reports_sql.LEADING_TAGS,
    reports.tag_trend_series: reports_sql.TAG_TREND_SERIES,
    reports.tag_growth: reports_sql.TAG_GROWTH,
    reports.indie_genre_revenue: reports_sql.INDIE_GENRE_REVENUE,
    reports.niche_concentration: reports_sql.NICHE_CONCENTRATION,
    reports.review_based_revenue: reports_sql.REVIEW_BASED_REVENUE,
    reports.tag_momentum: reports_sql.TAG_MOMENTUM,
    reports.review_velocity: reports_sql.REVIEW_VELOCITY,
    reports.adhoc_sql: reports_sql.RECENT_POINT_AND_CLICK_GAMES,
    plans.full_refresh: plans_sql.FULL_REFRESH,
    plans.rank_movement: plans_sql.RANK_MOVEMENT,
    plans.dashboard_publish: plans_sql.DASHBOARD_PUBLISH,
    maintenance.numeric_profile: maintenance_sql.NUMERIC_PROFILE,
    maintenance.integrity_audit: maintenance_sql.INTEGRITY_AUDIT,
    players.ccu_daily_trend: players_sql.CCU_DAILY_TREND,
    players.observed_retention: players_sql.OBSERVED_RETENTION,
    players.ccu_collection_gaps: players_sql.CCU_COLLECTION_GAPS,
    players.price_history: players_sql.PRICE_HISTORY,
    players.price_cut_player_lift: players_sql.PRICE_CUT_PLAYER_LIFT,
    streaming.games_upsert_stream: ingest_sql.STORE_INGEST,
    streaming.tags_replace_stream: ingest_sql.LOADED_TAGS,
    streaming.reviews_first_write_stream: ingest_sql.REVIEWS_INGEST,
    streaming.player_counts_stream: ingest_sql.NEW_SNAPSHOTS,
    streaming.players_hourly_stream: streaming_sql.HOURLY_PLAYERS,
    streaming.players_live_state_stream: streaming_sql.LIVE_PLAYERS,
    streaming.poll_outage_sessions_stream: streaming_sql.POLL_OUTAGES,
    streaming.tag_audience_stream: streaming_sql.TAG_AUDIENCE,
    mining.tag_pair_niches: mining_sql.TAG_PAIR_NICHES,
    mining.studio_groups: mining_sql.STUDIO_GROUPS,
    models.owners_from_reviews_model: models_sql.OWNERS_FROM_REVIEWS_MODEL,
}


@pytest.fixture(scope="module")
def runs(spark, sample, large_sample):
    """Every query's future result, and the plans that it ran. Several run at a time, for speed."""
    event_log = EventLog(spark)

    def run(query):
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(query.__name__)
        return query(
            spark, sample if query in QUERIES_WITH_SQL else large_sample
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        results = {
            query: pool.submit(run, query) for query in discover_queries().values()
        }
    executed = event_log.plans_by_tags()
    return {
        query: (result, [plan for tags, plan in executed if query.__name__ in tags])
        for query, result in results.items()
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_its_sql(runs, sample, query):
    finished, _ = runs[query]
    assert_matches_sql(finished.result(), QUERIES_WITH_SQL[query], sample)


@pytest.mark.parametrize("query", list(discover_queries().values()))
def test_query_gives_rows_with_plans_that_scale(runs, query):
    finished, plans = runs[query]
    assert finished.result().num_rows > 0
    assert_plans_scale(plans)
