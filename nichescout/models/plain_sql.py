"""DuckDB reference query for testing the Spark owners model, the only model SQL can express."""

OWNERS_FROM_REVIEWS_MODEL = """
WITH reviewed AS (
    SELECT app_id, CASE WHEN is_indie THEN 'indie' ELSE 'other' END AS segment,
           ln(total_reviews) AS x,
           CASE WHEN owners_min >= 0 AND owners_max > 0
                THEN ln((owners_min::DOUBLE + owners_max) / 2) END AS y
    FROM games JOIN game_reviews USING (app_id) LEFT JOIN game_financials USING (app_id)
    WHERE total_reviews > 0
)
SELECT app_id, segment, intercept, slope, exp(intercept + slope * x) AS estimated_owners
FROM reviewed LEFT JOIN (
    SELECT segment, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM reviewed WHERE y IS NOT NULL GROUP BY segment HAVING count(DISTINCT x) > 1
) USING (segment)
"""
