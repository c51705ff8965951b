"""Forecast each game's daily average concurrent users (CCU)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichescout.functions.instants import utc_date
from nichescout.sources.scratch import materialize_with_metrics

HALF_LIFE_DAYS = 14
# Ridge penalty that shrinks the slope towards 0 for games with a short or sparse history.
TREND_DAMPING = 150


def backtest(snapshots: DataFrame, horizon: int = 7, min_days: int = 14) -> DataFrame:
    """Hold out the last `horizon` days of data and return their forecasts alongside the actuals."""
    daily_ccu, metrics = materialize_with_metrics(
        snapshots.groupBy("app_id", utc_date("collected_at").alias("day")).agg(
            F.avg("ccu").alias("level")
        ),
        {"last_day": F.max("day")},
    )
    start_date = (metrics["last_day"] or date.max) - timedelta(days=horizon - 1)
    actuals = daily_ccu.filter(F.col("day") >= start_date).toDF(
        "app_id", "forecast_day", "actual_ccu"
    )
    return (
        forecast_levels(daily_ccu, start_date, horizon, min_days)
        .join(actuals, ["app_id", "forecast_day"], "left")
        .select("app_id", "forecast_day", "actual_ccu", "forecast_ccu")
    )


def forecast_levels(
    daily_ccu: DataFrame, start_date: date, horizon: int = 7, min_days: int = 14
) -> DataFrame:
    """Forecast CCU from `start_date` for games with a `level` on at least `min_days` earlier days.

    Log CCU is modelled as a weekly seasonality shared by all games plus a per-game linear trend,
    exponentially weighted towards recent days. Data on or after `start_date` is ignored.
    """
    history = daily_ccu.filter(
        (F.col("day") < start_date) & F.isnotnull("level")
    ).select(
        "app_id",
        "day",
        F.datediff("day", F.lit(start_date)).cast("double").alias("x"),
        F.log1p(F.greatest("level", F.lit(0.0))).alias("y"),
    )
    seasonality = _weekly_seasonality(history)
    weight = F.pow(2.0, F.col("x") / HALF_LIFE_DAYS) + 1e-9

    def weighted_mean(expr: str) -> Column:
        return F.sum(weight * F.expr(expr)) / F.sum(weight)

    regularised_variance = (
        weighted_mean("x * x")
        - weighted_mean("x") * weighted_mean("x")
        + TREND_DAMPING / F.sum(weight)
    )
    slope = (
        weighted_mean("x * y") - weighted_mean("x") * weighted_mean("y")
    ) / regularised_variance
    trends = (
        history.withColumn("y", F.col("y") - seasonality[F.weekday("day")])
        .groupBy("app_id")
        .agg(
            slope.alias("slope"),
            (weighted_mean("y") - slope * weighted_mean("x")).alias("start"),
            F.count("*").alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
    )
    forecast_day = F.date_add(F.lit(start_date), "ahead")
    forecast = F.expm1(
        F.expr("start + slope * ahead") + seasonality[F.weekday(forecast_day)]
    )
    return trends.withColumn("ahead", F.explode(F.lit(list(range(horizon))))).select(
        "app_id",
        forecast_day.alias("forecast_day"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_ccu"),
    )


def _weekly_seasonality(history: DataFrame) -> Column:
    """Return each weekday's average deviation from the per-game mean, as a Monday-first array."""
    deviation = F.col("y") - F.avg("y").over(Window.partitionBy("app_id"))
    by_weekday = (
        history.withColumn("excess", deviation).groupBy(F.weekday("day")).avg("excess")
    )
    effects = dict(by_weekday.collect())
    return F.lit([effects.get(weekday, 0.0) for weekday in range(7)])
