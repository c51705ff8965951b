"""Min-max scaling over a whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.sources.scratch import materialize_with_metrics

MinMaxStats = Mapping[str, float | None]


def minmax_scale(
    df: DataFrame, columns: Sequence[str], low: float = 0, high: float = 100
) -> DataFrame:
    """Add `<column>_norm` for each column, min-max scaled to the range [`low`, `high`].

    Constant columns map to `low`. The input is evaluated only once, because the minima and maxima
    are collected while it is materialized.
    """
    materialized, stats = materialize_with_metrics(df, _minmax_aggregates(columns))
    return materialized.withColumns(
        {f"{name}_norm": _scale_column(name, stats, low, high) for name in columns}
    )


def minmax_scale_exprs(
    df: DataFrame, columns: Sequence[str], low: float = 0, high: float = 100
) -> list[Column]:
    """Return `minmax_scale` as column expressions, for inputs that are cheap to scan again."""
    aggregates = [
        expr.alias(name) for name, expr in _minmax_aggregates(columns).items()
    ]
    stats = df.agg(*aggregates).collect()[0].asDict()
    return [_scale_column(name, stats, low, high) for name in columns]


def _minmax_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    minima = {f"min_{name}": F.min(name) for name in columns}
    return minima | {f"max_{name}": F.max(name) for name in columns}


def _scale_column(name: str, stats: MinMaxStats, low: float, high: float) -> Column:
    min_value = stats[f"min_{name}"] or 0
    max_value = stats[f"max_{name}"] or 0
    value_range = float(max_value - min_value) or 1.0
    return (F.col(name) - float(min_value)) / value_range * float(high - low) + float(
        low
    )
