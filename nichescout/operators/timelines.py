"""Per-key time-series operators, for keys whose events may not fit in one task.

A window partitioned by key sorts all of a key's events in one task. These operators work within
each key and time bucket first, then pass only one or two rows per bucket through the per-key
window. The size of that window is bounded by the time range, not by the key's event volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichescout.functions.instants import to_micros, micros_between, time_bucket_start
from nichescout.sources.scratch import materialize

TIME_BUCKET_WIDTH = timedelta(minutes=10)


def aggregate_event_spans(
    events: DataFrame, key: str, time_col: str, bucket_width: timedelta
) -> DataFrame:
    """Return `first_at`, `last_at` and `n_events` for each key and non-empty time bucket.

    This is all `find_gaps` and `sessionize` need, provided `bucket_width` is at most their `max_gap`.
    """
    spans = events.groupBy(
        key, time_bucket_start(time_col, bucket_width).alias("slot")
    ).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("n_events"),
    )
    return spans.drop("slot")


def find_gaps(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Return `gap_start` and `gap_end` for each gap longer than `max_gap` in a key's events."""
    gaps = spans.select(key, _previous_end(key), "first_at").toDF(
        key, "gap_start", "gap_end"
    )
    return gaps.filter(micros_between("gap_start", "gap_end") > to_micros(max_gap))


def sessionize(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge spans into sessions, starting a new session after each gap longer than `max_gap`."""
    is_new_session = micros_between(_previous_end(key), "first_at") > to_micros(max_gap)
    session_id = F.count_if("after_pause").over(
        Window.partitionBy(key).orderBy("first_at")
    )
    return (
        spans.withColumn("after_pause", is_new_session)
        .withColumn("episode", session_id)
        .groupBy(key, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("episode")
    )


def build_validity_periods(
    observations: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Collapse each key's consecutive equal values into validity periods (SCD Type 2).

    Expects at most one non-null value per key and timestamp. Returns the key, `valid_from`,
    `valid_to` (the next period's start), the value, the `previous` value and `n_observations`.
    """
    bucket_partition = Window.partitionBy(key, "slot")
    bucket_window = bucket_partition.orderBy("valid_from")
    numbered = observations.select(
        key,
        F.col(time_col).alias("valid_from"),
        value_col,
        time_bucket_start(time_col, bucket_width).alias("slot"),
    ).withColumns(
        {
            "previous": F.lag(value_col).over(bucket_window),
            "index": F.row_number().over(bucket_window),
            "past_last": F.count("*").over(bucket_partition) + 1,
        }
    )
    run_length = F.coalesce(F.lead("index").over(bucket_window), "past_last") - F.col(
        "index"
    )
    is_change = ~F.col(value_col).eqNullSafe(F.col("previous"))
    runs = numbered.filter(is_change).select(
        key,
        "valid_from",
        F.lead("valid_from").over(bucket_window).alias("valid_to"),
        value_col,
        "previous",
        run_length.alias("n_observations"),
    )

    # Only the first and last runs in a bucket can continue in another bucket.
    is_interior = F.isnotnull("previous") & F.isnotnull("valid_to")
    key_window = Window.partitionBy(key).orderBy("valid_from")
    merged_boundary_runs = (
        runs.filter(~is_interior)
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(value_col).over(key_window)),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(key_window)
                ),
            }
        )
        .withColumn("period", F.count_if(is_change).over(key_window))
        .groupBy(key, "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min(value_col).alias(value_col),
            F.min_by("previous", "valid_from").alias("previous"),
            F.sum("n_observations").alias("n_observations"),
        )
    )
    return runs.filter(is_interior).unionByName(merged_boundary_runs.drop("period"))


def with_prior_totals(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add `n_earlier` and `sum_earlier`: running totals of a key's events strictly before each probe.

    The totals for any interval are the difference between the probes at its endpoints. This avoids
    a range join of events to intervals, however many intervals overlap.
    """
    event_totals = events.groupBy(key, time_col).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    timeline = materialize(
        probes.withColumns({"n": F.lit(0), "sum": F.lit(0)})
        .unionByName(event_totals, allowMissingColumns=True)
        .withColumn("slot", time_bucket_start(time_col, bucket_width))
    )
    measures = ("n", "sum")

    key_window = Window.partitionBy(key).orderBy("slot")
    offset_cols = [
        (F.sum(name).over(key_window) - F.col(name)).alias(f"{name}_before_slot")
        for name in measures
    ]
    bucket_totals = timeline.groupBy(key, "slot").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bucket_offsets = bucket_totals.select(key, "slot", *offset_cols)
    # Probe rows have n = 0, so they sort before events with the same timestamp.
    bucket_window = Window.partitionBy(key, "slot").orderBy(time_col, "n")
    return (
        timeline.withColumns(
            {f"{name}_in_slot": F.sum(name).over(bucket_window) for name in measures}
        )
        .filter(F.col("n") == 0)
        .join(bucket_offsets, [key, "slot"])
        .select(
            *probes.columns,
            F.expr("n_before_slot + n_in_slot AS n_earlier"),
            F.expr("sum_before_slot + sum_in_slot AS sum_earlier"),
        )
    )


def _previous_end(key: str) -> Column:
    return F.lag("last_at").over(Window.partitionBy(key).orderBy("first_at"))
