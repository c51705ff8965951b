"""Column expression helpers for row-wise text scanning with built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNNING_TOTAL_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even if a lambda in `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: object, schema: str) -> Column:
    """Encode nested lists and dicts as a single literal, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as `(start, end, value)`, with code point offsets.

    The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = F.when(
            F.size(matches) > 0, let(steps, _running_totals)
        ).otherwise(F.array())
        return F.zip_with(matches, end_offsets, _span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _span(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _running_totals(steps: Column) -> Column:
    """Compute an array's prefix sums in chunks, since each append copies the whole array."""

    def compute_prefix_sums(initial: Column, values: Column) -> Column:
        def append_total(acc: Column, x: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + x)

        return F.aggregate(values, F.array(initial).cast("array<int>"), append_total)

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(compute_prefix_sums(F.lit(0), chunk_sums), 1, F.size(chunks))
        return F.zip_with(
            offsets,
            chunks,
            lambda offset, chunk: F.slice(
                compute_prefix_sums(offset, chunk), 2, chunk_size
            ),
        )

    chunk_size = _RUNNING_TOTAL_CHUNK_SIZE
    starts = F.sequence(F.lit(1), F.size(steps), F.lit(chunk_size))
    return F.flatten(
        let(
            F.transform(starts, lambda start: F.slice(steps, start, chunk_size)),
            accumulate_chunks,
        )
    )
