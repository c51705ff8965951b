"""Repair CSV files in which integers were written as floats, like '12.0'.

DataFrame libraries do this to integer columns with missing values, and database loaders then
reject the file. Spark's schema inference is too aggressive here: it converts a name like '007' to
a number and rounds large integers. Instead, fields are read as strings, column types are inferred
in one aggregation, and only the affected columns are cast.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from enum import IntEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.concurrency import run_concurrently
from nichescout.schemas import STORED_TABLES
from nichescout.sources.csv_files import (
    find_csv,
    has_multiline_records,
    quoted,
    read_csv,
    write_csv,
)
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import materialize

log = logging.getLogger(__name__)

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0*)?\z"
_FLOAT_PATTERN = r"(?i)^[+-]?((\d++\.?+\d*+|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\z"

_REPORT_SCHEMA = (
    "table_name string, column_name string, type_before string, type_after string, "
    "n_rows bigint, n_null bigint, min_value double, max_value double"
)


class FieldType(IntEnum):
    """Inferred field types, from narrowest to widest. A column takes its widest field type."""

    INTEGER = 0
    WHOLE_FLOAT = 1
    FLOAT = 2
    TEXT = 3


_TYPE_CONVERSIONS = {
    FieldType.INTEGER: ("integer", "integer"),
    FieldType.WHOLE_FLOAT: ("float", "integer"),
    FieldType.FLOAT: ("float", "float"),
}


def repair_exports(
    spark: SparkSession,
    source: str,
    target: str,
    names: Sequence[str] = tuple(STORED_TABLES),
) -> DataFrame:
    """Write a repaired copy of each table's CSV to `target`, logging and skipping missing files.

    Returns each numeric column's type before and after the repair, with summary statistics from
    the new files. Empty tables are omitted from the report.
    """

    def repair_table(name: str) -> list[tuple]:
        if find_csv(spark, f"{source}/{name}") is None:
            log.warning("Skipped %s: there is no CSV of it in %s", name, source)
            return []
        is_multiline = has_multiline_records(spark, f"{source}/{name}")
        read = partial(read_csv, spark, broken_lines=is_multiline)
        raw_df = read(f"{source}/{name}")
        if is_multiline:
            # Multiline CSV is not splittable, so materialize it to read the file only once.
            raw_df = materialize(raw_df)
        types = infer_types(raw_df)
        write_csv(restore_integers(raw_df, types), f"{target}/{name}")
        repaired_df = read(f"{target}/{name}", dict(raw_df.dtypes))
        return [
            (name, *profile) for profile in _profile_numeric_columns(repaired_df, types)
        ]

    reports = run_concurrently(spark, [partial(repair_table, name) for name in names])
    report_rows = [row for report in reports for row in report]
    return create_dataframe(spark, report_rows, _REPORT_SCHEMA).filter("n_rows > 0")


def infer_types(df: DataFrame) -> dict[str, FieldType]:
    """Infer the type of each string column. Empty or all-null columns default to `WHOLE_FLOAT`."""

    def infer_field_type(field: Column) -> Column:
        return (
            F.when(field.isNull(), F.lit(None))
            .when(
                field.rlike(_INTEGER_PATTERN) & _fits_64_bits(field),
                FieldType.INTEGER.value,
            )
            .when(~field.rlike(_FLOAT_PATTERN), FieldType.TEXT.value)
            .when(_parse_integer(field).isNull(), FieldType.FLOAT.value)
            .otherwise(FieldType.WHOLE_FLOAT.value)
        )

    type_exprs = (F.max(infer_field_type(quoted(name))) for name in df.columns)
    [widest_types] = df.agg(*type_exprs).collect()
    return {
        name: FieldType.WHOLE_FLOAT if type_code is None else FieldType(type_code)
        for name, type_code in zip(df.columns, widest_types)
    }


def restore_integers(df: DataFrame, types: Mapping[str, FieldType]) -> DataFrame:
    """Cast `WHOLE_FLOAT` columns to 64-bit integers, leaving other columns unchanged."""
    columns_to_cast = [
        name
        for name, field_type in types.items()
        if field_type is FieldType.WHOLE_FLOAT
    ]
    return df.withColumns(
        {name: _parse_integer(quoted(name)) for name in columns_to_cast}
    )


def _fits_64_bits(text: Column) -> Column:
    return text.try_cast("bigint").isNotNull()


def _parse_integer(text: Column) -> Column:
    """Parse a string as an exact bigint, or return null if it is not a 64-bit whole number."""
    decimal_value = text.try_cast("decimal(38, 19)")
    is_whole = (text.try_cast("double") % 1 == 0) & (decimal_value % 1 == 0)
    return F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).when(is_whole, decimal_value.try_cast("bigint"))


def _profile_numeric_columns(
    df: DataFrame, types: Mapping[str, FieldType]
) -> list[tuple]:
    numeric_columns = [
        name for name, field_type in types.items() if field_type is not FieldType.TEXT
    ]
    if not numeric_columns:
        return []

    def profile_column(name: str) -> Column:
        value = quoted(name).try_cast("double")
        return F.struct(
            F.count("*"), F.count_if(value.isNull()), F.min(value), F.max(value)
        )

    [stats] = df.agg(
        *(profile_column(name).alias(name) for name in numeric_columns)
    ).collect()
    return [
        (name, *_TYPE_CONVERSIONS[types[name]], *stats[name])
        for name in numeric_columns
    ]
