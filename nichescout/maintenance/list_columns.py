"""Restore typed array columns in tables that stored them as text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.concurrency import run_concurrently
from nichescout.functions.brace_lists import any_unreadable, from_brace_text
from nichescout.schemas import COLUMNS, get_array_columns
from nichescout.sources.scratch import materialize
from nichescout.sources.tables import TableFolder


def restore_lists(
    df: DataFrame, target: TableFolder, name: str = "game_metadata"
) -> DataFrame:
    """Parse array columns, writing valid rows to `name` and malformed rows to `rejected_<name>`.

    Returns all rows with the parsed arrays, the raw `<column>_text` values and a `rejected` flag.
    If any value fails to parse, the whole row is rejected and all its arrays are returned as null.
    """
    array_columns = get_array_columns(name)
    parsed = materialize(
        df.withColumn("rejected", any_unreadable(array_columns))
        .withColumns({f"{column}_text": F.col(column) for column in array_columns})
        .withColumns(
            {
                column: F.when(~F.col("rejected"), from_brace_text(column))
                for column in array_columns
            }
        )
    )
    tables = {
        name: parsed.filter("NOT rejected").select(*COLUMNS[name]),
        f"rejected_{name}": parsed.filter("rejected").drop("rejected", *array_columns),
    }
    run_concurrently(
        df.sparkSession, [partial(target.replace, *table) for table in tables.items()]
    )
    return parsed
