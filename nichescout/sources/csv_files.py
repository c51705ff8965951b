"""Read and write UTF-8 CSV with a header and RFC 4180 quoting, for spreadsheets and databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.functions.numbers import finite_or_null
from nichescout.schemas import to_ddl
from nichescout.sources import files
from nichescout.sources.publishing import publish, published_files
from nichescout.sources.scratch import observe_metrics

# Multiline CSV files are not splittable, so cap their size to preserve read parallelism.
RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # This option defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> int:
    """Publish a DataFrame as CSV, replacing the folder's existing files, and return the row count.

    Nulls, NaN, infinities and empty strings are written as empty fields, and arrays as JSON.
    Sort order is preserved when the files are read in name order.
    """
    fields = [_to_csv_field(name, dtype).alias(name) for name, dtype in df.dtypes]
    records, observation = observe_metrics(df.select(*fields), {"n_rows": F.count("*")})
    writer = records.write.format("csv").options(
        **_CSV_OPTIONS, **_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    publish(df.sparkSession, folder, writer)
    return observation.get["n_rows"]


def find_csv(spark: SparkSession, folder: str) -> str | None:
    """Return `folder` if it has `write_csv` output, else an external `<folder>.csv`, else None."""
    if published_files(spark, folder):
        return folder
    return next(iter(files.matching(spark, f"{folder}.csv")), None)


def has_multiline_records(spark: SparkSession, folder: str) -> bool:
    """Check for multiline records by looking for a line with an odd number of quotes.

    The files are read as plain text, which can be split across tasks, unlike multiline CSV.
    """
    lines = spark.read.text(find_csv(spark, folder))
    return not lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str] | None = None,
    infer: bool = False,
    broken_lines: bool = True,
) -> DataFrame:
    """Read CSV with the `columns` schema, or by header with string types unless `infer` is set.

    Empty fields are null. A malformed record or mismatched header fails the read. Files with string
    columns may contain line breaks, so they are not split across tasks unless `broken_lines=False`.
    """
    path = find_csv(spark, folder)
    if path is None:
        raise FileNotFoundError(f"There is no CSV at {folder}.")
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
    if columns is None:
        return reader.csv(path, multiLine=broken_lines, inferSchema=infer)
    nested_columns = {
        name: dtype for name, dtype in columns.items() if _is_nested(dtype)
    }
    flat_columns = {**columns, **dict.fromkeys(nested_columns, "string")}
    has_strings = "string" in flat_columns.values()
    records = reader.schema(to_ddl(flat_columns)).csv(
        path, multiLine=broken_lines and has_strings
    )
    return records.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in nested_columns.items()}
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _to_csv_field(name: str, dtype: str) -> Column:
    if _is_nested(dtype):
        return F.to_json(quoted(name))
    # Adding 0 normalizes -0.0 to 0.0.
    return (
        finite_or_null(quoted(name)) + 0
        if dtype in ("float", "double")
        else quoted(name)
    )


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))
