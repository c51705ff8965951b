"""Incrementally read the feed files that have not yet been loaded into a table.

Each load stores a receipt (a manifest of processed files) with the table version it writes. Data
and receipt are committed atomically, so an interrupted load cannot skip a file or load it twice.
Landed files are identified by name and size, so they must be immutable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nichescout.schemas import FEEDS, to_ddl
from nichescout.sources import files
from nichescout.sources.tables import TableFolder


@dataclass(frozen=True)
class FeedBatch:
    """Responses from new files (`answers`) and the manifest (`receipt`) to commit with the output.

    `n_before` is the number of previously loaded files. `is_repeated` indicates that a provisional
    load has already processed some of the new files.
    """

    answers: DataFrame
    receipt: dict
    n_files: int
    n_before: int
    is_repeated: bool


def read_next_batch(
    tables: TableFolder,
    source: str,
    feed: str,
    *table_names: str,
    provisional: bool = False,
) -> FeedBatch:
    """Read the feed files missing from the receipt of at least one of the given tables.

    A `provisional` load does not mark them as processed, so the next load reads them again.
    """
    landed_files = files.list_data_files(tables.spark, f"{source}/{feed}.parquet")
    receipts = [tables.receipt(name) for name in table_names]
    loaded_keys = set.intersection(
        *(set(receipt.get("files", ())) for receipt in receipts)
    )
    new_paths = [
        path for file_key, path in landed_files.items() if file_key not in loaded_keys
    ]
    processed_keys = loaded_keys if provisional else loaded_keys | landed_files.keys()
    return FeedBatch(
        tables.spark.read.schema(to_ddl(FEEDS[feed])).parquet(
            *new_paths, recursiveFileLookup=True
        ),
        {"files": sorted(processed_keys), "provisional": provisional},
        len(new_paths),
        len(loaded_keys),
        any(receipt.get("provisional") for receipt in receipts),
    )
