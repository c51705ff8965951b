"""Journal and publish steps shared by the streaming merge jobs.

Each micro-batch is reduced and appended to a journal, at a cost that depends only on the batch.
Once the stream has caught up, the new entries are published to the table in a single write. Every
merge is idempotent, so an interruption between any two steps causes neither data loss nor
duplicates.

No stream sets a watermark, because late responses must never be dropped. Spark's state store is
therefore limited to one row per game; state that grows over time stays in the journal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from nichescout.sources import files
from nichescout.sources.tables import DAY_PARTITION, TableFolder, partition_by_day
from nichescout.sources.versions import list_committed_versions, write_version

Transform = Callable[[DataFrame], DataFrame]

_PUBLISHED = "_PUBLISHED"


def run_available_now(writer: DataStreamWriter, target: str, name: str) -> None:
    """Run a streaming query over all files added since its last run, then stop it."""
    checkpoint = f"{_stream_folder(target, name)}/checkpoint"
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_table_from_stream(
    stream: DataFrame,
    tables: TableFolder,
    name: str,
    merge: Transform,
    reduce: Transform = lambda df: df,
) -> None:
    """Reduce and journal each micro-batch, then overwrite the table with `merge(new entries)`."""
    journal = _Journal(stream, tables, name, reduce)
    journal.record()
    journal.publish(
        lambda new_entries: tables.replace(name, merge(journal.read(new_entries)))
    )


def update_daily_summaries(
    stream: DataFrame,
    tables: TableFolder,
    name: str,
    reduce: Transform,
    entry_day: Column,
    summarise: Transform,
    summary_day: Column,
) -> None:
    """Journal each reduced micro-batch by day, then `summarise` the affected day partitions.

    Each affected day is recomputed from all its entries, so late rows count towards their event
    date and redelivered rows can be deduplicated. Other partitions are neither read nor written.
    """
    journal = _Journal(stream, tables, name, reduce)
    journal.record(entry_day)

    def recompute_partitions(entries: list[str]) -> None:
        tables.replace_days(
            name, summarise(journal.read(journal.same_days(entries))), summary_day
        )

    journal.publish(recompute_partitions)


@dataclass(frozen=True)
class _Journal:
    stream: DataFrame
    tables: TableFolder
    name: str
    reduce: Transform

    @property
    def folder(self) -> str:
        return f"{_stream_folder(self.tables.root, self.name)}/journal"

    def record(self, day: Column | None = None) -> None:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            df = self.reduce(batch_df)
            writer = (df.write if day is None else partition_by_day(df, day)).format(
                "parquet"
            )
            write_version(
                batch_df.sparkSession, self.folder, writer, f"batch{batch_id}"
            )

        writer = self.stream.writeStream.outputMode("update").foreachBatch(write_batch)
        run_available_now(writer, self.tables.root, self.name)

    def entries(self) -> list[str]:
        return list_committed_versions(self.tables.spark, self.folder)

    def same_days(self, entries: list[str]) -> list[str]:
        """Return partition paths across all committed entries for the days present in `entries`."""
        glob = partial(files.matching, self.tables.spark)
        affected_paths = (
            day for entry in entries for day in glob(f"{entry}/{DAY_PARTITION}=*")
        )
        days = ",".join(set(map(files.base_name, affected_paths)))
        committed_entries = set(self.entries())
        partition_paths = glob(f"{self.folder}/*/{{{days}}}") if days else []
        return [
            path for path in partition_paths if files.parent(path) in committed_entries
        ]

    def read(self, paths: list[str]) -> DataFrame:
        reader = self.tables.spark.read.schema(self.reduce(self.stream).schema)
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def publish(self, write: Callable[[list[str]], object]) -> None:
        """Pass the entries after the last published one to `write`, then mark them as published."""
        spark = self.tables.spark
        markers = files.matching(spark, f"{self.folder}/*/{_PUBLISHED}")
        pending = [
            entry
            for entry in self.entries()
            if not markers or entry > files.parent(markers[-1])
        ]
        if pending or not self.tables.has(self.name):
            write(pending)
        if pending:
            files.touch(spark, f"{pending[-1]}/{_PUBLISHED}")


def _stream_folder(target: str, name: str) -> str:
    return f"{target}/streams/{name}"
