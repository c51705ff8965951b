"""A folder of Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from nichescout.schemas import COLUMNS, to_ddl
from nichescout.sources import files
from nichescout.sources.buckets import (
    repartition_by_bucket,
    read_buckets,
    write_buckets,
)
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import observe_metrics, scratch_path
from nichescout.sources.versions import (
    list_committed_versions,
    fill_version,
    get_version_kind,
    next_version_path,
)

DAY_PARTITION = "day"

# A version is a full snapshot, an append, or an overwrite of some day partitions.
_WHOLE, _ADDED, _DAYS = "whole", "added", "days"
# A bucketed version's kind ends with this suffix, followed by the bucket count.
_BUCKETED_SUFFIX = "-buckets"


@dataclass(frozen=True)
class TableFolder:
    """Tables under `root`: outputs in `<name>/<version>`, inputs as `<name>.parquet`.

    Reads fall back to the `seed` folder if a table does not exist under `root` yet. This lets a job
    start from its input location and resume from its own output on later runs. Concurrent writes
    to the same table are not supported.
    """

    spark: SparkSession
    root: str
    seed: str | None = None

    def has(self, name: str) -> bool:
        """Return whether the table exists under `root`, ignoring `seed`."""
        return bool(self._paths(self.root, name))

    def read(self, name: str, extra: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        `extra` specifies metadata columns that some jobs store alongside the declared schema. They
        are null in rows written without them.
        """
        paths = self._paths(self.root, name) or (
            self.seed and self._paths(self.seed, name)
        )
        if not paths:
            raise FileNotFoundError(
                f"There is no table {name} in {self.seed or self.root}."
            )
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if name not in COLUMNS:
            return reader.parquet(*paths)
        schema = to_ddl({**COLUMNS[name], **(extra or {})})
        if n_buckets := _common_bucket_count(paths):
            return read_buckets(self.spark, paths, schema, n_buckets)
        return reader.schema(schema).parquet(*paths)

    def read_or_empty(self, name: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        try:
            return self.read(name)
        except FileNotFoundError:
            return create_dataframe(self.spark, [], to_ddl(COLUMNS[name]))

    def receipt(self, name: str) -> dict:
        """Return the manifest of the table's last load. Writes without one carry it forward."""
        for root in filter(None, (self.root, self.seed)):
            if versions := list_committed_versions(self.spark, f"{root}/{name}"):
                return json.loads(
                    files.read_text(self.spark, _manifest_path(versions[-1])) or "{}"
                )
            if self.has(name):
                break
        return {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        receipt: dict | None = None,
        day: Column | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, optionally partitioned by `day`, and read it back."""
        path = self._write(name, self._laid_out(name, df), _WHOLE, receipt, day)
        return self.spark.read.schema(df.schema).parquet(path, recursiveFileLookup=True)

    def replace_in_buckets(self, name: str, df: DataFrame, n_buckets: int) -> None:
        """Overwrite the table with `df`, bucketed by game. Later writes preserve the bucketing."""
        path = self._begin(name, f"{_WHOLE}{_BUCKETED_SUFFIX}{n_buckets}")
        write_buckets(repartition_by_bucket(df, n_buckets), path, n_buckets)

    def append(
        self,
        name: str,
        df: DataFrame,
        to: DataFrame | None = None,
        receipt: dict | None = None,
        day: Column | None = None,
    ) -> int:
        """Append `df` and return its row count. Existing rows under `root` are not rewritten.

        If `to` is given, it replaces the table's existing rows in the same write.
        """
        new_df, observation = observe_metrics(
            self._laid_out(name, df), {"n_rows": F.count("*")}
        )
        if to is None and self.seed and not self.has(name):
            to = self.read(name)
        if to is None:
            self._write(name, new_df, _ADDED, receipt, day)
        else:
            combined_df = self._laid_out(name, to).unionByName(
                new_df, allowMissingColumns=True
            )
            self._write(name, combined_df, _WHOLE, receipt, day)
        return observation.get["n_rows"]

    def replace_days(self, name: str, df: DataFrame, day: Column) -> None:
        """Overwrite the day partitions in `df`. The table must only ever be written by day."""
        self._write(name, df, _DAYS, None, day)

    def superseded(self, name: str) -> list[str]:
        """List the committed versions that are no longer part of the table.

        They are not deleted here, since a running job may still be reading one.
        """
        current_paths = self._paths(self.root, name)
        in_use = {*current_paths, *map(files.parent, current_paths)}
        versions = list_committed_versions(self.spark, f"{self.root}/{name}")
        return [version for version in versions if version not in in_use]

    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        n_buckets = _common_bucket_count(self._paths(self.root, name))
        return repartition_by_bucket(df, n_buckets) if n_buckets else df

    def _write(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        receipt: dict | None,
        day: Column | None,
    ) -> str:
        if day is None and (
            n_buckets := _common_bucket_count(self._paths(self.root, name))
        ):
            path = self._begin(name, f"{kind}{_BUCKETED_SUFFIX}{n_buckets}", receipt)
            write_buckets(df, path, n_buckets)
            return path
        writer = df.write if day is None else partition_by_day(df, day)
        return fill_version(self._begin(name, kind, receipt), writer.format("parquet"))

    def _begin(self, name: str, kind: str, receipt: dict | None = None) -> str:
        """Return the next version's path. Its manifest is written first and applies on commit."""
        path = next_version_path(self.spark, f"{self.root}/{name}", kind)
        if receipt := receipt or self.receipt(name):
            files.make_folder(self.spark, path)
            files.write_text(self.spark, _manifest_path(path), json.dumps(receipt))
        return path

    def _paths(self, root: str, name: str) -> list[str]:
        append_paths: list[str] = []
        day_paths: dict[str, str] = {}
        for version in reversed(list_committed_versions(self.spark, f"{root}/{name}")):
            if get_version_kind(version).startswith(_WHOLE):
                return [version, *append_paths]
            if get_version_kind(version).startswith(_ADDED):
                append_paths.append(version)
                continue
            for path in files.matching(self.spark, f"{version}/{DAY_PARTITION}=*") or [
                version
            ]:
                day_paths.setdefault(files.base_name(path), path)
        return [
            *files.matching(self.spark, f"{root}/{name}.parquet"),
            *append_paths,
            *day_paths.values(),
        ]


def partition_by_day(df: DataFrame, day: Column) -> DataFrameWriter:
    """Return a writer that partitions the output by `day`."""
    return df.withColumn(DAY_PARTITION, day).write.partitionBy(DAY_PARTITION)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder using its declared schema."""
    return TableFolder(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def run_into_scratch(
    job: Callable[[SparkSession, str, str], object], spark: SparkSession, source: str
) -> TableFolder:
    """Run `job(spark, source, target)` with a new scratch folder as target; return that folder."""
    target = scratch_path(spark, job.__name__)
    job(spark, source, target)
    return TableFolder(spark, target)


def _common_bucket_count(paths: Sequence[str]) -> int:
    """Return the bucket count shared by all given versions, or 0 if there is none."""
    counts = {
        int(files.base_name(path).partition(_BUCKETED_SUFFIX)[2] or 0) for path in paths
    }
    return counts.pop() if len(counts) == 1 else 0


def _manifest_path(version: str) -> str:
    return f"{files.parent(version)}/.receipts/{files.base_name(version)}.json"
