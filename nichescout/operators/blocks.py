"""Helpers for running NumPy kernels on blocks of rows within Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Kernel = Callable[..., Iterable[dict]]


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_rows: int, **kwargs: object
) -> DataFrame:
    """Call `kernel(block, **kwargs)` on each partition, about `block_rows` rows at a time.

    Each block is an Arrow table, and the kernel yields dicts of arrays matching `schema`. The
    kernel is pickled by value, so executors do not need this package installed.
    """
    register_pickle_by_value(kernel)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_rows):
            yield from map(pa.RecordBatch.from_pydict, kernel(block, **kwargs))

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str, **kwargs: object
) -> DataFrame:
    """Apply `kernel` as in `map_blocks`, with one block per group.

    The caller must ensure that each group fits in memory. The partition count is fixed because
    groups are far more compute-intensive than their size in bytes suggests.
    """
    register_pickle_by_value(kernel)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(pa.Table.from_batches(batches), **kwargs):
            yield from pa.table(columns).to_batches()

    n_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema)
    )


def encode_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a list column as (sorted distinct items, item codes, row indices)."""
    column = lists.combine_chunks()
    elements = column.flatten()
    items = elements.unique().sort()
    row_indices = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    return items, pc.index_in(elements, items).to_numpy(), row_indices


def group_by_length(
    lists: pa.ChunkedArray, elements: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each list length, yield the matching row indices and their `elements` as a matrix."""
    lengths = pc.list_value_length(lists).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, elements[offsets[row_indices, None] + np.arange(length)]


def register_pickle_by_value(kernel: Callable) -> None:
    """Register this package and the kernel's module to be pickled by value for the executors."""
    for module in (__name__.partition(".")[0], kernel.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])


def _rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
