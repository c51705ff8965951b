"""Arrow and NumPy helpers shared by the corpus operators' Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichescout.operators.blocks import register_pickle_by_value

SLICE_BYTES = 2 * 2**20


def map_partitions(
    rows: DataFrame,
    kernel: Callable[..., Iterable[dict]],
    schema: str,
    **kwargs: object,
) -> DataFrame:
    """Call `kernel(batches, **kwargs)` on each partition. It must yield dicts matching `schema`."""
    register_pickle_by_value(kernel)
    use_small_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches, **kwargs):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `SLICE_BYTES`. Spark only supports this session-wide.

    The JVM holds several off-heap copies of each batch, which count towards memory overhead.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about `SLICE_BYTES` each to bound memory use, never splitting a text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // SLICE_BYTES, return_index=True
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch using `slice_by_bytes` on its `text` column, which must be non-null."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(elements: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), elements
    )


def unnest(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten non-null numeric lists into values, row indices and positions within each list."""
    lengths = pc.list_value_length(lists).to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices]
    return pc.list_flatten(lists).to_numpy(), row_indices, positions


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to the length of the longest."""
    components, row_indices, positions = unnest(vectors)
    matrix = np.zeros((len(vectors), positions.max(initial=0) + 1), components.dtype)
    matrix[row_indices, positions] = components
    return matrix
