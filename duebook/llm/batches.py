"""Helpers for processing Arrow batches with NumPy in small slices to limit worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from duebook.storage import distribute_library

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

_ROW_OVERHEAD_BYTES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size if it is not configured.

    Batches are held off-heap, once in the JVM and again in the Python worker.
    """
    distribute_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each. An oversized text is never split."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    buckets = np.cumsum(sizes + _ROW_OVERHEAD_BYTES) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )


def map_texts(
    fn: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column
) -> Column:
    """Apply ``fn`` to slices of ``text`` as an Arrow UDF. Other columns stay in the JVM."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts):
                yield fn(texts[rows])
        # Workers are reused across tasks, so release the memory left over from this task's peak.
        pa.default_memory_pool().release_unused()

    prepare_workers(SparkSession.active())
    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(text.cast("string"))


def map_batches(
    df: DataFrame,
    fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``fn`` with ``mapInArrow`` after making this package available to workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(fn, schema)


def map_to_rows(
    df: DataFrame,
    fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
    batch_size: int = 4096,
) -> DataFrame:
    """Like ``map_batches``, for a function that yields a partition's result row by row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = fn(batches)
        while chunk := list(islice(rows, batch_size)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            columns = batch.slice(start, chunk_size).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
