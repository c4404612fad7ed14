"""Helpers for running NumPy code on size-bounded Arrow batches and working with ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.shipping import ship_package

# Approximate bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into non-empty slices of roughly ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = sizes_to_offsets(sizes)[:-1] // size
        for start, end in pairwise([*find_run_starts(slice_ids), len(sizes)]):
            yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Slice batches by ``text`` size and map each slice to the columns returned by ``func``."""

    def run(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch))
            for batch in slice_text_batches(batches, size=slice_bytes)
        )

    return map_batches(df, run, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each run of integers, returning 0 for empty runs. Unsigned sums wrap on overflow."""
    totals = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, totals.dtype), totals])[sizes_to_offsets(sizes)]
    )


def runs_to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and run lengths."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )
