"""Helpers for limiting Arrow batch sizes and viewing Arrow strings as NumPy arrays in tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Item = TypeVar("Item")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Vectorized text processing needs about 30 times its input size in memory, so Spark's default
    is too large. The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string array, which must have no nulls."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose element i is ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    if values.nbytes >= 2**31:
        raise ValueError("A batch cannot hold 2 GiB; split the text that is this long.")
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def take_and_concatenate(
    strings: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """For each i, concatenate the strings at ``indices[offsets[i]:offsets[i + 1]]``."""
    data, string_offsets = flatten(strings.take(indices))
    return split_at_offsets(data, string_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int = BATCH_BYTES
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once it reaches or exceeds ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as plain tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
