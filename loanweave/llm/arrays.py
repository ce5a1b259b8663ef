"""Helpers for limiting Arrow batch size and converting between Arrow and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Document batches reach Spark's 64 MB default, and both the JVM and the Python worker hold several buffers
    of that size per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array. Null lists become empty arrays."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to a list array, flattening multidimensional rows. Inverse of `from_list_array`."""
    offsets = np.cumsum([0, *(row.size for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows], axis=None).astype(dtype)
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers much faster than a list."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), [None, data]).cast(
        pa.binary()
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values and their offsets into those bytes."""
    _, offsets, data = values.buffers()
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of about 2 MB, to bound the memory used by a task's temporary arrays."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch], text_col: str) -> Batches:
    """Split batches so that each holds about 2 MB of `text_col`."""
    return (
        batch[bounds] for batch in batches for bounds in iter_slices(batch[text_col])
    )


def iter_values(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a large column without converting all of its values to Python objects at once."""
    return (text for bounds in iter_slices(texts) for text in texts[bounds].to_pylist())


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(n)` for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
