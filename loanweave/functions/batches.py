"""Conversions between Arrow batches and NumPy matrices, for use on executors."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

Columns = Mapping[str, np.ndarray]


def to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix of shape (len(rows), width). Nulls become NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_columns(rows: pa.ListArray, names: Sequence[str]) -> Columns:
    """Transpose rows of doubles into contiguous column vectors keyed by `names`."""
    return dict(zip(names, np.ascontiguousarray(to_matrix(rows, len(names)).T)))


def filter_rows(columns: Columns, mask: np.ndarray) -> Columns:
    """Filter every column to the rows selected by `mask`."""
    return {name: values[mask] for name, values in columns.items()}


def iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Array]:
    """Concatenate single-column batches into arrays of about `n_rows` rows."""
    pending: list[pa.Array] = []
    for batch in batches:
        pending.append(batch.column(0))
        if sum(map(len, pending)) >= n_rows:
            yield pa.concat_arrays(pending)
            pending = []
    if pending:
        yield pa.concat_arrays(pending)
