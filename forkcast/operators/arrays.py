"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CHUNK_ROWS = 4096
_MAX_CHUNK_VALUES = 2**22


def one_batch(table: pa.Table) -> pa.RecordBatch:
    """A table that has rows, as one contiguous batch."""
    return table.combine_chunks().to_batches()[0]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], width: int = 1, most: int = _MAX_CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Slices so short that a matrix with ``width`` values per row takes little memory."""
    rows = min(_MAX_CHUNK_VALUES // width + 1, most)
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The range's number and the value of every integer in the given ranges."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts + lengths - np.cumsum(lengths))[owners],
    )


def flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row number and value of every element of a list column. Null lists have none."""
    return pc.list_parent_indices(column).to_numpy(), column.flatten()


def dense_matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def sparse_matrix(column: pa.MapArray, labels: pa.Array) -> np.ndarray:
    """A map column as a matrix with one column per given label. Other keys are ignored."""
    offsets = column.offsets.to_numpy()
    entries = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    positions = pc.index_in(column.keys[entries], labels).fill_null(-1).to_numpy()
    known = positions >= 0
    matrix = np.zeros((len(column), len(labels)))
    matrix[rows[known], positions[known]] = column.items[entries].to_numpy()[known]
    return matrix


def list_column(rows: np.ndarray, values: np.ndarray, length: int) -> pa.ListArray:
    """A list column of ``length`` rows from values and their ascending row numbers."""
    offsets = np.searchsorted(rows, np.arange(length + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_column(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list per row."""
    length, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(length + 1, dtype=np.int32) * width, matrix.ravel()
    )
