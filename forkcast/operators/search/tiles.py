"""Tiled storage for a cell's vector column, sized so that matrix products fit in the CPU cache."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from forkcast.operators.arrays import dense_matrix, expand_ranges, sparse_matrix

_TILE_ROWS = 256
# Number of sparse vectors in a tile that are multiplied together, over only the labels they use.
_STRIP_ROWS = 32


def flag_consecutive_duplicates(column: pa.Array) -> np.ndarray:
    """Return a boolean mask marking each vector that equals the previous one."""
    is_duplicate = np.zeros(len(column), bool)
    for start in range(0, len(column) - 1, _TILE_ROWS):
        chunk = column.slice(start, _TILE_ROWS + 1)
        matrix = _as_matrix(chunk, _labels(chunk))
        is_duplicate[start + 1 : start + len(chunk)] = (matrix[1:] == matrix[:-1]).all(
            axis=1
        )
    return is_duplicate


class TiledMatrix:
    """Dense or sparse vectors supporting approximate inner products in bulk and exact ones by pair.

    Attributes:
        width: The number of dimensions.
    """

    def __init__(self, column: pa.Array):
        self._labels = _labels(column)
        self._offsets = column.offsets.to_numpy()
        if self._labels is None:
            self.width = len(column[0])
            self._values = column.values.to_numpy()
            self._axes = np.tile(_downcast_ints(np.arange(self.width)), len(column))
        else:
            self.width = len(self._labels)
            self._values = column.items.to_numpy()
            self._axes = _downcast_ints(
                column.keys.dictionary_encode().indices.to_numpy()
            )
        self._strip = _TILE_ROWS if self._labels is None else _STRIP_ROWS
        self._low, self._high = np.zeros((2, self.width), self._values.dtype)
        self._lengths = np.diff(self._offsets)
        self._norm = 0.0
        self._tiles = []
        for start in range(0, len(column), _TILE_ROWS):
            offsets = self._offsets[start : start + _TILE_ROWS + 1]
            dims = self._axes[offsets[0] : offsets[-1]]
            values = self._values[offsets[0] : offsets[-1]]
            row_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            strip_dims, flat_idx = _build_strips(
                row_idx, dims, len(offsets) - 1, self._strip
            )
            self._tiles.append((len(offsets) - 1, strip_dims, flat_idx, values))
            self._norm = max(
                self._norm, np.sqrt(np.bincount(row_idx, values**2, 1).max())
            )
            np.minimum.at(self._low, dims, values)
            np.maximum.at(self._high, dims, values)

    def matrix(self, queries: pa.Array) -> np.ndarray:
        """Convert query vectors to the dimension-aligned matrix that the other methods expect."""
        return _as_matrix(queries, self._labels)

    def rough_products(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tile's float32 inner products, with a row per vector and column per query."""
        queries_t = np.ascontiguousarray(queries.T, np.float32)
        for num_rows, strip_dims, flat_idx, values in self._tiles:
            tile = np.zeros(
                (len(strip_dims), self._strip, strip_dims.shape[1]), np.float32
            )
            tile.put(flat_idx, values)
            yield (tile @ queries_t.take(strip_dims, axis=0)).reshape(-1, len(queries))[
                :num_rows
            ]

    def rough_error(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the rounding error of each query's float32 inner products."""
        num_roundings = self._lengths.max() + 8.0
        return (
            num_roundings
            * np.finfo(np.float32).eps
            * self._norm
            * np.linalg.norm(queries, axis=1)
        )

    def ceiling(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum inner product over a bounding box of all vectors."""
        return np.maximum(queries, 0) @ self._high + np.minimum(queries, 0) @ self._low

    def products(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner product for each ``(query_idx, vector_idx)`` pair."""
        pair_idx, entry_idx = expand_ranges(
            self._offsets[vector_idx], self._lengths[vector_idx]
        )
        terms = (
            queries[query_idx[pair_idx], self._axes[entry_idx]]
            * self._values[entry_idx]
        )
        return np.bincount(pair_idx, terms, len(query_idx))


def _build_strips(
    row_idx: np.ndarray, dims: np.ndarray, num_rows: int, strip_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each strip's zero-padded dimension indices and each entry's flat index in the tile."""
    width = int(dims.max(initial=0)) + 1
    pairs, pair_idx = np.unique(
        row_idx // strip_rows * width + dims, return_inverse=True
    )
    strip_idx = pairs // width
    col_idx = np.arange(len(pairs)) - np.searchsorted(strip_idx, strip_idx)
    strip_dims = np.zeros(
        (math.ceil(num_rows / strip_rows), col_idx.max(initial=-1) + 1), dims.dtype
    )
    strip_dims[strip_idx, col_idx] = pairs % width
    return strip_dims, _downcast_ints(row_idx * strip_dims.shape[1] + col_idx[pair_idx])


def _labels(column: pa.Array) -> pa.Array | None:
    if not pa.types.is_map(column.type):
        return None
    return column.keys[column.offsets[0].as_py() : column.offsets[-1].as_py()].unique()


def _as_matrix(column: pa.Array, labels: pa.Array | None) -> np.ndarray:
    return dense_matrix(column) if labels is None else sparse_matrix(column, labels)


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
