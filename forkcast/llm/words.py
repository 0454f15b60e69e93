"""Vectorized word splitting and hashing for batches of texts within a Spark task.

Texts are processed as UTF-8 bytes in size-bounded chunks. A text is never split across chunks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\x0b\x0c\r"
# Chunk size for kernels that benefit from repeated words within a chunk.
LARGE_CHUNK_BYTES = 2**23

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
# The multipliers and the increment of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """Texts in a contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow binary array, treating nulls as empty texts."""
        column = column.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def is_in(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        lookup_table = bytes(value in values for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions within each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split at text boundaries and between the adjacent bytes flagged in ``split_mask``.

        Returns:
            The segments, and the offsets that delimit each text's segments.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_column(self.data, boundaries), np.searchsorted(
            boundaries, self.offsets
        )


class WordSpans(NamedTuple):
    """Byte spans of words. Text ``i`` has the spans in ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def map_texts(
    text: Column,
    kernel: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_chunks(batch, chunk_bytes):
                yield kernel(texts)
        pa.default_memory_pool().release_unused()

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text.cast("binary"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch, and the default size is 64 MB.
    """
    key, value = _BATCH_LIMIT
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def text_chunks(column: pa.Array, chunk_bytes: int) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts of each chunk of approximately ``chunk_bytes``."""
    for row_slice in weighted_slices(
        pc.binary_length(column).fill_null(0).to_numpy(), chunk_bytes
    ):
        yield row_slice, Texts.of(column[row_slice])


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``max_weight`` or contain one element."""
    totals, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(totals, totals[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def find_words(texts: Texts, is_separator: np.ndarray) -> WordSpans:
    """Return the spans of consecutive non-separator bytes in each text."""
    can_start = np.concatenate([[True], is_separator])
    can_end = np.concatenate([is_separator, [True]])
    can_start[texts.offsets] = can_end[texts.offsets] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_separator)
    ends = np.flatnonzero(can_end[1:] & ~is_separator) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    counts = (ends - starts + 7) >> 3
    span_idx, block_idx = expand_runs(counts)
    position = starts[span_idx] + 8 * block_idx
    remaining = ends[span_idx] - position
    blocks = uint64_view[position] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    return sum_runs(
        mix64(blocks + remaining.view(np.uint64) * _STEP), counts_to_offsets(counts)
    )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash of each window of word hashes, given its start and size."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(sizes.max(initial=0)):
        combined = combined * _STEP + hashes.take(starts + offset, mode="clip") * (
            offset < sizes
        )
    return mix64(combined)


def sliding_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and size of each sliding window.

    A text with at least one but fewer than ``width`` words produces a single window.
    """
    counts = np.diff(offsets)
    text_idx, window_idx = expand_runs(np.maximum(counts - width + 1, counts > 0))
    return text_idx, offsets[text_idx] + window_idx, np.minimum(counts, width)[text_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the 64-bit values between each pair of consecutive offsets."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
