"""Compute word shingle sets and fixed-length MinHash signatures.

Words are split on ASCII whitespace and compared without normalization. A text shorter than the
shingle width yields one shingle, and a text with no words yields none. Shingles are stored as
64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from forkcast.llm.words import (
    WHITESPACE,
    Texts,
    binary_column,
    find_words,
    hash_spans,
    hash_windows,
    map_texts,
    mix64,
    counts_to_offsets,
    sliding_windows,
)

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 4


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingle hashes of the full text."""

    def compute_shingle_sets(texts: Texts) -> pa.Array:
        hashes, offsets = _compute_shingles(texts, width)
        sets = [
            np.unique(shingles)
            for shingles in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return map_texts(text, compute_shingle_sets, "array<long>")


def minhash_signature(text: Column, width: int) -> Column:
    """Return the MinHash signature of the full text as bytes, empty if the text has no words.

    Two signatures match at a given position with probability equal to the Jaccard similarity of
    their shingle sets.
    """

    def compute_signatures(texts: Texts) -> pa.Array:
        hashes, offsets = _compute_shingles(texts, width)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        multipliers = mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)) | 1
        min_hashes = [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        # Keep the low bits, which distinguish shingles. A minimum's high bits are mostly zero.
        tokens = np.stack(min_hashes, axis=1).astype(np.uint32)
        return binary_column(
            tokens.ravel(),
            counts_to_offsets(has_words) * SIGNATURE_TOKENS * TOKEN_BYTES,
        )

    return map_texts(text, compute_signatures, "binary")


def _compute_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, ordered array of shingle hashes and each text's offset into it."""
    words = find_words(texts, texts.is_in(WHITESPACE))
    _, window_starts, sizes = sliding_windows(words.offsets, width)
    hashes = hash_windows(
        hash_spans(texts.data, words.starts, words.ends), window_starts, sizes
    )
    return hashes, np.searchsorted(window_starts, words.offsets)
