"""Positional posting lists for one index segment: varint encoding and in-task intersection."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forkcast.llm.words import (
    Texts,
    binary_column,
    expand_runs,
    counts_to_offsets,
    sliding_windows,
    weighted_slices,
)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_CANDIDATES_AT_ONCE = 2**19


class Postings(NamedTuple):
    """Sorted ``entries`` (term ID in the high bits, position in the low) and per-term offsets."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, term_ids: np.ndarray, n_terms: int) -> "Postings":
        """Build posting lists from a text given as one term ID per word."""
        entries = term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
        return cls(
            np.sort(entries),
            counts_to_offsets(np.bincount(term_ids, minlength=n_terms)),
        )

    @classmethod
    def decode(cls, column: pa.Array) -> "Postings":
        """Decode a column of posting lists, assigning term IDs in row order."""
        data, byte_offsets = Texts.of(column)
        last_bytes = np.flatnonzero(data < 0x80)
        sizes = np.diff(last_bytes, prepend=-1)
        deltas = data[last_bytes].astype(np.int64)
        for i in range(1, sizes.max(initial=0)):
            pending = np.flatnonzero(sizes > i)
            deltas[pending] = (
                deltas[pending] << 7 | data[last_bytes[pending] - i] & 0x7F
            )
        offsets = np.searchsorted(last_bytes, byte_offsets)
        prefix_sums = counts_to_offsets(deltas)
        bases = (np.arange(len(column)) << _POSITION_BITS) - prefix_sums[offsets[:-1]]
        return cls(prefix_sums[1:] + np.repeat(bases, np.diff(offsets)), offsets)

    def encode(self) -> pa.Array:
        """Delta-encode each term's positions as little-endian base-128 varints."""
        deltas = np.diff(self.entries, prepend=0).astype(np.uint32)
        deltas[self.offsets[:-1]] = self.entries[self.offsets[:-1]] & _POSITION_MASK
        byte_mask = np.stack([deltas >= (i and 128**i) for i in range(5)], axis=1)
        digits = np.stack(
            [(deltas >> 7 * i).astype(np.uint8) for i in range(5)], axis=1
        )
        data = digits[byte_mask] | 0x80
        byte_offsets = counts_to_offsets(sum(byte_mask.T))
        data[byte_offsets[1:] - 1] &= 0x7F
        return binary_column(data, byte_offsets[self.offsets])

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's next position, or a sentinel past the segment if there is none."""
        bases = term_ids << _POSITION_BITS
        indices = np.searchsorted(self.entries, bases + min_positions)
        positions = np.minimum(
            self.entries.take(indices, mode="clip") - bases, _POSITION_MASK
        )
        return np.where(indices < len(self.entries), positions, _POSITION_MASK)


def find_windows(
    corpus: Postings,
    phrases: Postings,
    phrase_offsets: np.ndarray,
    width: int,
    slop: int,
) -> Iterator[Spans]:
    """Yield batches of ``(phrase_id, start, end)`` for phrase windows found in the corpus.

    Both inputs must list the terms they share, under the same term IDs. Candidate starts come from
    a window's rarest term. They are then filtered against its other posting lists, rarest first,
    each shifted by the term's offset in the window.
    """
    term_ids = np.full(phrase_offsets[-1], -1)
    term_ids[phrases.entries & _POSITION_MASK] = phrases.entries >> _POSITION_BITS
    phrase_ids, first, sizes = sliding_windows(phrase_offsets, width)
    cum_missing = counts_to_offsets(term_ids < 0)
    has_all_terms = cum_missing[first + sizes] == cum_missing[first]
    phrase_ids = phrase_ids[has_all_terms]
    first = first[has_all_terms]
    sizes = sizes[has_all_terms]

    term_freqs = np.diff(corpus.offsets)
    word_offsets = np.minimum(np.arange(width), sizes[:, None] - 1)
    freq_order = np.argsort(term_freqs[term_ids[first[:, None] + word_offsets]], axis=1)
    anchor_offsets, *other_offsets = np.take_along_axis(
        word_offsets, freq_order, axis=1
    ).T
    anchors = term_ids[first + anchor_offsets]
    candidate_counts = term_freqs[anchors] * (slop + 1)
    for batch in weighted_slices(candidate_counts, _CANDIDATES_AT_ONCE):
        window, candidate_idx = expand_runs(candidate_counts[batch])
        window += batch.start
        entry_idx, shift = np.divmod(candidate_idx, slop + 1)
        anchor_pos = (
            corpus.entries[corpus.offsets[anchors[window]] + entry_idx] & _POSITION_MASK
        )
        start = anchor_pos - anchor_offsets[window] - shift
        window = window[start >= 0]
        start = start[start >= 0]
        for offset in other_offsets:
            expected = start + offset[window]
            actual = corpus.next_position(
                term_ids[first[window] + offset[window]], expected
            )
            window = window[actual <= expected + slop]
            start = start[actual <= expected + slop]
        end = _find_match_ends(corpus, term_ids, first[window], sizes[window], start)
        start_matches = corpus.next_position(term_ids[first[window]], start) == start
        is_match = start_matches & (end - start <= sizes[window] + slop)
        yield phrase_ids[window[is_match]], start[is_match], end[is_match]


def merge_spans(group_ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
    """Merge overlapping spans within each group."""
    start, end = (
        np.sort(group_ids << _POSITION_BITS | bound) for bound in (start, end)
    )
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] >= end[:-1]
    start, end = start[is_new_span], end[np.roll(is_new_span, -1)]
    return start >> _POSITION_BITS, start & _POSITION_MASK, end & _POSITION_MASK


def _find_match_ends(
    corpus: Postings,
    term_ids: np.ndarray,
    first: np.ndarray,
    sizes: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return the earliest end position of each window's words, matched in order from ``start``."""
    end = start.copy()
    for offset in range(sizes.max(initial=0)):
        active = offset < sizes
        end[active] = (
            corpus.next_position(term_ids[first[active] + offset], end[active]) + 1
        )
    return end
