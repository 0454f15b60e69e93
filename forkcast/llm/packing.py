"""Pack tokenized documents into fixed-length training sequences with little padding.

Packing is planned from the length histogram alone, using shortest-pack-first (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). The plan's size depends on the
sequence length, not the corpus size. Chunks are then assigned to slots in the plan by rank.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, make_valid_utf8, when

from forkcast.llm.rows import content_hash, range_join, unwrap_columns, wrap_columns
from forkcast.llm.tokenizer import Encoder
from forkcast.llm.words import (
    LARGE_CHUNK_BYTES,
    Texts,
    binary_column,
    expand_runs,
    map_texts,
    counts_to_offsets,
)
from forkcast.operators.materialize import materialize
from forkcast.operators.ranking import position_rows

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

_ID_BYTES = 4


class Pattern(NamedTuple):
    """Layout shared by ``packs`` sequences of ``used`` tokens, as ``(length, repeats)`` parts."""

    used: int
    parts: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, n_packs: int) -> "Pattern":
        """Return a pattern of ``n_packs`` packs with one more chunk, no longer than the last."""
        last_length, repeats = self.parts[-1]
        tail = (
            ((last_length, repeats + 1),)
            if last_length == length
            else ((last_length, repeats), (length, 1))
        )
        return Pattern(self.used + length, self.parts[:-1] + tail, n_packs)


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``capacity`` ids.

    A null or empty text produces only ``eos_id``. Duplicate rows are chunked separately, and
    ``doc_id`` is passed through unchanged, even if null. Other columns are ignored.

    Returns:
        One row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(tokenizer_file)

    def tokenize_and_chunk(texts: Texts) -> pa.Array:
        encoded = encoder.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        chunk_counts = np.diff(offsets) // capacity + 1
        text_index, chunk_index = expand_runs(chunk_counts)
        chunk_offsets = np.append(
            offsets[text_index] + text_index + chunk_index * capacity, len(ids)
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(chunk_counts),
            binary_column(ids, _ID_BYTES * chunk_offsets),
        )

    chunks = map_texts(
        make_valid_utf8("text"), tokenize_and_chunk, "array<binary>", LARGE_CHUNK_BYTES
    )
    last_length = f"length(element_at(pieces, -1)) div {_ID_BYTES}"
    return (
        documents.select("doc_id", chunks.alias("pieces"))
        .withColumn(
            "doc_tokens", expr(f"(size(pieces) - 1) * {capacity}L + {last_length}")
        )
        .selectExpr("doc_id", "doc_tokens", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            f"piece * {capacity}L AS start",
            f"length(ids) div {_ID_BYTES} AS length",
            "doc_tokens",
            "ids",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only ``length`` is required. All columns are kept, but any named like the new two are replaced.
    Chunks of equal length are ordered by content hash, and duplicate rows each get their own
    slot. Empty input produces empty output.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    length = col("length").cast("long")
    wrapped = materialize(
        wrap_columns(chunks, length=length, tie=content_hash(chunks)), as_table=True
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length within 1 to {capacity}."
        )

    ranked = position_rows(wrapped, [desc("length"), "tie"], "rank")
    slots = list(_iter_pattern_slots(plan_packs(histogram, capacity)))
    slot_schema = "first_sequence long, first_offset long, repeats long"
    assigned = range_join(ranked, "rank", slots, slot_schema).withColumns(
        {
            "sequence_id": expr("first_sequence + (rank - range_start) div repeats"),
            "offset": expr("first_offset + (rank - range_start) % repeats * length"),
        }
    )
    return unwrap_columns(assigned, "sequence_id", "offset")


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, ids, pieces)``, padding ids to ``capacity``.

    ``pieces`` lists each chunk's offset, length, document and start, so a trainer can mask
    cross-document attention. A sequence has at most ``capacity`` chunks.
    """
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    sequences = packed_chunks.groupBy("sequence_id").agg(
        expr("array_sort(collect_list((offset, length, doc_id, start, ids))) AS parts"),
        expr(f"unhex(repeat('{pad_hex}', {capacity} - sum(length))) AS padding"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "concat(aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)), padding) AS ids",
        "transform(parts, p -> (p.offset, p.length, p.doc_id, p.start)) AS pieces",
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns that hold exactly the chunks counted in ``histogram``.

    Chunks are assigned longest first, each to the currently shortest pack. Chunks that fit in no
    existing pack start new ones. Each length adds at most three patterns.
    """
    heap: list[Pattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count and heap and heap[0].used + length <= capacity:
            pattern = heapq.heappop(heap)
            n_assigned = min(count, pattern.packs)
            heapq.heappush(heap, pattern.extended(length, n_assigned))
            if n_assigned < pattern.packs:
                heapq.heappush(heap, pattern._replace(packs=pattern.packs - n_assigned))
            count -= n_assigned
        while count:
            repeats = min(capacity // length, count)
            n_packs, count = divmod(count, repeats)
            heapq.heappush(
                heap, Pattern(length * repeats, ((length, repeats),), n_packs)
            )
    return sorted(heap, reverse=True)


def _iter_pattern_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence, offset and repeats for each part of each pattern."""
    parts, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.parts:
            parts.append((-length, sequence_id, offset, repeats, pattern.packs))
            offset += length * repeats
        sequence_id += pattern.packs
    rank = 0
    for _, sequence_id, offset, repeats, n_packs in sorted(parts):
        yield rank, rank + repeats * n_packs, sequence_id, offset, repeats
        rank += repeats * n_packs
