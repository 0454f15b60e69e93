"""Format chosen and rejected conversations as examples for preference training.

The common prefix of the two conversations is rendered and tokenized once, as the prompt. The
remaining turns of each form its completion, with a loss mask marking the tokens to train on.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
)

from forkcast.llm.tokenizer import Encoder
from forkcast.llm.words import (
    LARGE_CHUNK_BYTES,
    Texts,
    counts_to_offsets,
    text_chunks,
    use_small_batches,
)
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.operators.ranking import position_rows

TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role, newline, text, ``end``, newline.

    The two special tokens use the first two IDs after the tokenizer's vocabulary, so input text
    cannot inject them. The loss mask covers the text and end token of ``trained_role`` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.start), turn["role"], lit("\n"))
            return concat(header, turn["text"], lit(f"{self.end}\n"))

        return array_join(transform(turns, render_turn), "")

    def tokenize(self, turns: Column, encoder: Encoder) -> Column:
        """Tokenize each turn in a non-empty array of ``(role, text)`` into ``(ids, mask)``."""
        first_special_id = encoder.vocabulary_size()

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                headers, bodies, mask = batch.flatten().flatten()
                encoded = [
                    _encode_turns(
                        encoder,
                        first_special_id,
                        Texts.of(headers[rows]),
                        texts,
                        mask[rows],
                    )
                    for rows, texts in text_chunks(bodies, LARGE_CHUNK_BYTES)
                ]
                offsets = counts_to_offsets(batch.value_lengths().to_numpy())
                yield pa.ListArray.from_arrays(offsets, pa.concat_arrays(encoded))

        def build_segments(turn: Column) -> Column:
            return struct(
                concat(make_valid_utf8(turn["role"]), lit("\n"))
                .cast("binary")
                .alias("head"),
                make_valid_utf8(turn["text"]).cast("binary").alias("body"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        encode_udf = arrow_udf(
            encode, "array<struct<ids array<int>, mask array<boolean>>>"
        )
        return encode_udf.asNondeterministic()(transform(turns, build_segments))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of turns ``(conv_id, turn, role, text)`` by ``conv_id`` and format them.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Two turns match if their
    role and text are equal. Input rows are deduplicated. Null text is treated as empty, a null role
    becomes ``unknown_role``, and a null ``conv_id`` is a valid key. A side that is missing or ends
    with the prompt has an empty completion, as do both sides of an identical pair. Extra columns
    are ignored.

    To avoid loading a long conversation into one task, each pair is split into one row (``part``)
    per ``part_turns`` turns of its longer side, regardless of how the turns are numbered. Almost
    all pairs fit in one part. For the rest, concatenate each column across parts.

    Returns:
        ``conv_id``, ``part``, ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected``,
        their ``*_ids``, and ``chosen_mask`` and ``rejected_mask``.
    """
    use_small_batches(chosen.sparkSession)
    turns = _prepare_turns(chosen, "chosen", template).union(
        _prepare_turns(rejected, "rejected", template)
    )
    parts = _parts(turns, part_turns)

    matches_sql = "array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    prefix_length_sql = (
        f"IF(part > fork, 0, int(array_position({matches_sql}, false)) - 1)"
    )
    combined_turns_sql = (
        "concat(chosen, slice(rejected, prompt_turns + 1, size(rejected)))"
    )
    tokenized = (
        parts.withColumn("prompt_turns", expr(prefix_length_sql))
        .withColumn("turns", expr(combined_turns_sql))
        .withColumn("tokens", template.tokenize(col("turns"), Encoder(tokenizer_file)))
    )
    boundaries = [lit(0), col("prompt_turns"), size("chosen"), size("turns")]
    spans = {
        name: (start + 1, end - start)
        for name, start, end in zip(("prompt", *_SIDES), boundaries, boundaries[1:])
    }
    return tokenized.select(
        "pair.conv_id",
        "part",
        "prompt_turns",
        *(
            template.render(F.slice("turns", *span)).alias(name)
            for name, span in spans.items()
        ),
        *(
            flatten(F.slice("tokens.ids", *spans[name])).alias(f"{name}_ids")
            for name in spans
        ),
        *(
            flatten(F.slice("tokens.mask", *spans[side])).alias(f"{side}_mask")
            for side in _SIDES
        ),
    )


def _prepare_turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    role = coalesce("role", lit(template.unknown_role)).alias("role")
    message = struct(role, coalesce("text", lit("")).alias("text"))
    return df.select(
        struct("conv_id").alias("pair"),
        lit(side).alias("side"),
        struct("turn", message.alias("message")).alias("entry"),
    )


def _parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group both sides into parts. For multi-part pairs, ``fork`` is the first differing part."""
    turn_counts = (count_if(col("side") == side) for side in _SIDES)
    pair_sizes = turns.groupBy("pair").agg(greatest(*turn_counts).alias("size"))
    long_pairs = materialize(pair_sizes.filter(f"size > {part_turns}"))

    def collect_single_part(df: DataFrame) -> DataFrame:
        grouped = _collect_turns(df.withColumn("part", expr("0L")))
        return grouped.withColumn("fork", expr("bigint(NULL)"))

    if not get_table_size(long_pairs).rows:
        return collect_single_part(turns)
    short_df, long_df = (
        lookup_join(turns, long_pairs, ["pair"], how) for how in ("anti", "semi")
    )
    return collect_single_part(short_df).unionByName(
        _split_long_pairs(long_df, part_turns)
    )


def _split_long_pairs(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long pairs into parts, ranking over range partitions so a pair can span tasks."""
    keys = ["pair", "side"]
    ranked = position_rows(turns.distinct(), [*keys, "entry"], "rank")
    joined = lookup_join(
        ranked, ranked.groupBy(*keys).agg(F.min("rank").alias("first")), keys
    )
    part = expr(f"(rank - first) div {part_turns}")
    parts = materialize(_collect_turns(joined.withColumn("part", part)))
    first_diffs = (
        parts.filter("chosen <> rejected")
        .groupBy("pair")
        .agg(F.min("part").alias("fork"))
    )
    return lookup_join(parts, first_diffs, ["pair"], "left")


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate each side into an ordered array of ``(role, text)`` per pair and part."""
    agg_sql = (
        "sort_array(collect_set(entry) FILTER (WHERE side = '{0}')).message AS {0}"
    )
    return turns.groupBy("pair", "part").agg(
        *(expr(agg_sql.format(side)) for side in _SIDES)
    )


def _encode_turns(
    encoder: Encoder,
    first_special_id: int,
    headers: Texts,
    bodies: Texts,
    turn_mask: pa.Array,
) -> pa.StructArray:
    """Encode each segment of a turn separately so that no token crosses a loss mask boundary."""
    n_turns = len(turn_mask)
    turn_mask = np.asarray(turn_mask)
    newline = encoder.encode(Texts.of(pa.array([b"\n"])))[0]
    start_token, end_token = (
        pa.scalar([first_special_id + i], newline.type) for i in range(2)
    )
    segments, masks = zip(
        (pa.repeat(start_token, n_turns), False),
        (encoder.encode(headers), False),
        (encoder.encode(bodies), turn_mask),
        (pa.repeat(end_token, n_turns), turn_mask),
        (pa.repeat(newline, n_turns), False),
    )
    turn_order = np.arange(len(segments) * n_turns).reshape(-1, n_turns).T.ravel()
    ids = pa.concat_arrays(segments).take(turn_order)
    mask = np.repeat(
        np.column_stack(np.broadcast_arrays(*masks)), ids.value_lengths().to_numpy()
    )
    offsets = ids.offsets[:: len(segments)]
    fields = [
        pa.ListArray.from_arrays(offsets, values) for values in (ids.values, mask)
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "mask"])
