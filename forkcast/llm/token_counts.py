"""Count the tokens in a corpus with a unigram vocabulary, without materializing the tokens.

Each task builds a trie from the distinct pre-tokens in a few megabytes of text. The Viterbi forward
pass runs once per trie node, and therefore once per shared prefix, and stores each pre-token's count
at its terminal node. The counts are then summed per document, so no text is shuffled.
"""

from collections import deque
from collections.abc import Mapping
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from forkcast.llm.rows import unwrap_columns, wrap_columns
from forkcast.llm.tokenizer import resolve_vocabulary_file
from forkcast.llm.words import (
    LARGE_CHUNK_BYTES,
    Texts,
    expand_runs,
    map_texts,
    sum_runs,
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"

_COUNT_COLUMN_TYPES = {
    "n_pretokens": "long",
    "n_tokens": "long",
    "log_probability": "double",
}
# Longer pre-tokens, such as a line of dashes, skip the trie to avoid many nearly empty levels.
_TRIE_DEPTH = 256
# Costs are integers in millionths of a nat, so equally probable segmentations tie exactly.
_UNITS_PER_NAT = 10**6
_UNKNOWN_BYTE_PENALTY = 10.0
_INFINITE_COST = 2**61
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class UnigramModel:
    """A unigram model over pieces. Out-of-vocabulary bytes become low-probability one-byte tokens.

    The best segmentation is the most probable one, with ties broken by the lowest token count.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        unknown_score = (
            min(log_probabilities.values(), default=0.0) - _UNKNOWN_BYTE_PENALTY
        )
        scores = {bytes([value]): unknown_score for value in range(256)}
        scores |= {piece.encode(): score for piece, score in log_probabilities.items()}
        self._pieces = {
            piece: round(-score * _UNITS_PER_NAT) for piece, score in scores.items()
        }
        # Each piece prefix is a matcher state. This ordering keeps the edge array sorted.
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: index for index, prefix in enumerate(prefixes)}
        self._edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._costs = np.array(
            [self._pieces.get(prefix, _INFINITE_COST) for prefix in prefixes]
        )
        self._longest_piece = len(prefixes[-1])
        self._never_adjacent = np.ones(2**16, bool)
        self._never_adjacent[
            [int.from_bytes(p[-2:]) for p in prefixes if len(p) > 1]
        ] = False

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramModel":
        """Build a model from the pieces in a SentencePiece file."""
        return cls(load_piece_log_probabilities(path))

    def count(self, texts: Texts) -> pa.StructArray:
        """Return each text's pre-token count, and its Viterbi token count and log probability.

        Texts are split into pre-tokens only between bytes that are never adjacent in a piece, so
        the result is the same as segmenting each text in full.
        """
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        pretokens, offsets = texts.cut(self._never_adjacent[byte_pairs])
        pretokens = pretokens.dictionary_encode()
        costs, token_counts = (
            sum_runs(values[pretokens.indices.to_numpy()], offsets)
            for values in self._terminals(Texts.of(pretokens.dictionary))
        )
        values = [np.diff(offsets), token_counts, -costs / _UNITS_PER_NAT]
        return pa.StructArray.from_arrays(values, list(_COUNT_COLUMN_TYPES))

    def _terminals(self, pretokens: Texts) -> np.ndarray:
        """Return each pre-token's minimum cost and token count, building the trie level by level.

        Each node stores its partial matches: a matcher state, plus the forward cost and token count
        of the ancestor where the match started. Child nodes extend these matches by one byte.
        """
        lengths = np.diff(pretokens.offsets)
        terminals = np.zeros((2, len(lengths)), np.int64)
        for long_idx in np.flatnonzero(lengths > _TRIE_DEPTH):
            start, end = pretokens.offsets[long_idx : long_idx + 2]
            terminals[:, long_idx] = self._along_chain(
                pretokens.data[start:end].tobytes()
            )
        active = np.flatnonzero(lengths <= _TRIE_DEPTH)
        active_nodes = np.zeros_like(active)
        partial_matches = np.zeros((3, 1), np.int64)
        node_offsets = np.array([0, 1])
        for depth in range(lengths[active].max(initial=0)):
            edges = (
                active_nodes << 8 | pretokens.data[pretokens.offsets[active] + depth]
            )
            edges, active_nodes = np.unique(edges, return_inverse=True)
            parent, byte = edges >> 8, edges & 0xFF

            nodes, match_idx = expand_runs(np.diff(node_offsets)[parent])
            extended = partial_matches[:, node_offsets[parent][nodes] + match_idx]
            extended[0] = self._advance(extended[0], byte[nodes])
            nodes = nodes[extended[0] > 0]
            extended = extended[:, extended[0] > 0]
            starts = np.searchsorted(nodes, np.arange(len(edges)))
            forward = self._best(extended, nodes, starts)
            partial_matches = np.insert(
                extended, starts, np.vstack([0 * starts, forward]), axis=1
            )
            node_offsets = np.append(
                starts + np.arange(len(edges)), partial_matches.shape[1]
            )

            is_terminal = lengths[active] == depth + 1
            terminals[:, active[is_terminal]] = forward[:, active_nodes[is_terminal]]
            active = active[~is_terminal]
            active_nodes = active_nodes[~is_terminal]
        return terminals

    def _along_chain(self, pretoken: bytes) -> tuple[int, int]:
        """Run the Viterbi forward pass on a single pre-token, without building a trie."""
        ancestors = deque([(0, 0)], maxlen=self._longest_piece)
        for end in range(1, len(pretoken) + 1):
            candidates = (
                (
                    cost + self._pieces.get(pretoken[start:end], _INFINITE_COST),
                    n_tokens + 1,
                )
                for start, (cost, n_tokens) in enumerate(
                    ancestors, end - len(ancestors)
                )
            )
            ancestors.append(min(candidates))
        return ancestors[-1]

    def _advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each matcher state by one byte, returning 0 where there is no transition."""
        edges = states << 8 | next_bytes
        indices = np.searchsorted(self._edges, edges)
        return np.where(self._edges.take(indices, mode="clip") == edges, indices + 1, 0)

    def _best(
        self, matches: np.ndarray, nodes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each node's minimum forward cost and token count over the pieces ending there."""
        states, prev_costs, prev_token_counts = matches
        costs = prev_costs + self._costs[states]
        min_costs = np.minimum.reduceat(costs, starts)
        token_counts = np.where(
            costs == min_costs[nodes], prev_token_counts + 1, _INFINITE_COST
        )
        return np.array([min_costs, np.minimum.reduceat(token_counts, starts)])


def load_piece_log_probabilities(path: str | None = None) -> dict[str, float]:
    """Load the log probability of each text piece in a SentencePiece file, decoding space markers.

    Unigram files store log probabilities directly. BPE files store only ranks, so probabilities are
    derived from the ranks using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_file(path, PIECE_MODEL_FILE))
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)}


def count_tokens(documents: DataFrame, model: UnigramModel | None = None) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each row's full ``text``.

    As in SentencePiece, a space is prepended to each text. Null or empty texts count as 0. Rows are
    processed independently, so duplicates get the same counts and nulls in other columns have no
    effect. Input columns are preserved unless they share a name with an output column.
    """
    model = model or UnigramModel.from_sentencepiece()
    text = expr(f"concat(' ', replace(nullif(text, ''), '{_SPACE_MARKER}', ' '))")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COUNT_COLUMN_TYPES.items())
    counts = wrap_columns(
        documents, counts=map_texts(text, model.count, schema, LARGE_CHUNK_BYTES)
    )
    return unwrap_columns(counts.select("row", "counts.*"), *_COUNT_COLUMN_TYPES)


def token_totals(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate document and token counts by group, such as language or source."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"), expr("coalesce(sum(n_tokens), 0) AS n_tokens")
    )
