"""Detect credentials in text using known patterns and Shannon entropy."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forkcast.llm.words import LARGE_CHUNK_BYTES, Texts, binary_column, map_texts


class SecretPattern(NamedTuple):
    """A known secret format. The last capture group needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet with its ``window`` size and per-character entropy threshold, ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex for a candidate: at least ``window`` consecutive characters from the alphabet."""
        return f"[{self.alphabet}]{{{self.window},}}"


class Span(NamedTuple):
    """A finding at ``[start, end)``, measured in code points.

    Findings of kind ``entropy`` also record their character class and maximum window entropy.
    """

    kind: str
    start: int
    end: int
    character_class: str | None = None
    bits: float | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
# About 99% of uniformly random windows exceed the entropy threshold for their class.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 24, 2.9),
    CharacterClass("base32", "A-Z2-7", 20, 3.2),
    CharacterClass("base64", "A-Za-z0-9+/_-", 20, 3.6),
)
# Known false positives: strings that look random but are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z])|[/_+-])++$",  # words, names and paths
    r"^(?:[A-Za-z]++|\d++)(?:[/_-](?:[A-Za-z]++|\d++))++$",  # slugs and dates
    r"^\d+$",  # numbers
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|abcdefghij|0123456789",  # placeholders and character sequences
)

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, character_class string, bits double>>"
_SPAN_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64())


class SecretScanner:
    """Finds secret spans in individual texts."""

    def __init__(
        self,
        patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
        char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        self._shapes = patterns
        self._classes = char_classes
        self._allowed = [re.compile(pattern, re.ASCII) for pattern in allow_list]
        any_class = "|".join(
            f"[{alphabet}]" for _, alphabet, _, _ in reversed(char_classes)
        )
        min_window = min((window for _, _, window, _ in char_classes), default=1)
        self._candidate = re.compile(
            f"(?<!{any_class})(?:{any_class}){{{min_window},}}+"
        )

    def scan(self, text: str) -> list[Span]:
        """Return all spans sorted by start, then by pattern order, with ``entropy`` last.

        Each pattern yields leftmost, non-overlapping matches, which are never suppressed. A
        high-entropy span is added unless it is on the allow-list or already fully covered.
        """
        spans = [
            Span(kind, *match.span())
            for kind, pattern, min_length in self._shapes
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match.groups()[-1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for span in self._random_stretches(text):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def scan_all(self, texts: Texts) -> pa.Array:
        """Return each text's spans. A vectorized prefilter skips texts with no candidates."""
        column = binary_column(*texts)
        prefilter = "|".join(
            f"(?:{rule.pattern})" for rule in (*self._shapes, *self._classes)
        )
        candidate_mask = pc.match_substring_regex(column, prefilter).to_pylist()
        spans_per_text = [
            self.scan(text.as_py().decode(errors="replace")) if has_candidate else []
            for text, has_candidate in zip(column, candidate_mask)
        ]
        return pa.array(
            spans_per_text, pa.list_(pa.struct(zip(Span._fields, _SPAN_TYPES)))
        )

    def _random_stretches(self, text: str) -> Iterator[Span]:
        for candidate in self._candidate.finditer(text):
            if self._is_allowed(candidate[0]):
                continue
            for char_class in self._classes:
                for match in re.compile(char_class.pattern).finditer(
                    text, *candidate.span()
                ):
                    if not self._is_allowed(match[0]):
                        yield from _find_high_entropy_spans(match, char_class)

    def _is_allowed(self, candidate: str) -> bool:
        return any(pattern.search(candidate) for pattern in self._allowed)


def secret_spans(text: Column, scanner: SecretScanner | None = None) -> Column:
    """Scan the full text and return an array of :class:`Span`, empty for null or empty text."""
    return map_texts(
        text, (scanner or SecretScanner()).scan_all, _SPANS_SCHEMA, LARGE_CHUNK_BYTES
    )


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in ``text``. Requires no shuffle.

    Rows are scanned independently, so duplicates get identical spans and nulls in other columns
    have no effect. Null or empty text has no spans. An existing ``secrets`` column is replaced.
    """
    return documents.withColumn("secrets", secret_spans(col("text"), scanner))


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    Entropy is ``log2(w) - sum(c * log2(c)) / w`` for window size ``w`` and character counts ``c``.
    Each step changes only two counts, so the sum is updated incrementally.
    """
    terms = [count * log2(count or 1) for count in range(window_size + 1)]
    counts, total = defaultdict(int), 0.0
    for position, char_in in enumerate(text):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if position >= window_size - 1:
            yield log2(window_size) - total / window_size
            char_out = text[position - window_size + 1]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def _find_high_entropy_spans(match: re.Match, char_class: CharacterClass) -> list[Span]:
    """Find the high-entropy windows in a match, merging overlapping or adjacent ones."""
    spans: list[Span] = []
    for start, entropy in enumerate(
        window_entropies(match[0], char_class.window), match.start()
    ):
        if entropy < char_class.min_bits:
            continue
        end = start + char_class.window
        if spans and start <= spans[-1].end:
            previous = spans.pop()
            start = previous.start
            entropy = max(entropy, previous.bits)
        spans.append(Span("entropy", start, end, char_class.name, entropy))
    return spans
