"""Filter out documents that fail quality rules or come from a host with a high failure rate.

The observed rate is unreliable for hosts with few documents, so each host's failure rate is shrunk
towards a beta prior fitted to the rates of all hosts (empirical Bayes smoothing).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, when

from forkcast.llm.rows import unwrap_columns, wrap_columns
from forkcast.llm.words import (
    WHITESPACE,
    Texts,
    WordSpans,
    find_words,
    hash_spans,
    hash_windows,
    map_texts,
    mix64,
    sliding_windows,
    sum_runs,
)
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Characters typical of markup or decoration rather than prose.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        max_symbol_percent: Maximum number of symbols per 100 words.
        max_dup_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        max_host_rate: Maximum smoothed failure rate for a host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 30
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def failures(self, metrics: Column) -> Column:
        """Return the names of the rules that fail for the given text metrics."""

        def exceeds(numerator: str, max_percent: int, denominator: str) -> Column:
            return 100 * metrics[numerator] > max_percent * metrics[denominator]

        conditions = {
            "too_short": metrics["n_words"] < self.min_words,
            "repeated_words": exceeds(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds("n_symbols", self.max_symbol_percent, "n_words"),
            "repeated_lines": exceeds(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
        }
        names = (when(condition, lit(name)) for name, condition in conditions.items())
        return array_compact(array(*names))


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, given by its mean and strength (a document pseudo-count)."""

    mean: float
    strength: float


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of ``TEXT_METRICS`` over the full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts code points,
    and both line counts exclude blank lines.
    """
    return map_texts(
        text, _compute_batch_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics, whether it is kept, and any rejection reasons.

    A document is kept if it passes every rule and its host is not rejected. Null or empty text
    fails as too short. A document with a null host skips the host check and has a null
    ``host_rate``. Duplicate rows are counted and returned individually. A rate equal to its
    threshold passes. Empty input produces empty output.

    Returns:
        ``doc_id``, ``host``, the ``TEXT_METRICS``, ``failed_rules``, ``host_rate``,
        ``host_rejected`` and ``kept``.
    """
    checked = _apply_quality_rules(documents, host_col, rules)
    metrics = materialize(
        checked.selectExpr("row.doc_id", "host", "measures.*", "failed_rules")
    )
    host_stats = evaluate_hosts(metrics, rules)
    joined = lookup_join(
        metrics, host_stats, ["host"], "left", ["host_rate", "host_rejected"]
    )
    return joined.fillna({"host_rejected": False}).selectExpr(
        *metrics.columns,
        "host_rate",
        "host_rejected",
        "size(failed_rules) = 0 AND NOT host_rejected AS kept",
    )


def drop_low_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with only their original columns.

    Text metrics are computed twice, once for the host rates and once for the filter, because that
    is cheaper than materializing the corpus in between.
    """
    checked = _apply_quality_rules(documents, host_col, rules)
    rejected_hosts = evaluate_hosts(checked, rules).filter("host_rejected")
    passing = checked.filter("size(failed_rules) = 0")
    hosts = documents.select(col(host_col).alias("host"))
    return unwrap_columns(
        lookup_join(passing, rejected_hosts, ["host"], "anti", keys_from=hosts)
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``(host, failed_rules)`` into per-host counts, smoothed rate and rejection flag."""
    counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS n_docs"),
            expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    mean, strength = fit_prior(counts)
    rate = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return counts.withColumns(
        {"host_rate": rate, "host_rejected": rate > rules.max_host_rate}
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``(n_docs, n_failed)`` by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The strength is
    at least two documents and is otherwise capped at the mean host size, so a host can outweigh
    the prior even when the rates show no overdispersion.
    """
    mean, variance, avg_inv_size, avg_size = counts.selectExpr(
        "avg(n_failed / n_docs)",
        "var_pop(n_failed / n_docs)",
        "avg(1 / n_docs)",
        "avg(n_docs)",
    ).first()
    if mean is None:
        return BetaPrior(0.0, 2.0)
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * avg_inv_size
    strength = (
        bernoulli_var * (1 - avg_inv_size) / excess_var - 1
        if excess_var > 0
        else avg_size
    )
    return BetaPrior(mean, max(min(strength, avg_size), 2.0))


def _apply_quality_rules(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    df = wrap_columns(
        documents, host=col(host_col), measures=compute_text_metrics(col("text"))
    )
    return df.withColumn("failed_rules", rules.failures(col("measures")))


def _compute_batch_metrics(texts: Texts) -> pa.StructArray:
    words = find_words(texts, texts.is_in(WHITESPACE))
    n_continuation_bytes = texts.count_per_text(
        np.flatnonzero(texts.data & 0xC0 == 0x80)
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)
    values = (
        np.diff(words.offsets),
        sum_runs(words.ends - words.starts, words.offsets) - n_continuation_bytes,
        texts.count_per_text(np.flatnonzero(texts.is_in(_SYMBOLS))),
        n_lines - n_distinct_lines,
        _count_repeated_words(texts, words),
        n_lines,
    )
    return pa.StructArray.from_arrays(values, TEXT_METRICS)


def _count_lines(texts: Texts, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    starts, ends, _ = find_words(texts, texts.data == ord("\n"))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(texts.offsets, starts, "right")
    line_keys = hash_spans(texts.data, starts, ends) + mix64(text_ids.view(np.uint64))
    _, first_seen = np.unique(line_keys, return_index=True)
    return texts.count_per_text(starts), texts.count_per_text(
        np.sort(starts[first_seen])
    )


def _count_repeated_words(texts: Texts, words: WordSpans) -> np.ndarray:
    text_ids, window_starts, sizes = sliding_windows(words.offsets, _REPEAT_WINDOW)
    hashes = hash_windows(
        hash_spans(texts.data, words.starts, words.ends), window_starts, sizes
    )
    window_keys = hashes + text_ids.view(np.uint64)
    order = np.argsort(window_keys)
    duplicate_idx = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeat_starts = window_starts[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    covered = np.zeros(len(words.starts), np.int64)
    covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = 1
    return sum_runs(covered, words.offsets)
