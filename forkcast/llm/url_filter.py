"""Classify pages as allowed in or blocked from a corpus, using only their URLs.

Hand-written rules take precedence. Unmatched URLs are classified by boosted trees, using lexical
features and host suffix statistics from labelled URLs. Only built-in SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from forkcast.llm.boosting import BoostingSettings, Ensemble, fit_ensemble
from forkcast.llm.rows import unwrap_columns, wrap_columns
from forkcast.operators.materialize import materialize, get_table_size

MAX_TRAINING_URLS = 100_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CHAR_FREQUENCY_SQL = "(1 - length(replace(url, c)) / length(url))"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "entropy": (
        "aggregate(array_remove(array_distinct(split(url, '')), ''), 0D,"
        f" (bits, c) -> bits - {_CHAR_FREQUENCY_SQL} * log2({_CHAR_FREQUENCY_SQL}))"
    ),
}
# The host suffixes to compute statistics for, mapped to their number of DNS labels.
_SUFFIXES = {"top_level": 1, "domain": 2}
# The pseudo-count, in URLs, used to smooth each suffix's block rate towards the overall rate.
_SUFFIX_SMOOTHING = 10

FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix}_{statistic}"
        for suffix in _SUFFIXES
        for statistic in ("rate", "share")
    ),
)


class UrlRule(NamedTuple):
    """Matches URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """Host and path in one, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStatistics:
    """Block rate and frequency per host suffix. The table has at most two rows per sampled URL."""

    table: DataFrame
    overall_rate: float

    @classmethod
    def of(
        cls, sample: DataFrame, overall_rate: float, n_urls: float
    ) -> "SuffixStatistics":
        """Compute suffix statistics from approximately ``n_urls`` rows of ``(host, label)``."""
        depths = explode(lit(list(_SUFFIXES.values()))).alias("depth")
        smoothed_block_count = count_if("label") + _SUFFIX_SMOOTHING * overall_rate
        table = (
            sample.select("host", "label", depths)
            .groupBy("depth", expr("substring_index(host, '.', -depth) AS suffix"))
            .agg(
                (smoothed_block_count / (count("*") + _SUFFIX_SMOOTHING)).alias("rate"),
                (count("*") / n_urls).alias("share"),
            )
        )
        return cls(table.withColumn("suffix", xxhash64("suffix")), overall_rate)

    def with_features(self, parsed: DataFrame) -> DataFrame:
        """Add ``FEATURES`` to ``(url, host, path)`` rows. Unseen suffixes get the overall rate."""
        df = parsed.withColumns(
            {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
        )
        for name, depth in _SUFFIXES.items():
            suffix_stats = self.table.filter(f"depth = {depth}").selectExpr(
                "suffix", f"rate AS {name}_rate", f"share AS {name}_share"
            )
            df = (
                df.withColumn("suffix", xxhash64(substring_index("host", ".", -depth)))
                .join(broadcast(suffix_stats), "suffix", "left")
                .fillna({f"{name}_rate": self.overall_rate, f"{name}_share": 0.0})
            )
        return df.drop("suffix")


@dataclass(frozen=True)
class UrlClassifier:
    """Suffix statistics and a boosted tree ensemble fitted on labelled URLs."""

    suffixes: SuffixStatistics
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        max_urls: int = MAX_TRAINING_URLS,
    ) -> "UrlClassifier":
        """Fit on ``(url, blocked)`` rows, hash-sampled down to at most ``max_urls``.

        Null labels and duplicate rows are dropped. With no training rows, every URL scores 0.5.
        Suffix statistics are computed out-of-fold over two folds to prevent target leakage from
        a URL's own label.
        """
        df = labelled.selectExpr("url", "boolean(blocked) AS label").filter(
            "label IS NOT NULL"
        )
        raw_sample = df.filter(
            pmod(xxhash64("url"), max(df.count(), 1)) < max_urls
        ).distinct()
        raw_sample = raw_sample.orderBy(F.hash("url"), "url", "label").limit(max_urls)
        sample = materialize(parse_urls(raw_sample))
        n_urls = max(get_table_size(sample).rows, 1)
        block_rate = sample.filter("label").count() / n_urls
        folds = [
            sample.filter(pmod(crc32("url"), 2) == fold_id) for fold_id in range(2)
        ]
        first_fold, second_fold = (
            SuffixStatistics.of(other_fold, block_rate, n_urls / 2).with_features(fold)
            for fold, other_fold in zip(folds, reversed(folds))
        )
        ensemble = fit_ensemble(first_fold.union(second_fold), FEATURES, settings)
        return cls(SuffixStatistics.of(sample, block_rate, n_urls), ensemble)


def parse_urls(df: DataFrame) -> DataFrame:
    """Extract ``host`` and ``path`` from each ``url``, replacing null URLs with empty strings.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to the next ``?`` or ``#``. Both are empty if the URL has no ``://``.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    return df.withColumns(
        {"url": url, "host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and URLs scoring above ``max_score`` are blocked. Null URLs are treated as empty. Rows are
    classified independently, without a shuffle, so duplicates get the same verdict. Input columns
    are preserved unless they share a name with an output column.
    """
    rule_matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    no_rule = lit(None).cast("struct<name string, verdict string>")
    predicted = when(col("score") > max_score, "block").otherwise("allow")
    classified = (
        classifier.suffixes.with_features(
            parse_urls(wrap_columns(pages, url=col("url")))
        )
        .withColumn("score", classifier.ensemble.probability())
        .withColumn("best", coalesce(*rule_matches, no_rule))
        .withColumns(
            {"rule": col("best.name"), "verdict": coalesce("best.verdict", predicted)}
        )
    )
    return unwrap_columns(classified, "host", "path", "rule", "verdict", "score")
