"""Detect training documents that overlap with a benchmark, to prevent test set leakage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit

from forkcast.llm.phrase_index import PhraseIndex
from forkcast.llm.rows import document_key, unwrap_columns, wrap_columns
from forkcast.operators.joins import lookup_join


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for flagging a document as contaminated.

    Attributes:
        window: N-gram length in words. Shorter benchmark items must match in full.
        slop: Maximum number of extra words allowed within a match. Use 0 for exact phrase matching.
        min_percent: Minimum percentage of a document's words that matches must cover to flag it.
    """

    window: int = 13
    slop: int = 0
    min_percent: int = 5


def measure_overlap(
    index: PhraseIndex, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the benchmark's ``(item_id, text)`` rows.

    Produces one row per document, with identical rows for duplicates. Null or empty documents and
    items have no words and never match. Items that share an ID count as one. Items with a null ID
    count toward ``n_hit`` but are omitted from ``item_ids``. An empty benchmark flags no documents.

    Returns:
        ``key``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.
    """
    doc_keys = ["segment", "ordinal"]
    matches = index.search(benchmark, col("item_id"), rule.window, rule.slop)
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        matches.withColumn("fresh", newly_covered_words)
        .groupBy(*doc_keys)
        .agg(F.sum("fresh").alias("hit"), collect_set("phrase_id").alias("items"))
    )
    docs_with_hits = index.documents().join(hits, doc_keys, "left")
    return docs_with_hits.selectExpr(
        "key",
        "n_words",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(array_sort(items), array()) AS item_ids",
        f"coalesce(100 * hit >= {rule.min_percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated documents, preserving the input schema.

    Each row is evaluated on its own ``text``, even if its ``doc_id`` is null or duplicated.
    """
    overlap = measure_overlap(
        PhraseIndex.build(documents, document_key()), benchmark, rule
    )
    contaminated = overlap.filter("contaminated").select("key").distinct()
    return unwrap_columns(
        lookup_join(
            wrap_columns(documents, key=document_key()), contaminated, ["key"], "anti"
        )
    )
