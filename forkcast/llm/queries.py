"""Compact reports that apply each operator to the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from forkcast.llm.decontamination import measure_overlap
from forkcast.llm.line_templates import remove_template_lines
from forkcast.llm.near_duplicates import cluster_near_duplicates
from forkcast.llm.packing import chunk_documents, pack_chunks
from forkcast.llm.phrase_index import PhraseIndex
from forkcast.llm.quality import evaluate_documents
from forkcast.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from forkcast.llm.sharding import HashRing, assign_shards
from forkcast.llm.token_counts import count_tokens
from forkcast.operators.materialize import materialize

CORPUS_RING = HashRing(shards=24)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of token IDs."""
    chunks = chunk_documents(documents).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the manifest."""
    return packing_manifest(read_corpus(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    ``size`` is the record size in bytes: its UTF-8 text plus an 8-byte ID. ``law`` names the
    quantity being balanced. With bounded loads, an assignment also depends on the other rows, so
    ``grown_shard`` is always null.
    """
    records = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
    )
    sharded = assign_shards(materialize(records), "doc_id", CORPUS_RING)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host.

    ``base_failed`` flags documents that are too short or consist mostly of repeated text.
    """
    return evaluate_documents(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 13-grams and hash the matched IDs."""
    index = PhraseIndex.build(read_corpus(spark, data_dir), col("doc_id"))
    item_ids_sql = "array_join(array_sort(CAST(item_ids AS array<string>)), ',')"
    return measure_overlap(index, read_corpus(spark, data_dir, "benchmark")).selectExpr(
        "key AS doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with the default SentencePiece vocabulary's unigram model."""
    documents = read_corpus(spark, data_dir).select("doc_id", "lang", "source", "text")
    return count_tokens(documents).drop("text")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    return remove_template_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
