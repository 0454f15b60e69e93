"""Build training sequences from raw documents: filter, clean, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last preserve their input columns, regardless of column names. The first
stage drops null and empty texts, the third drops duplicate rows, and empty input yields empty
output. See the operator docstrings for how each stage handles these cases when run on its own.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forkcast.llm.chosen_path import SimilarityJoinSettings
from forkcast.llm.decontamination import drop_contaminated
from forkcast.llm.line_templates import remove_template_lines
from forkcast.llm.near_duplicates import drop_near_duplicates
from forkcast.llm.quality import drop_low_quality
from forkcast.llm.queries import packing_manifest, read_corpus
from forkcast.llm.rows import unwrap_columns, wrap_columns
from forkcast.operators.materialize import write_table
from forkcast.session import build_session, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars``, and drop documents left blank as a result.

    Near-duplicates that lose a passage retained in the original are also dropped, because the
    next stage could no longer match them.
    """
    wrapped = wrap_columns(docs, doc_id=col("doc_id"), text=col("text"))
    cleaned = remove_template_lines(wrapped, near_copies=SimilarityJoinSettings())
    n_chars = expr("IF(n_removed_lines = 0, row.n_chars, length(text))")
    remaining = cleaned.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    return unwrap_columns(remaining.withColumn("n_chars", n_chars), "text", "n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Returns one row per document chunk."""
    return packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under the stage name and read back. If ``output_dir``
    is not set, outputs go to the shared scratch directory.
    """
    root = output_dir or new_scratch_path(spark, "pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
