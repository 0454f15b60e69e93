"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from forkcast.llm.words import Texts
from forkcast.operators.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n",
    "naïve 東京 🙂 e\u0301 no\u00a0break \u2003 wide\u3000 \x00 \x1c x",
    "it's  \n\n  they'll <|endoftext|> 123456 ",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key digest tie rank cell position path group lines removed host measures counts suffix"
    " best representative _id _hash _slice _origin _first a.b"
).split()


def generate_text(seed: object, n_words: int = 80, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digit_to_letter = str.maketrans("0123456789", "aeioulnrst")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "edit") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with columns ``(doc_id, text)``."""
    return literal_rows(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant string column for each conflicting name, plus a map column."""
    conflicting_columns = {
        name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns({**conflicting_columns, "tags": create_map(lit("k"), lit(1))})


def preserves_conflicting_columns(result: DataFrame) -> bool:
    """Return whether every row retains the values set by :func:`with_conflicting_columns`."""
    table = result.toArrow()
    return all(
        set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )


def as_texts(strings: Sequence[str | None]) -> Texts:
    """Convert strings to the ``Texts`` representation used inside Spark tasks."""
    return Texts.of(pa.array(strings, pa.string()).cast(pa.binary()))


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the ``documents`` and ``benchmark`` tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))
