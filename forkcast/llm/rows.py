"""Helpers for pass-through columns, document keys and range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from forkcast.operators.literals import literal_rows

ROW_COLUMN = "row"


def wrap_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions, and add ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(struct("*").alias(ROW_COLUMN), *aliased_cols)


def unwrap_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the wrapped columns and add ``extra_cols``, replacing any with the same name."""
    extra_by_name = {name.lower(): name for name in extra_cols}
    restored_cols = [
        extra_by_name.pop(name.lower(), None) or col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    ]
    return df.select(*restored_cols, *extra_by_name.values())


def document_key() -> Column:
    """Build a document key from ``doc_id`` and a 128-bit digest of ``text``.

    The key is never null, so it works as a join key even if the ID is null or shared by several
    texts. Keys sort by ID, nulls last. Null text is hashed as an empty string.
    """
    digest = unhex(md5(coalesce("text", lit(""))))
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest"))


def content_hash(df: DataFrame) -> Column:
    """Hash the string, binary and integer columns for use as a deterministic tiebreaker."""
    hashed_types = (StringType, BinaryType, IntegralType)
    names = (
        field.name for field in df.schema if isinstance(field.dataType, hashed_types)
    )
    return xxhash64(lit(0), *(struct("*")[name] for name in names))


def range_join(
    df: DataFrame, column: str, ranges: Sequence[tuple], value_schema: str
) -> DataFrame:
    """Join each row to the range that contains its ``column`` value.

    Each range is ``(range_start, range_end, *values)``, with an exclusive end and values matching
    ``value_schema``. Ranges must be contiguous from 0 and must not overlap, and the caller must
    limit their number. They are bucketed into as many equal-width bins as there are ranges, giving
    an equi-join in which each row is compared with two ranges on average.
    """
    bin_width = (
        max((end for _, end, *_ in ranges), default=0) // max(len(ranges), 1) + 1
    )
    binned_ranges = [
        (bin_id, start, end, *values)
        for start, end, *values in ranges
        for bin_id in range(start // bin_width, (end - 1) // bin_width + 1)
    ]
    schema = f"cell long, range_start long, range_end long, {value_schema}"
    lookup = broadcast(literal_rows(df.sparkSession, binned_ranges, schema))
    candidates = df.withColumn("cell", expr(f"{column} div {bin_width}")).join(
        lookup, "cell"
    )
    return candidates.filter(f"range_start <= {column} AND {column} < range_end").drop(
        "cell"
    )
