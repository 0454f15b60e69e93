"""Helpers for small literal arrays and DataFrames, such as the fixed rows of a report."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def constant_array(values: Sequence[int | None]) -> str:
    """Return a SQL expression for an array of longs.

    Using a single literal keeps query planning cheap even with thousands of elements.
    """
    return f"from_json('{json.dumps(values)}', 'array<long>')"


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
