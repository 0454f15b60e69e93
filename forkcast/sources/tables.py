"""Schemas and readers for the raw tables. Each is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forkcast.settings import TRIGGER_BYTES
from forkcast.sources.store import Store

_BUSINESS_SCHEMA = """
    business_id string, name string, address string, city string, state string,
    postal_code string, latitude double, longitude double, stars double, review_count bigint,
    is_open bigint,
    attributes struct<take_away string, outdoor_seats string, takes_cards string,
                      price_band string, noise string, parking string>,
    categories string,
    hours struct<monday string, tuesday string, wednesday string, thursday string,
                 friday string, saturday string, sunday string>
"""
_REVIEW_SCHEMA = """
    review_id string, user_id string, business_id string, stars double,
    useful bigint, funny bigint, cool bigint, text string, date timestamp
"""
_CHANGE_SCHEMA = "change_id bigint, changed_at timestamp, is_deleted boolean"
_LINE_SCHEMA = "line_id bigint, raw_line string"

SCHEMAS = {
    "businesses": _BUSINESS_SCHEMA,
    "reviews": _REVIEW_SCHEMA,
    "business_lines": _LINE_SCHEMA,
    "review_lines": _LINE_SCHEMA,
    "business_changes": f"{_CHANGE_SCHEMA}, {_BUSINESS_SCHEMA}",
    "review_changes": f"{_CHANGE_SCHEMA}, {_REVIEW_SCHEMA}",
    "recommendation_requests": (
        "request_id bigint, user_id string, top_k int, requested_at timestamp"
    ),
    "score_requests": (
        "request_id bigint, user_id string, business_id string, requested_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema.

    ``data_dir`` may also be the output of a job that loaded or merged the table. Columns that the
    job dropped are filled with nulls.
    """
    store = Store(spark, data_dir)
    if table in store.tables:
        return store.read(table).to(StructType.fromDDL(SCHEMAS[table]))
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table as a file stream, limiting the input bytes per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES.get(spark))
    # A literal path must be a directory, so use an exact-match glob to support single files too.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
