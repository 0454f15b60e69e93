"""Parquet directories hash-partitioned by key, so that lookups can prune partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from forkcast.operators.materialize import get_table_size
from forkcast.settings import BUCKET_ROWS

_BUCKET_COLUMN = "key_bucket"


def compute_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed for a materialized DataFrame.

    The count is a power of two, so each bucket maps to exactly one bucket of any smaller count.
    """
    return (
        2 ** (get_table_size(df).rows // BUCKET_ROWS.get(df.sparkSession)).bit_length()
    )


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory with one file per bucket."""
    bucketed_df = df.withColumn(
        _BUCKET_COLUMN, _hash_bucket(keys, num_buckets)
    ).repartition(_BUCKET_COLUMN)
    bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)


def get_bucket_ids(df: DataFrame, keys: Sequence[str], num_buckets: int) -> set[int]:
    """Return the ids of the buckets that the keys in ``df`` hash to."""
    return {
        bucket
        for (bucket,) in df.select(_hash_bucket(keys, num_buckets)).distinct().collect()
    }


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    num_buckets: int,
    bucket_ids: Collection[int] | None,
) -> DataFrame:
    """Read a bucketed directory, pruning to ``bucket_ids`` if given.

    The ids may come from a larger bucket count, so they are taken modulo ``num_buckets``.
    """
    df = spark.read.schema(f"{schema}, {_BUCKET_COLUMN} long").parquet(path)
    if bucket_ids is not None:
        df = df.filter(
            col(_BUCKET_COLUMN).isin({bucket % num_buckets for bucket in bucket_ids})
        )
    return df.drop(_BUCKET_COLUMN)


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), num_buckets)
