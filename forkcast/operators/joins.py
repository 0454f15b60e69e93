"""Skew-aware joins for data where one key holds a large share of the rows.

A table is broadcast only after its size has been measured. Above the broadcast threshold both sides
are shuffled and heavy keys are salted, with the matching lookup rows replicated for each salt value.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.settings import BROADCAST_BYTES, SLICE_ROWS

SALT_COLUMN = "_slice"

# Maximum number of keys to salt. Any remaining key holds less than 1/10,000 of the rows.
MAX_HEAVY_KEYS = 10_000
# Approximate rows sampled per salt bucket to estimate key counts. The join itself uses every row.
_SAMPLES_PER_SLICE = 200


class HeavyKeys:
    """Detects and salts join keys that have too many rows for a single task.

    Keys are stored as hashes, so entries have a fixed size and nulls need no special handling.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        rows_per_bucket = SLICE_ROWS.get(df.sparkSession)
        samples_per_bucket = min(_SAMPLES_PER_SLICE, rows_per_bucket)
        self._hash = xxhash64(*keys)
        self._slices = materialize(
            df.select(*keys)
            .sample(samples_per_bucket / rows_per_bucket, seed=0)
            .groupBy(self._hash.alias("_hash"))
            .count()
            .filter(f"count > {samples_per_bucket}")
            .orderBy(desc("count"), "_hash")
            .limit(MAX_HEAVY_KEYS)
            .selectExpr("_hash", f"int(ceil(count / {samples_per_bucket})) AS _slices")
        )

    def __len__(self) -> int:
        return get_table_size(self._slices).rows

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Hashing the partition ID spreads duplicate rows across buckets. Floating-point columns are
        excluded because the salt must be deterministic across task retries.
        """
        exact_types = (StringType, IntegralType)
        hash_cols = [
            field.name for field in df.schema if isinstance(field.dataType, exact_types)
        ]
        salt = pmod(F.hash(spark_partition_id(), *hash_cols), "_slices")
        return self._with_slice_count(df).withColumn(SALT_COLUMN, salt).drop("_slices")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        all_salts = expr("explode(sequence(0, _slices - 1))")
        return (
            self._with_slice_count(df)
            .withColumn(SALT_COLUMN, all_salts)
            .drop("_slices")
        )

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", self._hash)
        joined_df = hashed_df.join(broadcast(self._slices), "_hash", "left")
        return joined_df.fillna({"_slices": 1}).drop("_hash")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast threshold."""
    return get_table_size(table).bytes <= BROADCAST_BYTES.get(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits. Intended for joins without skew."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    take: Sequence[str] | None = None,
    *,
    keys_from: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` with one or a few rows per key.

    If the table is too large to broadcast, an extra scan of the fact keys detects heavy keys.

    Args:
        facts: The large side of the join. May be a streaming DataFrame if ``keys_from`` is given.
        table: The lookup table. The required columns are materialized if they are not already.
        keys: Equi-join key columns, present on both sides.
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        take: SQL expressions over ``table`` to add to the result. Defaults to all of its columns.
        keys_from: A DataFrame with the same heavy keys as ``facts`` that is cheaper to scan.
        costly: Materialize ``facts`` to avoid computing it twice.
    """
    keys = list(keys)
    if take is None:
        take = (
            []
            if how in ("semi", "anti")
            else [c for c in table.columns if c not in keys]
        )
    table = materialize(project(table, *keys, *take))
    if fits_broadcast(table):
        return facts.join(broadcast(table), keys, how)
    return salted_join(
        materialize(facts) if costly else facts, table, keys, how, keys_from
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table``, salting any heavy keys.

    This is the shuffle path of :func:`lookup_join`, for a table that grows with the facts.
    """
    keys = list(keys)
    heavy_keys = HeavyKeys(facts if keys_from is None else keys_from, keys)
    if not heavy_keys:
        return facts.join(table, keys, how)
    return (
        heavy_keys.scatter(facts)
        .join(heavy_keys.replicate(table), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def scope_join(
    facts: DataFrame, scope_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Inner-join ``facts`` to a DataFrame that has one row per scope.

    If ``scope`` is empty, there is a single global row, which is attached with a scalar subquery.
    """
    if scope:
        return lookup_join(facts, scope_df, scope)
    global_row = scope_df.selectExpr("struct(*)").scalar()
    joined_df = facts.withColumn("_row", global_row).filter("_row IS NOT NULL")
    return joined_df.selectExpr(*facts.columns, "_row.*")


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition, sort and cache ``facts`` once for repeated left joins to different tables.

    Yields the join function. Each call shuffles and sorts only the lookup table, never the facts.
    """
    facts = materialize(facts)
    may_be_skewed = get_table_size(facts).rows > SLICE_ROWS.get(facts.sparkSession)
    heavy_keys = HeavyKeys(facts, [key]) if may_be_skewed else None
    join_keys = [key, SALT_COLUMN] if heavy_keys else [key]
    partitioned_df = (heavy_keys.scatter(facts) if heavy_keys else facts).repartition(
        *join_keys
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*join_keys).persist()

    def join(table: DataFrame) -> DataFrame:
        table = heavy_keys.replicate(table) if heavy_keys else table
        return partitioned_df.join(table.hint("merge"), join_keys, "left").drop(
            SALT_COLUMN
        )

    try:
        yield join
    finally:
        partitioned_df.unpersist()
