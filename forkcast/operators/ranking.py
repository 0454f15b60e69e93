"""Top-k and consecutive row numbering without moving a table or large group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from forkcast.operators.literals import constant_array
from forkcast.operators.materialize import materialize, project, get_table_size

# monotonically_increasing_id() puts the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each partition to ``k`` rows per group before the shuffle, so huge groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, or of the whole DataFrame if ``keys`` is empty."""
    if not keys:
        return df.orderBy(*order_by).limit(1)
    return top_per_group(df, keys, order_by, 1, "_first").drop("_first")


def position_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index, sorted by ``order_by``. The result is materialized.

    Rows are range-partitioned and numbered within each partition. Only per-partition counts are
    collected, to compute each partition's offset. Ties are broken by source partition ID, so even
    a huge group of tied rows is spread across tasks.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    with_id_df = materialize(
        sorted_df.drop("_origin").withColumn("_id", monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(_id, {_ROW_BITS}))"
    leading_partitions = range(with_id_df.rdd.getNumPartitions() - 1)
    counts = (
        dict(with_id_df.groupBy(expr(partition_expr)).count().collect())
        if leading_partitions
        else {}
    )
    offsets = list(
        accumulate(
            (counts.get(partition_id, 0) for partition_id in leading_partitions),
            initial=0,
        )
    )
    index_expr = f"{constant_array(offsets)}[{partition_expr}] + _id % {2**_ROW_BITS}"
    return project(with_id_df, *df.columns, f"{index_expr} AS {index_col}")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str, start: int = 0
) -> DataFrame:
    """Add a row index like :func:`position_rows`, but as a 32-bit column starting at ``start``."""
    indexed_df = position_rows(df, order_by, index_col)
    if start + get_table_size(indexed_df).rows > 2**31:
        raise OverflowError(
            f"There are too many rows for {index_col} to fit in 32 bits."
        )
    return project(
        indexed_df, *df.columns, f"int({start} + {index_col}) AS {index_col}"
    )
