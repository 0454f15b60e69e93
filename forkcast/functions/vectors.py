"""Vector column operations. Dense vectors are arrays; sparse vectors are label-to-weight maps."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType


def dense_dot(left_col: str, right_col: str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    products = f"zip_with({left_col}, {right_col}, (x, y) -> double(x) * y)"
    return expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def sparse_dot(smaller_col: str, larger_col: str) -> Column:
    """Compute the dot product of two maps: 0 if they share no keys, null if either is null."""
    product = f"entry.value * coalesce(try_element_at({larger_col}, entry.key), 0D)"
    total = f"aggregate(map_entries({smaller_col}), 0D, (total, entry) -> total + {product})"
    return expr(f"IF({larger_col} IS NULL, NULL, {total})")


def collect_map(key_col: str, value_col: str) -> Column:
    """Aggregate one row per label into a key-sorted map, bounded in size by the vocabulary."""
    return expr(
        f"map_from_entries(sort_array(collect_list(struct({key_col}, {value_col}))))"
    )


def sum_arrays(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Sum an array column element-wise per key, with partial aggregation before the shuffle."""
    elements = df.selectExpr(*keys, f"posexplode({array_col}) AS (position, value)")
    sums = elements.groupBy(*keys, "position").agg(F.sum("value").alias("value"))
    ordered_sums = expr(
        f"sort_array(collect_list((position, value))).value AS {array_col}"
    )
    return sums.groupBy(*keys).agg(ordered_sums)


def to_dense(map_col: str, length: int) -> Column:
    """Convert a map keyed by ascending index to a dense array, filling missing indices with 0."""
    keys = f"map_keys({map_col})"
    gaps = (
        f"zip_with({keys} || array({length}), array(-1) || {keys}, (a, b) -> a - b - 1)"
    )
    pad = "(gap, value) -> array_repeat(0, gap) || array(value)"
    return expr(
        f"slice(flatten(zip_with({gaps}, map_values({map_col}), {pad})), 1, {length})"
    )


def to_ml_vector(map_col: str, length: int) -> Column:
    """Convert a map keyed by ascending index to a sparse MLlib vector.

    Spark has no built-in function to construct one, but can parse one from JSON within the JVM.
    """
    fields = f"0 type, {length} size, map_keys({map_col}) indices, map_values({map_col}) values"
    vector_json = expr(f"to_json(struct(struct({fields}) AS vector))")
    return from_json(vector_json, StructType().add("vector", VectorUDT())).getField(
        "vector"
    )
