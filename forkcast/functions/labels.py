"""Parse category labels from a business's comma-separated ``categories`` string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_replace,
    size,
    split,
    sqrt,
)


def split_labels(categories: Column | str) -> Column:
    """Split on commas and strip leading Unicode whitespace from each label.

    Duplicates, empty labels, case and trailing whitespace are preserved.
    """
    return split(regexp_replace(categories, r"(?U)^\s+", ""), r"(?U),\s*")


def extract_category_labels(categories: Column | str, anchor: str) -> Column:
    """Return a business's distinct category labels, excluding the market's anchor label."""
    return array_remove(array_distinct(split_labels(categories)), anchor)


def unit_weight(labels: Column | str) -> Column:
    """Return the weight of each label in an L2-normalized multi-hot vector."""
    return 1 / sqrt(size(labels))
