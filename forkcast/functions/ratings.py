"""Column expressions for validating, converting and clipping ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, isnotnull, least, lit, when

from forkcast.settings import MAX_RATING, LIKE_THRESHOLD, MIN_RATING

RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2
RATING_HALF_RANGE = (MAX_RATING - MIN_RATING) / 2


def has_valid_stars() -> Column:
    """Check whether ``stars`` is in the rating range. Returns false for NaN and null for null."""
    return expr(f"stars BETWEEN {MIN_RATING} AND {MAX_RATING}")


def truncate_stars() -> Column:
    """Truncate valid ``stars`` to an integer, e.g. 2.9 becomes 2."""
    return expr("CAST(stars AS INT)")


def is_like(threshold: int = LIKE_THRESHOLD) -> Column:
    """Check whether ``rating`` is above the like threshold."""
    return expr(f"rating > {threshold}")


def rating_sign(threshold: int = LIKE_THRESHOLD) -> Column:
    """Return 1 if ``rating`` is above the like threshold and -1 otherwise."""
    return when(is_like(threshold), 1).otherwise(-1)


def clip_to_scale(value: Column) -> Column:
    """Clip a value to the rating range, preserving nulls."""
    clipped = least(greatest(value, lit(MIN_RATING)), lit(MAX_RATING))
    return when(isnotnull(value), clipped)


def cosine_to_rating(cosine: Column) -> Column:
    """Rescale cosine similarity to the rating range, mapping zero similarity to the midpoint."""
    return clip_to_scale(RATING_MIDPOINT + RATING_HALF_RANGE * cosine)
