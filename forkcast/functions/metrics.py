"""Error metrics and comparisons that tolerate floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, when

# Rounding error in sums that should be zero stays well below this, regardless of summation order.
ZERO_TOLERANCE = 1e-9
# Scores that are equal when rounded to six decimal places are treated as ties.
SCORE_SCALE = 1_000_000


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0, preserving nulls."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def ranking_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return the ranking sort keys: score (to six decimals) descending, then the tiebreaker."""
    return [desc(expr(f"floor({score_col} * {SCORE_SCALE} + 0.5D)")), asc(tiebreak_col)]


def rmse(prediction_col: str = "prediction") -> Column:
    """Compute the root mean squared error against ``rating``, ignoring null predictions."""
    return expr(f"sqrt(avg(pow({prediction_col} - rating, 2)))")


def mae(prediction_col: str = "prediction") -> Column:
    """Compute the mean absolute error against ``rating``, ignoring null predictions."""
    return expr(f"avg(abs({prediction_col} - rating))")


def error_metrics() -> list[Column]:
    """Return the ``n``, ``rmse`` and ``mae`` aggregates for the ``prediction`` column."""
    return [
        count("prediction").alias("n"),
        snap_to_zero(rmse()).alias("rmse"),
        snap_to_zero(mae()).alias("mae"),
    ]
