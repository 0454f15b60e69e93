"""Streaming inference, error monitoring and feedback matching for the content model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, pmod

from forkcast.functions.metrics import snap_to_zero
from forkcast.functions.splits import in_training_split
from forkcast.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_period,
    utc_month,
)
from forkcast.models.content import ContentModel, fit_content
from forkcast.models.ratings import select_valid_ratings
from forkcast.plans.inputs import read_labelled_rating_set
from forkcast.settings import DEFAULT_MARKET, Market
from forkcast.sources.store import Append, Store, Upsert, TableWrite
from forkcast.sources.tables import stream_table
from forkcast.streaming.sink import (
    run_available_now,
    deduplicate_stream,
    union_with_stored,
)

FEEDBACK_DAYS = 30
# The number of salt buckets affects the streaming state layout, so it cannot change between runs.
FEEDBACK_SLICES = 4


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Append one prediction per score request, or null if the content model cannot score it."""
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, data_dir, market)
    requests = stream_table(spark, data_dir, "score_requests").drop("requested_at")
    run_available_now(
        deduplicate_stream(requests, ["request_id"]),
        store,
        lambda batch_df: {"answers": Append(model.predict(batch_df, how="left"))},
    )
    return store.read("answers")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the content model's bias, MAE and RMSE per UTC month as held-out reviews arrive.

    The model is fitted on the first run. Stored running sums let late reviews update their month.
    """
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, data_dir, market)
    sum_terms = {
        "n": "1",
        "total": "error",
        "total_abs": "abs(error)",
        "total_square": "error * error",
    }

    def update_monthly_errors(batch_df: DataFrame) -> Mapping[str, TableWrite]:
        errors = model.predict(batch_df).selectExpr(
            "month_start", "prediction - rating AS error"
        )
        batch_sums = errors.groupBy("month_start").agg(
            *(expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
        )
        partial_sums = union_with_stored(
            store, "monthly_errors", batch_sums, ["month_start"]
        )
        monthly_errors = partial_sums.groupBy("month_start").agg(
            *(F.sum(name).alias(name) for name in sum_terms)
        )
        metrics = {
            "bias": "total / n",
            "mae": "total_abs / n",
            "rmse": "sqrt(total_square / n)",
        }
        monthly_errors = monthly_errors.withColumns(
            {k: snap_to_zero(expr(sql)) for k, sql in metrics.items()}
        )
        return {"monthly_errors": Upsert(monthly_errors, ["month_start"])}

    ratings = select_valid_ratings(
        stream_table(spark, data_dir, "reviews"), keep=["date"]
    )
    held_out = ratings.filter("date IS NOT NULL").filter(
        ~in_training_split("review_id", market)
    )
    month = utc_month("date").alias("month_start")
    run_available_now(
        held_out.select("user_id", "business_id", "rating", month),
        store,
        update_monthly_errors,
    )
    return store.read("monthly_errors").select(
        "month_start", "n", "bias", "mae", "rmse"
    )


def stream_request_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each score request with the user's reviews of that business in the next 30 days.

    The join key includes a 30-day period, and each request is assigned to its own period and the
    next. This spreads hot user-business keys over time and only compares rows close in time.
    Within a period, reviews are salted by ``slice`` and requests are replicated to every salt value.
    """
    store = Store(spark, output_dir)
    requests = deduplicate_stream(
        stream_table(spark, data_dir, "score_requests").dropna(), ["request_id"]
    )
    request_period = epoch_period("requested_at", FEEDBACK_DAYS)
    requests = requests.withColumn(
        "period", explode(array(request_period, request_period + 1))
    )
    requests = requests.withColumn("slice", explode(lit(list(range(FEEDBACK_SLICES)))))
    ratings = select_valid_ratings(
        stream_table(spark, data_dir, "reviews"), keep=["date"]
    ).dropna()
    ratings = deduplicate_stream(ratings, ["review_id"])
    ratings = ratings.withColumn("period", epoch_period("date", FEEDBACK_DAYS))
    ratings = ratings.withColumn("slice", pmod(F.hash("review_id"), FEEDBACK_SLICES))

    delay_micros = "unix_micros(date) - unix_micros(requested_at)"
    matches = (
        requests.join(ratings, ["user_id", "business_id", "period", "slice"])
        .filter(f"{delay_micros} BETWEEN 0 AND {FEEDBACK_DAYS * MICROS_PER_DAY}")
        .selectExpr(
            "request_id",
            "review_id",
            "user_id",
            "business_id",
            "rating",
            f"({delay_micros}) DIV {MICROS_PER_SECOND} AS delay_seconds",
        )
    )
    run_available_now(matches, store, lambda batch_df: {"feedback": Append(batch_df)})
    return store.read("feedback")


def _load_or_fit_model(store: Store, data_dir: str, market: Market) -> ContentModel:
    """Load the model, fitting it only on the first run so restarts never change predictions."""
    if not ContentModel.is_saved(store):
        fit_content(read_labelled_rating_set(store.spark, data_dir, market)).save(store)
    return ContentModel.load(store)
