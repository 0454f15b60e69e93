"""Learning curves and time-based backtests for the recommendation models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, expr, lead, lit, posexplode, trunc

from forkcast.functions.metrics import mae, rmse, snap_to_zero
from forkcast.functions.splits import hash_bucket
from forkcast.functions.times import utc_month
from forkcast.models.catalog import explode_labels, build_vocabulary
from forkcast.models.content import (
    ContentModel,
    drop_zero_weights,
    profile_weights,
    build_restaurant_profiles,
    build_unit_vectors,
)
from forkcast.models.indexes import IdMaps
from forkcast.models.ratings import RatingSet, count_ratings
from forkcast.models.trials import Trials
from forkcast.operators.joins import HeavyKeys, broadcast_if_small, lookup_join
from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.operators.ranking import number_rows
from forkcast.session import run_concurrently
from forkcast.settings import AlsSettings

_TRIAL_USER_KEYS = ["trial", "user_id"]
# Integer indexes are much smaller to shuffle than the original ids.
_INDEX_TO_ID_COLUMNS = {"user_idx": "user_id", "business_idx": "business_id"}
_LEARNING_CURVE_SCHEMA = """
    train_pct int, factors int, reg double, n_train long, train_rmse double,
    n long, rmse double, mae double, mean_rmse double"""


def learning_curve(
    data: RatingSet, grid: Sequence[AlsSettings], percents: Sequence[int]
) -> DataFrame:
    """Compute error metrics for each ALS setting, trained on each percentage of all ratings.

    The training samples are nested, and all models are evaluated on the market's held-out ratings.
    """
    if not all(0 < percent <= data.market.training_percent for percent in percents):
        raise ValueError(
            "A training share must be positive and leave the held-out ratings alone."
        )
    ids = IdMaps.build(data)
    bucket = hash_bucket(str(data.market.split_seed), "review_id", 100).alias("bucket")
    keys = [*data.market.user_key, "business_id"]
    bucketed = data.ratings.select(*keys, "rating", "is_training", bucket)
    indexed = ids.for_active_users(data).attach(bucketed).drop(*keys)
    sizes = posexplode(lit(list(percents))).alias("trial", "percent")
    samples = (
        materialize(indexed)
        .select("*", sizes)
        .filter("bucket < percent OR NOT is_training")
    )
    trials = Trials(samples.filter("is_training"), ids, len(percents))
    means = _training_means(samples.filter("is_training"))

    def compute_metrics(predictions: DataFrame) -> dict[int, tuple]:
        scored = lookup_join(predictions, means, ["trial"]).selectExpr(
            "trial",
            "rating",
            "IF(is_training, prediction, NULL) AS fitted",
            "IF(is_training, NULL, prediction) AS prediction",
            "IF(is_training, NULL, training_mean) AS mean",
        )
        training_metrics = (F.count("fitted"), rmse("fitted"))
        held_out_metrics = (F.count("prediction"), rmse(), mae(), rmse("mean"))
        metrics = scored.groupBy("trial").agg(*training_metrics, *held_out_metrics)
        return {row.trial: row[1:] for row in metrics.collect()}

    empty_metrics = (0, None, 0, None, None, None)
    rows = [
        (percent, settings.factors, settings.reg, *by_trial.get(trial, empty_metrics))
        for settings, by_trial in trials.evaluate(
            grid, samples, compute_metrics, keep=["is_training"]
        ).items()
        for trial, percent in enumerate(percents)
    ]
    return literal_rows(data.ratings.sparkSession, rows, _LEARNING_CURVE_SCHEMA)


def backtest(data: RatingSet, labelled: DataFrame, settings: AlsSettings) -> DataFrame:
    """Compute both models' coverage and RMSE per UTC quarter, training on all earlier quarters.

    Each quarter is a trial within a single fit. The ratings in ``data`` must include ``date``, and
    ``labelled`` contains the restaurants that the content model covers.
    """
    quarter_start = trunc(utc_month("date"), "quarter").alias("quarter_start")
    dated = data.all_ratings.filter("date IS NOT NULL")
    dated = dated.select("user_id", "business_id", "rating", quarter_start)
    quarters = number_rows(
        count_ratings(dated, ["quarter_start"]), ["quarter_start"], "trial"
    )
    n_trials = get_table_size(quarters).rows
    ids = IdMaps.build(data)
    with_trial = lookup_join(dated, quarters, ["quarter_start"], take=["trial"])
    indexed = ids.attach(with_trial).select(
        "trial", "user_idx", "business_idx", "rating"
    )
    ratings = materialize(indexed)
    min_ratings = data.market.min_user_ratings

    def evaluate_content() -> DataFrame:
        labels = _index_labels(labelled, ids)
        content_ratings = ratings.withColumnsRenamed(_INDEX_TO_ID_COLUMNS)
        content_ratings = materialize(
            lookup_join(content_ratings, labels, ["business_id"], "semi")
        )
        profiles = _build_historical_profiles(content_ratings, labels, min_ratings)
        model = ContentModel(profiles, build_restaurant_profiles(labels), ["trial"])
        return _errors_by_trial(
            model.predict(content_ratings), "n_content", content_rmse="prediction"
        )

    def evaluate_als() -> DataFrame:
        training = _expand_training_history(ratings, n_trials, min_ratings)

        def compute_metrics(predictions: DataFrame) -> DataFrame:
            scored = lookup_join(predictions, _training_means(training), ["trial"])
            return _errors_by_trial(
                scored, "n_als", als_rmse="prediction", mean_rmse="training_mean"
            )

        return Trials(training, ids, n_trials).evaluate(
            [settings], ratings, compute_metrics, keep=[]
        )[settings]

    for metrics in run_concurrently(
        ratings.sparkSession, evaluate_content, evaluate_als
    ):
        quarters = quarters.join(metrics, "trial", "left")
    return quarters.drop("trial").fillna(0, ["n_content", "n_als"])


def _index_labels(labelled: DataFrame, ids: IdMaps) -> DataFrame:
    """Encode restaurant ids as integer indexes and ``labels`` as vocabulary positions."""
    labelled = materialize(labelled)
    indexed = labelled.join(broadcast_if_small(ids.restaurants), "business_id")
    positions = lookup_join(
        explode_labels(indexed), build_vocabulary(labelled), ["category"]
    )
    encoded = positions.groupBy("business_idx").agg(
        collect_list("position").alias("labels")
    )
    return materialize(encoded.withColumnsRenamed(_INDEX_TO_ID_COLUMNS))


def _expand_training_history(
    ratings: DataFrame, count: int, min_ratings: int
) -> DataFrame:
    """Copy ratings into each later trial where the user has ``min_ratings`` or more prior ones."""
    active = _cumulative_rating_counts(ratings, "user_idx").filter(
        f"so_far >= {min_ratings}"
    )
    first_active_trials = active.groupBy("user_idx").agg(F.min("trial").alias("since"))
    active_ratings = materialize(
        lookup_join(ratings, first_active_trials, ["user_idx"])
    )
    later_trials = expr(f"explode(sequence(greatest(trial, since) + 1, {count}))")
    return (
        active_ratings.withColumn("trial", later_trials)
        .filter(f"trial < {count}")
        .drop("since")
    )


def _build_historical_profiles(
    ratings: DataFrame, labelled: DataFrame, min_ratings: int
) -> DataFrame:
    """Build profiles for each trial's users who have at least ``min_ratings`` prior ratings.

    Each rating's weights are computed once, in its own trial. A label's cumulative weight is then
    forward-filled until the next trial in which the user rates that label.
    """
    active = _cumulative_rating_counts(ratings, "user_id").filter(
        f"so_far - n_ratings >= {min_ratings}"
    )
    eligible_trials = active.groupBy("user_id").agg(
        collect_list("trial").alias("served")
    )
    if HeavyKeys(ratings, ["user_id"]):
        trial_weights = profile_weights(
            ratings, labelled, _TRIAL_USER_KEYS
        ).repartition("user_id")
    else:
        trial_weights = profile_weights(
            ratings, labelled, _TRIAL_USER_KEYS, gather_users=True
        )
    trial_window = Window.partitionBy("user_id", "category").orderBy("trial")
    cumulative = trial_weights.join(eligible_trials, "user_id").withColumns(
        {
            "weight": F.sum("weight").over(trial_window),
            "next": lead("trial").over(trial_window),
        }
    )
    later_trials = expr(
        "explode(filter(served, t -> t > trial AND t <= coalesce(next, t)))"
    )
    return build_unit_vectors(
        drop_zero_weights(cumulative).withColumn("trial", later_trials),
        _TRIAL_USER_KEYS,
        "weight",
    )


def _cumulative_rating_counts(ratings: DataFrame, user: str) -> DataFrame:
    """Return each user's rating count per trial (``n_ratings``) and running total (``so_far``)."""
    running_total = F.sum("n_ratings").over(Window.partitionBy(user).orderBy("trial"))
    return count_ratings(ratings, ["trial", user]).withColumn("so_far", running_total)


def _training_means(training: DataFrame) -> DataFrame:
    return materialize(
        training.groupBy("trial").agg(avg("rating").alias("training_mean"))
    )


def _errors_by_trial(
    scored: DataFrame, count_name: str, **predictions: str
) -> DataFrame:
    metrics = (
        snap_to_zero(rmse(column)).alias(name) for name, column in predictions.items()
    )
    return materialize(
        scored.groupBy("trial").agg(F.count("*").alias(count_name), *metrics)
    )
