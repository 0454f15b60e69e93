"""Regression models on user, restaurant and label features derived from historical ratings.

Every feature is a leave-one-out damped mean that excludes the row's own user-restaurant pair. This
prevents target leakage and keeps features consistent between training and inference.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit

from forkcast.functions.ratings import RATING_MIDPOINT, clip_to_scale, is_like
from forkcast.models.ratings import mean_rating
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.session import run_concurrently

# Pseudo-counts that shrink each type of mean toward its baseline.
_RESTAURANT_DAMPING = 3
_USER_DAMPING = 3
_AFFINITY_DAMPING = 2
_LABEL_DAMPING = 10

_REG_PARAM = 1e-3
_MAX_ITERATIONS = 25

COLD_START_FEATURES = ("generosity", "affinity", "label_quality")
ALL_FEATURES = (*COLD_START_FEATURES, "quality")


@dataclass(frozen=True)
class Effects:
    """Rating aggregates used to compute features for any user-restaurant pair.

    Attributes:
        mean: The global mean rating.
        pairs: Each rated pair's deviation from the mean (``excess``) and its ``residual`` after
            subtracting restaurant quality. Repeat ratings are averaged into one row per pair.
        restaurants: Labels, label quality, and the count and sum of ``excess`` for each
            labelled restaurant.
        users: Residual counts and sums per user, overall and by label.
    """

    mean: float
    pairs: DataFrame
    restaurants: DataFrame
    users: DataFrame

    @classmethod
    def learn(cls, ratings: DataFrame, labelled: DataFrame) -> "Effects":
        """Compute the aggregates from ratings of labelled restaurants."""
        mean = mean_rating(ratings) or RATING_MIDPOINT
        by_pair = ratings.groupBy("user_id", "business_id")
        pairs = materialize(by_pair.agg(expr(f"avg(rating) - {mean}D AS excess")))
        totals = pairs.groupBy("business_id").agg(
            expr("count(*) AS guests"), expr("sum(excess) AS total_excess")
        )
        restaurants = materialize(
            labelled.join(totals, "business_id", "left").fillna(0)
        )
        pairs = materialize(
            lookup_join(pairs, restaurants, ["business_id"]).selectExpr(
                *pairs.columns,
                "labels",
                f"excess - (total_excess - excess) / (guests - 1 + {_RESTAURANT_DAMPING}) residual",
            )
        )
        restaurants, users = run_concurrently(
            ratings.sparkSession,
            lambda: materialize(
                restaurants.join(_label_quality(restaurants), "business_id")
            ),
            lambda: materialize(_aggregate_user_residuals(pairs)),
        )
        return cls(mean, pairs, restaurants, users)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add all feature columns to rows keyed by user and labelled restaurant."""
        pair_columns = ["1 AS own", "excess", "residual"]
        joined = lookup_join(
            df, self.pairs, ["user_id", "business_id"], "left", pair_columns
        )
        joined = lookup_join(joined, self.restaurants, ["business_id"], keys_from=df)
        joined = lookup_join(joined, self.users, ["user_id"], "left", keys_from=df)
        means = joined.fillna(
            0, ["own", "excess", "residual", "visits", "total"]
        ).selectExpr(
            "*",
            f"(total_excess - excess) / (guests - own + {_RESTAURANT_DAMPING}) AS quality",
            f"(total - residual) / (visits - own + {_USER_DAMPING}) AS generosity",
        )
        other_visits = "(by_label[label].visits - own)"
        label_bias = f"""(by_label[label].total - residual - {other_visits} * generosity)
            / ({other_visits} + {_AFFINITY_DAMPING})"""
        affinity = f"aggregate(labels, 0D, (so_far, label) -> so_far + coalesce({label_bias}, 0))"
        features = means.selectExpr("*", f"{affinity} / sqrt(size(labels)) AS affinity")
        return features.select(*df.columns, *ALL_FEATURES)


def predict_likes(training: DataFrame, labelled: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a like to ``df``, using logistic regression on all features."""
    effects = Effects.learn(training, labelled)
    estimator = LogisticRegression(
        regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    log_odds = _fit_linear(estimator, effects, training, ALL_FEATURES, is_like())
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return effects.describe(df).select(*df.columns, probability)


def predict_cold_start(
    history: DataFrame, labelled: DataFrame, df: DataFrame
) -> DataFrame:
    """Add a rating ``prediction`` to ``df``, representing each restaurant by its labels only."""
    effects = Effects.learn(history, labelled)
    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    target = col("rating") - effects.mean
    deviation = _fit_linear(estimator, effects, history, COLD_START_FEATURES, target)
    # Round off floating-point noise from summation order, so equal labels give equal predictions.
    prediction = F.round(clip_to_scale(effects.mean + deviation), 6).alias("prediction")
    return effects.describe(df).select(*df.columns, prediction)


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    effects: Effects,
    ratings: DataFrame,
    features: tuple[str, ...],
    target: Column,
) -> Column:
    """Fit the estimator and return its linear predictor, or 0 if there is no training data."""
    reviews = ratings.select("review_id", "user_id", "business_id", "rating").distinct()
    examples = materialize(
        effects.describe(reviews).select(
            array(*features).alias("features"), target.cast("double").alias("label")
        )
    )
    if not get_table_size(examples).rows:
        return lit(0.0)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        float(weight) * col(name) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _label_quality(restaurants: DataFrame) -> DataFrame:
    """For each restaurant, compute the damped mean quality of others that share its labels."""
    labels = restaurants.selectExpr(
        "business_id",
        "int(guests > 0) AS rated",
        f"total_excess / (guests + {_RESTAURANT_DAMPING}) AS quality",
        "explode(labels) AS category",
    )
    totals = labels.groupBy("category").agg(
        expr("sum(rated) n"), expr("sum(quality) total")
    )
    quality = expr(
        f"avg((total - quality) / (n - rated + {_LABEL_DAMPING})) AS label_quality"
    )
    return lookup_join(labels, totals, ["category"]).groupBy("business_id").agg(quality)


def _aggregate_user_residuals(pairs: DataFrame) -> DataFrame:
    """Count and sum residuals per user, both overall (the null category) and ``by_label``."""
    overall_filter = "FILTER (WHERE category IS NULL)"
    by_label = (
        "collect_list((category, (visits, total))) FILTER (WHERE category IS NOT NULL)"
    )
    return (
        pairs.selectExpr(
            "user_id", "residual", "explode(array_append(labels, NULL)) AS category"
        )
        .groupBy("user_id", "category")
        .agg(expr("count(*) AS visits"), expr("sum(residual) AS total"))
        .groupBy("user_id")
        .agg(
            expr(f"max(visits) {overall_filter} AS visits"),
            expr(f"max(total) {overall_filter} AS total"),
            expr(f"map_from_entries({by_label}) AS by_label"),
        )
    )
