"""Model evaluation: rating error metrics, ranking metrics, baselines and cold-start analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, map_from_arrays, percentile_approx

from forkcast.functions.metrics import error_metrics, mae, rmse
from forkcast.models.collaborative import fit_factors
from forkcast.models.content import ProfileRule, fit_content
from forkcast.models.evaluation import (
    baseline_errors,
    cold_start_counts,
    errors_against_mean,
    held_out_errors,
    list_quality,
    training_means,
)
from forkcast.models.experiments import backtest, learning_curve
from forkcast.models.indexes import IdMaps
from forkcast.models.ratings import count_ratings, prepare_ratings
from forkcast.models.tuning import cross_validate_factors, cross_validate_likes
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.plans.inputs import (
    fit_both_models,
    read_labelled_restaurants,
    read_labelled_rating_set,
    read_rating_set,
    read_restaurants,
)
from forkcast.settings import (
    LEARNING_CURVE_GRID,
    LEARNING_CURVE_PERCENTS,
    DEFAULT_ALS,
    ALL_CITIES_MARKET,
    DEFAULT_MARKET,
    TOP_K,
    REGULARIZATION_GRID,
    AlsSettings,
    Market,
)
from forkcast.sources.tables import read_table

ERROR_PERCENTILES = (25, 50, 75, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000

_HISTORY_BAND = """
    CASE WHEN n_ratings < 5 THEN '1-4'
         WHEN n_ratings < 10 THEN '5-9'
         WHEN n_ratings < 20 THEN '10-19'
         ELSE '20+' END
"""


def content_evaluate(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the content model's error metrics on the held-out ratings it can predict."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return held_out_errors(fit_content(data), data)


def content_evaluate_signed_sum(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Evaluate the content model, excluding users whose likes and dislikes sum to zero."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return held_out_errors(fit_content(data, rule=ProfileRule.SIGNED_SUM), data)


def content_evaluate_by_city(
    spark: SparkSession, data_dir: str, market: Market = ALL_CITIES_MARKET
) -> DataFrame:
    """Fit one content model per city and report restaurant counts, user counts and error metrics.

    Different spellings of a city name are treated as separate cities.
    """
    data = read_labelled_rating_set(spark, data_dir, market)
    restaurant_counts = data.restaurants.groupBy("city").agg(
        expr("count(*) AS n_restaurants")
    )
    user_counts = data.active_users.groupBy("city").agg(expr("count(*) AS n_users"))
    metrics = held_out_errors(fit_content(data), data)
    report = restaurant_counts.join(user_counts, "city", "left").join(
        metrics, "city", "left"
    )
    return report.fillna(0, ["n_users", "n"])


def content_evaluate_latest_review(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Evaluate the content model on a temporal split that holds out each user's latest review."""
    data = read_labelled_rating_set(
        spark, data_dir, market, keep=["date"]
    ).with_latest_held_out()
    return fit_content(data).predict(data.held_out.distinct()).agg(*error_metrics())


def content_error_breakdown(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Break down content model errors by actual rating and the user's training rating count."""
    data = read_labelled_rating_set(spark, data_dir, market)
    predictions = fit_content(data).predict(data.held_out)
    rating_counts = count_ratings(data.training, ["user_id"])
    return (
        lookup_join(
            predictions,
            rating_counts,
            ["user_id"],
            take=[f"{_HISTORY_BAND} AS history"],
        )
        .groupBy("history", "rating")
        .agg(*error_metrics(), expr("avg(prediction) AS mean_prediction"))
        .select("history", "rating", "n", "mean_prediction", "rmse", "mae")
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute approximate percentiles of the content model's absolute error per actual rating."""
    data = read_labelled_rating_set(spark, data_dir, market)
    quantiles = [percent / 100 for percent in ERROR_PERCENTILES]
    estimates = percentile_approx(
        expr("abs(prediction - rating)"), quantiles, _SKETCH_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(ERROR_PERCENTILES)), estimates)
    return (
        fit_content(data)
        .predict(data.held_out)
        .groupBy("rating")
        .agg(expr("count(*) AS n"), percentile_map.alias("estimates"))
        .selectExpr("rating", "n", "explode(estimates) AS (pct, abs_error)")
        .select("rating", "pct", "n", "abs_error")
    )


def content_cross_validate(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Run five-fold cross-validation of the content model for each like threshold."""
    return cross_validate_likes(read_labelled_rating_set(spark, data_dir, market))


def content_ranking_metrics(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the content model's top-10 ranking metrics on held-out likes, averaged over users."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return list_quality(fit_content(data), data).selectExpr(
        "count(*) AS n_users",
        f"avg(hits) / {TOP_K} AS precision_at_10",
        "avg(recall) AS recall_at_10",
        "avg(ndcg) AS ndcg_at_10",
        "avg(int(hits > 0)) AS hit_rate",
    )


def als_evaluate(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Compare the ALS model's held-out error metrics with the training-mean baseline."""
    data = read_rating_set(spark, data_dir, market)
    return errors_against_mean(fit_factors(data, settings), data)


def als_learning_curve(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    grid: Sequence[AlsSettings] = LEARNING_CURVE_GRID,
    training_percents: Sequence[int] = LEARNING_CURVE_PERCENTS,
) -> DataFrame:
    """Compute training and held-out errors for each ALS configuration and training set size."""
    return learning_curve(
        read_rating_set(spark, data_dir, market), grid, training_percents
    )


def backtest_models(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Backtest both models' coverage and accuracy for each quarter, training on earlier ones."""
    restaurants = read_restaurants(spark, data_dir, market)
    data = prepare_ratings(
        restaurants, read_table(spark, data_dir, "reviews"), market, ["date"]
    )
    return backtest(data, read_labelled_restaurants(spark, data_dir, market), settings)


def als_evaluate_by_city(
    spark: SparkSession, data_dir: str, market: Market = ALL_CITIES_MARKET
) -> DataFrame:
    """Fit one ALS model per city and report its error metrics.

    Different spellings of a city name are treated as separate cities.
    """
    data = read_rating_set(spark, data_dir, market)
    metrics = errors_against_mean(fit_factors(data), data)
    return (
        training_means(data)
        .drop("training_mean")
        .join(metrics, "city", "left")
        .fillna({"n": 0})
    )


def als_cross_validate(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    grid: Sequence[AlsSettings] = REGULARIZATION_GRID,
) -> DataFrame:
    """Run five-fold ALS cross-validation, by default over a wide regularization grid."""
    data = read_rating_set(spark, data_dir, market)
    return cross_validate_factors(data, IdMaps.build(data), grid).table(spark)


def als_ranking_metrics(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each user's top 10 ALS recommendations and their ranking metrics on held-out likes."""
    data = read_rating_set(spark, data_dir, market)
    return list_quality(fit_factors(data), data)


def baseline_evaluate(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute held-out error metrics for the mean-rating baselines."""
    return baseline_errors(read_rating_set(spark, data_dir, market))


def cold_start_report(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count held-out ratings by cold-start status to show how many ALS cannot score, and why."""
    return cold_start_counts(read_rating_set(spark, data_dir, market))


def compare_models(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compare both models, their blend and the training mean on held-out ratings both can score."""
    (content_model, labelled_data), (als_model, data) = fit_both_models(
        spark, data_dir, market
    )
    predictions = content_model.predict(labelled_data.held_out).withColumnRenamed(
        "prediction", "content"
    )
    predictions = als_model.predict(predictions).withColumnRenamed("prediction", "als")
    return scope_join(predictions, training_means(data), market.scope).agg(
        expr("count(*) AS n"),
        rmse("content").alias("content_rmse"),
        mae("content").alias("content_mae"),
        rmse("als").alias("als_rmse"),
        mae("als").alias("als_mae"),
        rmse("(content + als) / 2").alias("blend_rmse"),
        rmse("training_mean").alias("mean_rmse"),
    )
