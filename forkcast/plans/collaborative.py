"""Training, saving and serving the collaborative filtering (ALS) model."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.jobs.serving import recommend_from_model
from forkcast.models.collaborative import FactorModel, fit_factors, fit_implicit
from forkcast.models.exchange import (
    export_model,
    load_exported_vectors,
    next_export_folder,
)
from forkcast.models.hybrid import recommend_blend
from forkcast.models.ratings import RatingSet, count_ratings
from forkcast.models.reports import union_users_and_restaurants
from forkcast.plans.inputs import fit_both_models, read_rating_set
from forkcast.session import new_scratch_path
from forkcast.settings import DEFAULT_ALS, DEFAULT_MARKET, AlsSettings, Market
from forkcast.sources.store import Store, publish
from forkcast.sources.tables import read_table


def als_fit_factors(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
    supersede: bool = False,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Fit and save the model, and return all factor vectors keyed by their original ids.

    Rated pairs are saved with the model so that serving needs only the model directory. Raises an
    error if ``output_dir`` already contains a model, unless ``supersede`` is set.
    """
    store = Store(spark, output_dir)
    FactorModel.check_room(store, supersede)
    data = read_rating_set(spark, data_dir, market)
    model = fit_factors(data, settings)
    model.save(store, supersede, extras={"rated": data.rated_pairs})
    users = _with_training_counts(model.users, data, "user_id")
    restaurants = _with_training_counts(model.restaurants, data, "business_id")
    return union_users_and_restaurants(users, restaurants).withColumnRenamed(
        "n_ratings", "n_train"
    )


def als_export_model(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
    supersede: bool = False,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Fit the model, export it for ``ALSModel.load``, and return the factors as loaded by MLlib.

    The first export is written to ``v1`` under ``output_dir``. A second export requires
    ``supersede`` and is written to ``v2``.
    """
    path = next_export_folder(
        spark, output_dir or new_scratch_path(spark, "export"), supersede
    )
    export_model(fit_factors(read_rating_set(spark, data_dir, market), settings), path)
    return load_exported_vectors(spark, path)


def als_serve_saved_model(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Fit and save the model, then serve recommendation requests from the saved model alone."""
    model_dir = new_scratch_path(spark, "model")
    als_fit_factors(spark, data_dir, market, model_dir)
    requests_path = f"{data_dir}/recommendation_requests.parquet"
    return recommend_from_model(
        spark, model_dir, requests_path, new_scratch_path(spark, "answers")
    )


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict each held-out rating whose user and restaurant both appear in the training set."""
    data = read_rating_set(spark, data_dir, market)
    predictions = fit_factors(data).predict(data.held_out)
    return predictions.select(
        "review_id", "user_id", "business_id", "rating", "prediction"
    )


def als_score_top_user(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and reload the model, then score every restaurant the most active user has not rated."""
    data = read_rating_set(spark, data_dir, market)
    model = _fit_save_and_load(spark, data, output_dir)
    return model.for_users(data.top_user).score_unseen(data.ratings)


def als_score_requests(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and reload the model, then score the requests whose user and restaurant have factors."""
    model = _fit_save_and_load(
        spark, read_rating_set(spark, data_dir, market), output_dir
    )
    requests = read_table(spark, data_dir, "score_requests")
    return model.predict(
        requests.select("request_id", "user_id", "business_id").distinct()
    )


def als_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the top 10 unrated restaurants per user in the model. Reruns overwrite the table."""
    data = read_rating_set(spark, data_dir, market)
    recs = fit_factors(data).recommend(data.ratings)
    return publish(spark, output_dir, {"recommendations": recs}).read("recommendations")


def als_fold_in_users(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Fold in users with too few ratings for training.

    Returns their factors together with the restaurant factors they were fitted against.
    """
    data = read_rating_set(spark, data_dir, market)
    model = fit_factors(data)
    restaurants = _with_training_counts(model.restaurants, data, "business_id")
    return union_users_and_restaurants(
        model.fold_in(data.occasional_ratings), restaurants
    )


def als_implicit_recommend(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Recommend the top 10 restaurants per user with implicit-feedback ALS trained on likes only.

    Only pairs rated in the training set are excluded, so the recommendations can be evaluated
    against the held-out ratings.
    """
    data = read_rating_set(spark, data_dir, market)
    recs = fit_implicit(data).recommend(data.training)
    return recs.selectExpr(
        "user_id", "rank", "business_id", "round(prediction, 6) AS score"
    )


def hybrid_recommend(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Recommend the top 10 restaurants per user by the mean of the content and ALS predictions."""
    (content_model, labelled_data), (als_model, _) = fit_both_models(
        spark, data_dir, market
    )
    return recommend_blend(content_model, als_model, labelled_data.ratings)


def _fit_save_and_load(
    spark: SparkSession, data: RatingSet, output_dir: str | None
) -> FactorModel:
    """Fit, save and reload the model. Reruns add a version and leave earlier versions unchanged."""
    store = Store(spark, output_dir)
    fit_factors(data).save(store, supersede=True)
    return FactorModel.load(Store(spark, store.root))


def _with_training_counts(vectors: DataFrame, data: RatingSet, key: str) -> DataFrame:
    return count_ratings(data.training, [key]).join(vectors, key)
