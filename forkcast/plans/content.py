"""Predictions, recommendations and reports from the content-based model."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.functions.metrics import ranking_order
from forkcast.models.content import fit_content
from forkcast.models.popularity import rank_by_popularity, recommend_popular
from forkcast.models.ratings import RatingSet
from forkcast.models.reports import category_mix, restaurant_exposure, with_details
from forkcast.models.requests import Requests
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize
from forkcast.operators.ranking import number_rows
from forkcast.plans.inputs import (
    read_all_ratings,
    read_restaurant_details,
    read_labelled_rating_set,
    read_requesting_users,
)
from forkcast.settings import (
    ALL_CITIES_MARKET,
    DEFAULT_MARKET,
    TOP_K,
    TOP_K_TOLERANCE,
    REPORT_TOP_K,
    Market,
)
from forkcast.sources.store import publish
from forkcast.sources.tables import read_table


def content_holdout_predictions(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict each held-out rating from the user's profile and the restaurant's categories."""
    data = read_labelled_rating_set(spark, data_dir, market)
    predictions = fit_content(data).predict(data.held_out)
    return predictions.select(
        "review_id", "user_id", "business_id", "rating", "prediction"
    )


def content_recommend_top_user(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the top 10 unrated restaurants for the most active user, with restaurant details."""
    recs = _recommend_for_top_user(
        read_labelled_rating_set(spark, data_dir, market), TOP_K
    )
    return with_details(recs, read_restaurant_details(spark, data_dir, market))


def top_user_category_mix(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count categories in the most active user's top 20, ranked by frequency for a bar chart."""
    recs = _recommend_for_top_user(
        read_labelled_rating_set(spark, data_dir, market), REPORT_TOP_K
    )
    return category_mix(
        recs, read_restaurant_details(spark, data_dir, market), market.anchor
    )


def content_rank_all_candidates(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Rank all restaurants that the most active user has not rated."""
    data = read_labelled_rating_set(spark, data_dir, market)
    scores = fit_content(data, data.top_user).score_unseen(data.ratings)
    ranked = number_rows(
        scores, ranking_order("prediction", "business_id"), "rank", start=1
    )
    return ranked.select("user_id", "business_id", "rank", "prediction")


def content_recommend_by_city(
    spark: SparkSession, data_dir: str, market: Market = ALL_CITIES_MARKET
) -> DataFrame:
    """Return the top 10 restaurants for each city's most active user, using one model per city."""
    recs = _recommend_for_top_user(
        read_labelled_rating_set(spark, data_dir, market), TOP_K
    )
    return recs.select(*market.scope, "rank", "user_id", "business_id", "prediction")


def content_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the top 10 unrated restaurants per active user. Reruns overwrite the table."""
    data = read_labelled_rating_set(spark, data_dir, market)
    recs = fit_content(data).recommend(data.ratings)
    return publish(spark, output_dir, {"recommendations": recs}).read("recommendations")


def content_recommend_all_cities(
    spark: SparkSession,
    data_dir: str,
    market: Market = ALL_CITIES_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the top 10 per active user for all cities to one table, using one model per city."""
    return content_recommend_all_users(spark, data_dir, market, output_dir)


def approx_content_recommend(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return an approximate top 10 per user, pruning candidates that offer only marginal gains.

    Returned predictions are exact and at most 0.01 below the lowest one in the exact top 10.
    """
    data = read_labelled_rating_set(spark, data_dir, market)
    return fit_content(data).recommend(data.ratings, tolerance=TOP_K_TOLERANCE)


def content_serve_requests(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return ``top_k`` recommendations for each request, defaulting to 10 if unspecified."""
    requests = Requests.of(read_table(spark, data_dir, "recommendation_requests"))
    data = read_labelled_rating_set(spark, data_dir, market)
    responses = requests.answer(_recommend_for_requests(data, requests))
    details = read_restaurant_details(spark, data_dir, market).select(
        "business_id", "name", "business_rating"
    )
    return lookup_join(responses, details, ["business_id"], costly=True).select(
        "request_id",
        "rank",
        "user_id",
        "business_id",
        "prediction",
        "name",
        "business_rating",
    )


def serve_requests_with_fallback(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Serve recommendation requests for all users, with a popularity fallback.

    ``source`` is ``content`` when the content model has recommendations for the user. New users,
    low-activity users and users whose ratings cancel out get ``popular`` instead: the restaurants
    they have not rated that are liked by the most users.
    """
    requests = Requests.of(read_table(spark, data_dir, "recommendation_requests"))
    data = read_labelled_rating_set(spark, data_dir, market)
    content_recs = materialize(
        _recommend_for_requests(data, requests).drop("prediction")
    )
    fallback_users = requests.users.join(
        content_recs.filter("rank = 1"), "user_id", "anti"
    )
    popular_recs = rank_by_popularity(
        read_all_ratings(spark, data_dir, market), fallback_users, "longest"
    )
    recs = content_recs.selectExpr("*", "'content' AS source").union(
        popular_recs.selectExpr(*content_recs.columns, "'popular'")
    )
    return requests.answer(recs).select(
        "request_id", "rank", "user_id", "business_id", "source"
    )


def recommended_category_mix(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count categories in each user's top 20 recommendations, ranked by frequency."""
    data = read_labelled_rating_set(spark, data_dir, market)
    recs = fit_content(data).recommend(data.ratings, REPORT_TOP_K)
    return category_mix(
        recs, read_restaurant_details(spark, data_dir, market), market.anchor
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute each category's contribution to the predicted rating of each recommendation."""
    data = read_labelled_rating_set(spark, data_dir, market)
    model = fit_content(data)
    return model.explain(model.recommend(data.ratings)).select(
        "user_id",
        "business_id",
        "category",
        "rank",
        "profile_weight",
        "idf",
        "contribution",
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count recommendations per restaurant to measure catalog coverage and concentration."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return restaurant_exposure(fit_content(data).recommend(data.ratings), data)


def restaurant_audience(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """For each rated restaurant, return the 10 highest-scoring users who have not rated it."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return fit_content(data).audience(data.ratings)


def popular_fallback(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Recommend the most-liked unrated restaurants to requesting users with too few ratings."""
    ratings = read_all_ratings(spark, data_dir, market).drop("review_id")
    users = read_requesting_users(spark, data_dir)
    return recommend_popular(ratings, users, fewer_than=market.min_user_ratings)


def _recommend_for_requests(data: RatingSet, requests: Requests) -> DataFrame:
    model = fit_content(data, requests.users).for_users(requests.users)
    return model.recommend(data.of_users(requests.users).ratings, "longest")


def _recommend_for_top_user(data: RatingSet, length: int) -> DataFrame:
    return fit_content(data, data.top_user).top_unseen(data.ratings, length)
