"""Regression models that combine rating history with category labels."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.functions.ratings import is_like
from forkcast.functions.splits import in_training_split
from forkcast.models.effects import predict_likes, predict_cold_start
from forkcast.plans.inputs import read_labelled_rating_set
from forkcast.settings import DEFAULT_MARKET, Market


def like_probability(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict each holdout review's like probability, even for cold-start users and restaurants."""
    data = read_labelled_rating_set(spark, data_dir, market)
    reviews = data.held_out.select(
        "review_id", "user_id", "business_id", is_like().alias("liked")
    )
    return predict_likes(data.training, data.restaurants, reviews.distinct())


def new_restaurant_predictions(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Predict ratings for cold-start restaurants, which collaborative filtering cannot score.

    A hash of the business id holds out 20% of restaurants to simulate new ones. Their ratings are
    excluded from training and returned alongside the predictions.
    """
    data = read_labelled_rating_set(spark, data_dir, market)
    is_train = in_training_split("business_id", market)
    reviews = data.ratings.filter(~is_train).select(
        "review_id", "user_id", "business_id", "rating"
    )
    training_ratings = data.ratings.filter(is_train)
    return predict_cold_start(training_ratings, data.restaurants, reviews.distinct())
