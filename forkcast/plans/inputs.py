"""Loaders for the prepared inputs shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forkcast.models.catalog import (
    add_restaurant_labels,
    restaurant_details,
    select_restaurants,
)
from forkcast.models.collaborative import FactorModel, fit_factors
from forkcast.models.content import ContentModel, fit_content
from forkcast.models.ratings import RatingSet, prepare_ratings, get_restaurant_ratings
from forkcast.operators.materialize import materialize
from forkcast.session import run_concurrently
from forkcast.settings import DEFAULT_ALS, AlsSettings, Market
from forkcast.sources.tables import read_table


def read_restaurants(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    """Read the IDs of the market's restaurants."""
    return materialize(
        select_restaurants(read_table(spark, data_dir, "businesses"), market)
    )


def read_labelled_restaurants(
    spark: SparkSession, data_dir: str, market: Market
) -> DataFrame:
    """Read the market's restaurants that have at least one label."""
    return materialize(
        add_restaurant_labels(read_table(spark, data_dir, "businesses"), market)
    )


def read_restaurant_details(
    spark: SparkSession, data_dir: str, market: Market
) -> DataFrame:
    """Read the display attributes of the market's restaurants."""
    return restaurant_details(read_table(spark, data_dir, "businesses"), market)


def read_all_ratings(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    """Read all ratings of the market's restaurants, without filtering by user activity."""
    reviews = read_table(spark, data_dir, "reviews")
    return get_restaurant_ratings(
        read_restaurants(spark, data_dir, market), reviews, market.scope
    )


def read_rating_set(spark: SparkSession, data_dir: str, market: Market) -> RatingSet:
    """Read the collaborative model's rating set, covering all of the market's restaurants."""
    reviews = read_table(spark, data_dir, "reviews")
    return prepare_ratings(read_restaurants(spark, data_dir, market), reviews, market)


def read_labelled_rating_set(
    spark: SparkSession, data_dir: str, market: Market, keep: Sequence[str] = ()
) -> RatingSet:
    """Read the content model's rating set, covering labelled restaurants only."""
    reviews = read_table(spark, data_dir, "reviews")
    return prepare_ratings(
        read_labelled_restaurants(spark, data_dir, market), reviews, market, keep
    )


def read_requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct IDs of users who requested recommendations."""
    requests = read_table(spark, data_dir, "recommendation_requests")
    return requests.filter("user_id IS NOT NULL").select("user_id").distinct()


def fit_both_models(
    spark: SparkSession,
    data_dir: str,
    market: Market,
    settings: AlsSettings = DEFAULT_ALS,
) -> tuple[tuple[ContentModel, RatingSet], tuple[FactorModel, RatingSet]]:
    """Fit the content and collaborative models concurrently, returning each with its rating set."""
    data = read_rating_set(spark, data_dir, market)

    def fit_content_model() -> tuple[ContentModel, RatingSet]:
        labelled_data = data.of_restaurants(
            read_labelled_restaurants(spark, data_dir, market)
        )
        return fit_content(labelled_data), labelled_data

    def fit_collaborative_model() -> tuple[FactorModel, RatingSet]:
        return fit_factors(data, settings), data

    return tuple(run_concurrently(spark, fit_content_model, fit_collaborative_model))
