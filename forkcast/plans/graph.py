"""Iterative algorithms on the bipartite user-restaurant rating graph."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.models.graph import (
    filter_k_core,
    fit_biases,
    find_rating_components,
    random_walk_from_top_user,
)
from forkcast.plans.inputs import read_all_ratings, read_rating_set
from forkcast.settings import DEFAULT_MARKET, Market


def rating_core(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the k-core of the rating graph.

    Iteratively prune users and restaurants with fewer than ``market.min_user_ratings`` ratings.
    """
    return filter_k_core(
        read_all_ratings(spark, data_dir, market), market.min_user_ratings
    )


def rating_graph_components(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find the rating graph's connected components.

    Collaborative scores are not meaningful for a user and restaurant in different components.
    """
    return find_rating_components(read_rating_set(spark, data_dir, market).ratings)


def random_walk_recommend(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Score the most active user's unseen restaurants by a random walk with restart over likes."""
    return random_walk_from_top_user(read_rating_set(spark, data_dir, market))


def bias_baseline(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Fit regularized user and restaurant biases relative to the global mean rating."""
    return fit_biases(read_rating_set(spark, data_dir, market).training)
