"""Prepare model inputs from raw tables: the catalog, ID maps, ratings and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from forkcast.functions.splits import assign_fold
from forkcast.models.indexes import IdMaps, index_restaurants, index_users
from forkcast.models.ratings import RatingSet, count_ratings
from forkcast.operators.materialize import get_table_size
from forkcast.plans.inputs import (
    read_all_ratings,
    read_restaurant_details,
    read_labelled_rating_set,
    read_rating_set,
)
from forkcast.settings import DEFAULT_MARKET, Market
from forkcast.sources.store import publish


def restaurant_catalog(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return a city's established restaurants, open or closed, with a dense integer index."""
    catalog = index_restaurants(read_restaurant_details(spark, data_dir, market))
    return catalog.select(
        "business_id",
        "business_idx",
        "name",
        "review_count",
        "business_rating",
        "categories",
    )


def user_index(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Index users by descending rating count and flag those who meet the activity threshold."""
    users = count_ratings(read_all_ratings(spark, data_dir, market), ["user_id"])
    return index_users(users).selectExpr(
        "user_id",
        "user_idx",
        "n_ratings",
        f"n_ratings >= {market.min_user_ratings} AS is_active",
    )


def prepare_als_ratings(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Write active users' indexed ratings and both ID maps for the collaborative model."""
    return _publish_indexed_ratings(
        spark, read_rating_set(spark, data_dir, market), None, output_dir
    )


def prepare_content_ratings(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Write active users' indexed ratings of labelled restaurants, along with both ID maps.

    Unlabelled restaurants stay in the index so that both models use the same restaurant indexes.
    Their reviews do not count toward the user activity threshold.
    """
    catalog = read_restaurant_details(spark, data_dir, market)
    return _publish_indexed_ratings(
        spark, read_labelled_rating_set(spark, data_dir, market), catalog, output_dir
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ratings to ``train`` and ``test`` tables, assigning each training row a fold.

    Splits and folds use a hash of the review ID, so they are stable across reruns and new reviews.
    """
    data = read_rating_set(spark, data_dir, market)
    ratings_with_split = data.ratings.select(
        "review_id",
        "user_id",
        "business_id",
        "rating",
        expr("IF(is_training, 'train', 'test') AS split"),
        when(col("is_training"), assign_fold("review_id")).alias("fold"),
    )
    splits = {
        split: ratings_with_split.filter(f"split = '{split}'")
        for split in ("train", "test")
    }
    store = publish(spark, output_dir, splits)
    return store.read("train").union(store.read("test"))


def user_seen_restaurants(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the restaurants each active user has rated, so a serving layer can exclude them."""
    data = read_rating_set(spark, data_dir, market)
    histories = data.ratings.groupBy("user_id").agg(
        expr("sort_array(collect_set(business_id)) AS seen"),
        expr("count(*) AS n_ratings"),
    )
    return histories.selectExpr(
        "*", f"{get_table_size(data.restaurants).rows}L - size(seen) AS n_unseen"
    )


def _publish_indexed_ratings(
    spark: SparkSession,
    data: RatingSet,
    catalog: DataFrame | None,
    output_dir: str | None,
) -> DataFrame:
    id_maps = IdMaps.build(data, catalog)
    ratings = id_maps.attach(data.ratings).select(
        "review_id", "user_id", "business_id", "user_idx", "business_idx", "rating"
    )
    return publish(spark, output_dir, {"ratings": ratings, **id_maps.tables()}).read(
        "ratings"
    )
