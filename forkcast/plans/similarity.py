"""Queries for restaurant similarity, user similarity and category reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr

from forkcast.functions.labels import split_labels
from forkcast.functions.metrics import ZERO_TOLERANCE
from forkcast.functions.ratings import is_like
from forkcast.models.collaborative import fit_factors
from forkcast.models.content import build_restaurant_profiles, build_user_profiles
from forkcast.models.recommender import approximate_neighbours, nearest_neighbours
from forkcast.models.segments import segment_users
from forkcast.operators.cooccurrence import find_similar_items
from forkcast.operators.joins import lookup_join
from forkcast.plans.inputs import (
    read_all_ratings,
    read_labelled_restaurants,
    read_labelled_rating_set,
    read_rating_set,
)
from forkcast.settings import DEFAULT_MARKET, TOP_K, TOP_K_TOLERANCE, Market
from forkcast.sources.store import publish
from forkcast.sources.tables import read_table

NUM_SIMILAR_USERS = 5
# A theta sketch retains the 2**14 lowest hashes, which gives a standard error of 0.8%.
_SKETCH_BITS = 14


def similar_restaurants_by_category(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each restaurant's top ten neighbours by cosine similarity of IDF-weighted labels."""
    vectors = build_restaurant_profiles(
        read_labelled_restaurants(spark, data_dir, market)
    )
    return nearest_neighbours(vectors, "business_id", "taste", above=0.0)


def similar_restaurants_by_fans(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each restaurant's top ten neighbours by normalized co-occurrence of user likes."""
    likes = read_all_ratings(spark, data_dir, market).filter(is_like())
    similar_items = find_similar_items(
        likes.selectExpr("user_id fan", "business_id item"), TOP_K
    )
    return similar_items.withColumnsRenamed(
        {"item": "business_id", "other": "similar_id"}
    )


def als_similar_restaurants(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each restaurant's ALS factor vector and its ten nearest neighbours in factor space."""
    model = fit_factors(read_rating_set(spark, data_dir, market))
    return lookup_join(
        model.similar_restaurants(), model.restaurants, ["business_id"], costly=True
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each user's five approximate nearest neighbours by taste profile.

    The returned similarities are exact, and at least 90% are at most 0.01 below the true fifth
    highest similarity.
    """
    profiles = build_user_profiles(read_labelled_rating_set(spark, data_dir, market))
    return approximate_neighbours(
        profiles, "user_id", "taste", NUM_SIMILAR_USERS, ZERO_TOLERANCE, TOP_K_TOLERANCE
    )


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster users into eight taste segments and store each segment's size and centroid."""
    result = segment_users(
        build_user_profiles(read_labelled_rating_set(spark, data_dir, market))
    )
    store = publish(
        spark, output_dir, {"members": result.members, "segments": result.segments}
    )
    return store.read("members")


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per city and category.

    Users are pre-aggregated into one theta sketch per business before the join and the label
    explode, then the sketches are merged per category. The estimate depends only on the set of
    users, so row order and duplicates do not affect it.
    """
    user_sketches = (
        read_table(spark, data_dir, "reviews")
        .filter("user_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"theta_sketch_agg(xxhash64(user_id), {_SKETCH_BITS}) AS users"),
        )
    )
    return (
        read_table(spark, data_dir, "businesses")
        .filter("city IS NOT NULL AND categories IS NOT NULL")
        .join(user_sketches, "business_id")
        .withColumn("category", explode(array_distinct(split_labels("categories"))))
        .groupBy("city", "category")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(users, {_SKETCH_BITS})) AS n_users"
            ),
        )
    )
