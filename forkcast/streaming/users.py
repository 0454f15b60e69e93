"""Streaming tables of active users and taste profiles, updated as reviews arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from forkcast.functions.metrics import snap_to_zero
from forkcast.functions.ratings import is_like
from forkcast.models.catalog import explode_labels
from forkcast.models.content import signed_weight
from forkcast.models.ratings import select_valid_ratings
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize
from forkcast.operators.ranking import top_per_group
from forkcast.plans.inputs import read_labelled_restaurants, read_restaurants
from forkcast.settings import DEFAULT_MARKET, Market
from forkcast.sources.store import Store, Upsert, TableWrite
from forkcast.sources.tables import read_table, stream_table
from forkcast.streaming.sink import run_available_now, union_with_stored


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of active users, with the date each reached the minimum rating count.

    Each user's stored summary is bounded in size: counts, the latest rating date and the earliest
    few dates, which a late-arriving review may still change.
    """
    store = Store(spark, output_dir)
    min_ratings = market.min_user_ratings

    def update_activity(batch_df: DataFrame) -> Mapping[str, TableWrite]:
        visits = materialize(batch_df.select("user_id", "business_id").distinct())
        if "visits" in store.tables:
            visits = materialize(visits.subtract(store.read("visits", only=visits)))
        summaries = union_with_stored(
            store,
            "activity",
            _summarize_batch_activity(batch_df, visits, min_ratings),
            ["user_id"],
        )
        user_activity = materialize(_merge_activity(summaries, min_ratings))
        active_users = user_activity.filter(f"n_ratings >= {min_ratings}").selectExpr(
            "user_id",
            "n_ratings",
            "n_restaurants",
            f"try_element_at(earliest, {min_ratings}) AS active_since",
            "last_rated",
        )
        return {
            "visits": Upsert(visits, visits.columns),
            "activity": Upsert(user_activity, ["user_id"]),
            "active_users": Upsert(active_users, ["user_id"]),
        }

    ratings = _stream_ratings(
        spark, data_dir, read_restaurants(spark, data_dir, market)
    )
    run_available_now(
        ratings.select("user_id", "business_id", "date"), store, update_activity
    )
    return store.read("active_users")


def stream_taste_profiles(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain like counts, dislike counts and weights per user and label, over all ratings."""
    store = Store(spark, output_dir)
    keys = ["user_id", "category"]
    ratings = _stream_ratings(
        spark, data_dir, read_labelled_restaurants(spark, data_dir, market)
    )
    profiles = (
        explode_labels(ratings)
        .groupBy(*keys)
        .agg(
            count_if(is_like()).alias("n_likes"),
            count_if(~is_like()).alias("n_dislikes"),
            snap_to_zero(signed_weight()).alias("weight"),
        )
    )
    run_available_now(
        profiles, store, lambda batch_df: {"profiles": Upsert(batch_df, keys)}, "update"
    )
    return store.read("profiles")


def _stream_ratings(
    spark: SparkSession, data_dir: str, restaurants: DataFrame
) -> DataFrame:
    """Stream ratings joined to ``restaurants``, detecting skewed keys from the existing files."""
    stream = select_valid_ratings(
        stream_table(spark, data_dir, "reviews"), keep=["date"]
    )
    existing_reviews = read_table(spark, data_dir, "reviews")
    return lookup_join(stream, restaurants, ["business_id"], keys_from=existing_reviews)


def _summarize_batch_activity(
    ratings: DataFrame, first_visits: DataFrame, min_ratings: int
) -> DataFrame:
    """Aggregate a micro-batch into a partial activity summary per user."""
    rating_stats = ratings.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"), expr("max(date) AS last_rated")
    )
    restaurant_counts = first_visits.groupBy("user_id").agg(
        expr("count(*) AS n_restaurants")
    )
    earliest_dates = (
        top_per_group(
            ratings.filter("date IS NOT NULL"), ["user_id"], ["date"], min_ratings
        )
        .groupBy("user_id")
        .agg(expr("collect_list(date) AS earliest"))
    )
    return rating_stats.join(restaurant_counts, "user_id", "left").join(
        earliest_dates, "user_id", "left"
    )


def _merge_activity(summaries: DataFrame, min_ratings: int) -> DataFrame:
    return summaries.groupBy("user_id").agg(
        expr("sum(n_ratings) AS n_ratings"),
        expr("sum(n_restaurants) AS n_restaurants"),
        expr("max(last_rated) AS last_rated"),
        expr(
            f"slice(sort_array(flatten(collect_list(earliest))), 1, {min_ratings}) AS earliest"
        ),
    )
