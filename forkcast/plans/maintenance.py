"""Maintenance jobs that apply change feeds to stored tables and models.

Every job is idempotent: rerunning an interrupted job with the same ``output_dir`` resumes from the
last commit. Applied changes are tracked, so feed batches can arrive in any order, provided the raw
tables stay unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from forkcast.functions.metrics import ZERO_TOLERANCE
from forkcast.models.catalog import in_catalog, compute_label_idf, add_restaurant_labels
from forkcast.models.collaborative import FactorModel, fit_factors
from forkcast.models.content import fit_content, drop_zero_weights, profile_weights
from forkcast.models.evaluation import errors_against_mean
from forkcast.models.indexes import index_new_users, index_users
from forkcast.models.ratings import (
    RatingSet,
    count_ratings,
    prepare_ratings,
    get_restaurant_ratings,
)
from forkcast.models.reports import list_churn
from forkcast.operators.changes import apply_changes, get_latest_changes
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import first_per_group
from forkcast.plans.inputs import read_labelled_restaurants, read_restaurants
from forkcast.session import run_concurrently
from forkcast.settings import DEFAULT_MARKET, Market
from forkcast.sources.feeds import CHANGE_ORDER_COLUMNS, ChangeFeed
from forkcast.sources.store import Append, Store, Upsert
from forkcast.sources.tables import read_table

_CATALOG_COLUMNS = ("business_id", "city", "review_count", "categories")
_RATING_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def merge_review_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored, deduplicated reviews table."""
    reviews = _merge_change_feed(
        Store(spark, output_dir), data_dir, "reviews", "review_changes"
    )
    return reviews.selectExpr(
        *_RATING_COLUMNS, "date", "length(text) AS text_length", "change_id"
    )


def merge_business_changes(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into stored businesses and flag catalog restaurants."""
    store = Store(spark, output_dir)
    businesses = _merge_change_feed(store, data_dir, "businesses", "business_changes")
    catalog_flag = coalesce(in_catalog(market), lit(False)).alias("in_catalog")
    return businesses.select(
        "business_id",
        "name",
        "city",
        "stars",
        "review_count",
        "categories",
        "change_id",
        catalog_flag,
    )


def extend_user_index(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new users from the feed to the stored user index, preserving existing indexes."""
    store = Store(spark, output_dir)
    restaurants = read_restaurants(spark, data_dir, market)

    def count_user_ratings(reviews: DataFrame) -> DataFrame:
        return count_ratings(get_restaurant_ratings(restaurants, reviews), ["user_id"])

    if "user_index" not in store.tables:
        initial_index = index_users(
            count_user_ratings(read_table(spark, data_dir, "reviews"))
        )
        store.commit(
            {
                "user_index": initial_index.selectExpr(
                    "user_id", "user_idx", "false AS is_new"
                )
            }
        )
    changes = get_latest_changes(
        read_table(spark, data_dir, "review_changes").drop("text"), "review_id"
    )
    stored_index = project(store.read("user_index"), "user_id", "user_idx")
    new_users = index_new_users(
        stored_index, count_user_ratings(materialize(changes.filter("NOT is_deleted")))
    )
    if get_table_size(new_users).rows:
        store.commit(
            {"user_index": Append(new_users.selectExpr("*", "true AS is_new"))}
        )
    return store.read("user_index")


def refresh_category_idf(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the stored IDF weights after catalog changes and report drift per label."""
    store = Store(spark, output_dir)
    raw_businesses = read_table(spark, data_dir, "businesses").select(*_CATALOG_COLUMNS)
    feed = _read_change_feed(store, data_dir, "business_changes", _CATALOG_COLUMNS)

    def compute_idf(businesses: DataFrame) -> DataFrame:
        return materialize(compute_label_idf(add_restaurant_labels(businesses, market)))

    old_idf, new_idf = run_concurrently(
        spark,
        lambda: compute_idf(raw_businesses),
        lambda: compute_idf(feed.applied_to(raw_businesses)),
    )
    if "category_idf" not in store.tables:
        store.commit({"category_idf": old_idf})
    store.commit({"category_idf": new_idf, **feed.writes()})
    old_idf = old_idf.selectExpr("category", "df AS old_df", "idf AS old_idf")
    new_idf = store.read("category_idf").selectExpr(
        "category", "df AS new_df", "idf AS new_idf"
    )
    drift = old_idf.join(new_idf, "category", "full").fillna(0, ["old_df", "new_df"])
    return drift.select("category", "old_df", "new_df", "old_idf", "new_idf")


def refresh_profiles_after_changes(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored user profiles from the feed and return the changed weights.

    Only affected users are rebuilt. Each is rebuilt from their full review history, because one
    change can move a user across the activity threshold. Only changed weights are written. The
    result compares those users' weights with the snapshot from before the first batch.
    """
    store = Store(spark, output_dir)
    restaurants = read_labelled_restaurants(spark, data_dir, market)
    reviews = read_table(spark, data_dir, "reviews").select(*_RATING_COLUMNS)
    feed = _read_change_feed(store, data_dir, "review_changes", _RATING_COLUMNS)
    merge_keys = ["user_id", "category"]

    def build_profiles(source_reviews: DataFrame) -> DataFrame:
        training = prepare_ratings(restaurants, source_reviews, market).training
        return drop_zero_weights(profile_weights(training, restaurants))

    def ensure_initial_profiles() -> None:
        if "profiles" not in store.tables:
            store.commit(
                {
                    "profiles": Upsert(
                        build_profiles(reviews), merge_keys, bucket_by=["user_id"]
                    )
                }
            )

    def rebuild_affected_profiles() -> tuple[DataFrame, DataFrame]:
        batch = read_table(spark, data_dir, "review_changes")
        changes = materialize(feed.all_changes())
        review_versions = reviews.union(feed.recorded().select(*_RATING_COLUMNS))
        batch_review_ids = batch.select("review_id").distinct()
        prior_versions = lookup_join(
            review_versions, batch_review_ids, ["review_id"], "semi"
        )
        users = materialize(
            prior_versions.select("user_id").union(batch.select("user_id")).distinct()
        )
        user_reviews = lookup_join(reviews, users, ["user_id"], "semi")
        updated_reviews = apply_changes(user_reviews, changes, "review_id")
        return users, materialize(
            build_profiles(lookup_join(updated_reviews, users, ["user_id"], "semi"))
        )

    _, (affected_users, new_profiles) = run_concurrently(
        spark, ensure_initial_profiles, rebuild_affected_profiles
    )
    first_version = Store(spark, store.root, version=1)
    weight_diff = materialize(
        _find_changed_weights(
            first_version.read("profiles", only=affected_users), new_profiles
        )
    )
    pending_diff = weight_diff
    if store.version > first_version.version:
        pending_diff = materialize(
            _find_changed_weights(
                store.read("profiles", only=affected_users), new_profiles
            )
        )
    if feed.has_news:
        updates = pending_diff.selectExpr(*merge_keys, "new_weight AS weight")
        store.commit(
            {
                "profiles": Upsert(updates, merge_keys, remove_if="weight = 0"),
                **feed.writes(),
            }
        )
    return weight_diff


def als_retrain_after_changes(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain ALS on the updated reviews, publish a new version and compare it with the first.

    The new version extends the current version's ID maps. It is promoted in a single commit after
    training, so an interrupted run leaves the previous version in service.
    """
    store = Store(spark, output_dir)
    restaurants = read_restaurants(spark, data_dir, market)
    reviews = read_table(spark, data_dir, "reviews").select(*_RATING_COLUMNS)
    feed = _read_change_feed(store, data_dir, "review_changes", _RATING_COLUMNS)
    updated_reviews = feed.applied_to(reviews)

    def ensure_first_version() -> RatingSet:
        data = prepare_ratings(restaurants, reviews, market)
        if not FactorModel.is_saved(store):
            fit_factors(data).save(store, label="before")
        return data

    old_data, new_data = run_concurrently(
        spark,
        ensure_first_version,
        lambda: prepare_ratings(restaurants, updated_reviews, market),
    )
    first_version = Store(spark, store.root, version=1)

    def retrain() -> DataFrame:
        current_model = FactorModel.load(store)
        new_model = fit_factors(
            new_data, current_model.settings, current_model.ids.extended(new_data)
        )
        new_model.save(store, supersede=True, label="after", extras=feed.writes())
        return _evaluate_model_version(store, new_data)

    old_metrics, new_metrics = run_concurrently(
        spark, lambda: _evaluate_model_version(first_version, old_data), retrain
    )
    return old_metrics.union(new_metrics)


def recommendation_churn(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Measure churn in each user's top 10 content recommendations after applying both feeds."""

    def apply_feed(table: DataFrame, feed_name: str, key: str) -> DataFrame:
        changes = read_table(spark, data_dir, feed_name).select(
            *CHANGE_ORDER_COLUMNS, "is_deleted", *table.columns
        )
        return apply_changes(table, get_latest_changes(changes, key), key)

    def recommend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
        data = prepare_ratings(
            add_restaurant_labels(businesses, market), reviews, market
        )
        return fit_content(data).recommend(data.ratings)

    old_catalog = read_table(spark, data_dir, "businesses").select(*_CATALOG_COLUMNS)
    old_reviews = read_table(spark, data_dir, "reviews").select(*_RATING_COLUMNS)
    new_catalog = apply_feed(old_catalog, "business_changes", "business_id")
    new_reviews = apply_feed(old_reviews, "review_changes", "review_id")
    recs = run_concurrently(
        spark,
        lambda: recommend(old_catalog, old_reviews),
        lambda: recommend(new_catalog, new_reviews),
    )
    return list_churn(*recs)


def _read_change_feed(
    store: Store, data_dir: str, feed_name: str, columns: Sequence[str]
) -> ChangeFeed:
    """Read a feed's current batch, projected to ``columns``. The first column is the key."""
    batch = read_table(store.spark, data_dir, feed_name).select(
        *columns, *CHANGE_ORDER_COLUMNS, "is_deleted"
    )
    return ChangeFeed(store, f"applied_{feed_name}", batch, columns[0])


def _merge_change_feed(
    store: Store, data_dir: str, table: str, feed_name: str
) -> DataFrame:
    """Merge a feed into the stored copy of a raw table and return it with a ``change_id`` column.

    Only the first run scans the raw table. Subsequent runs write only the changed rows.
    """
    raw_df = read_table(store.spark, data_dir, table)
    feed = _read_change_feed(store, data_dir, feed_name, raw_df.columns)
    key = raw_df.columns[0]
    if table not in store.tables:
        deduplicated_df = first_per_group(raw_df, [key], [key]).selectExpr(
            "*", "bigint(NULL) AS change_id"
        )
        merged_df = feed.applied_to(deduplicated_df, unique=True)
        store.commit(
            {table: Upsert(merged_df, [key]), **feed.writes(CHANGE_ORDER_COLUMNS)}
        )
    elif feed.has_news:
        changes = feed.pending.selectExpr(
            *raw_df.columns, "IF(is_deleted, NULL, change_id) AS change_id"
        )
        upsert = Upsert(changes, [key], remove_if="change_id IS NULL")
        store.commit({table: upsert, **feed.writes(CHANGE_ORDER_COLUMNS)})
    return store.read(table)


def _find_changed_weights(
    old_profiles: DataFrame, new_profiles: DataFrame
) -> DataFrame:
    joined_df = old_profiles.withColumnRenamed("weight", "old_weight").join(
        new_profiles.withColumnRenamed("weight", "new_weight"),
        ["user_id", "category"],
        "full",
    )
    return joined_df.fillna(0.0).filter(
        f"abs(new_weight - old_weight) > {ZERO_TOLERANCE}"
    )


def _evaluate_model_version(version: Store, data: RatingSet) -> DataFrame:
    """Reload a saved model version and report its training set size and error metrics."""
    training_counts = data.training.selectExpr(
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT business_id) AS n_restaurants",
        "count(*) AS n_train",
    )
    report = scope_join(
        errors_against_mean(FactorModel.load(version), data), training_counts, []
    )
    label = lit(version.notes["label"]).alias("model_version")
    return report.select(label, *training_counts.columns, "n", "rmse", "mean_rmse")
