"""Tests for the content model, on a dataset small enough to verify by hand."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from forkcast.models.catalog import compute_label_idf
from forkcast.models.content import fit_content, explode_profile_weights
from forkcast.models.ratings import select_valid_ratings
from forkcast.models.reports import category_mix
from forkcast.plans.inputs import (
    read_restaurant_details,
    read_labelled_rating_set,
    read_rating_set,
)
from forkcast.session import configured
from forkcast.settings import DEFAULT_MARKET
from forkcast.sources.tables import read_table
from tests.odd_rows import make_business, make_review
from tests.support import assert_rows_equal, physical_plan, rows, write_rows

BUSINESSES = [
    make_business("b01", "Restaurants, Pizza, Italian"),
    make_business("b02", "Sushi Bars, Restaurants, Japanese", review_count=6),
    make_business("b03", "Restaurants,Pizza, Pizza"),
    make_business("b04", "Restaurants, Italian, Cafes, Bakeries"),
    make_business("b05", "Cafes, Restaurants, Cafes"),
    make_business("b06", "Pop-Up Restaurants, Japanese"),
    make_business("b07", "Restaurants, Vegan"),
    make_business("b08", "Restaurants"),
    make_business("b09", "Restaurants, Pizza", review_count=5),
    make_business("b10", "Restaurants, Pizza", city="Montreal"),
    make_business("b11", None),
    make_business("b12", "Shopping, restaurants"),
]
# Each user's training and held-out reviews, as business:stars.
REVIEWS = {
    "u1": ("b01:5 b01:2.9 b02:1 b03:4 b03:3", "b04:4 b03:5"),
    "u2": ("b02:5 b06:4 b05:2 b04:3", "b01:2"),
    "u3": ("b01:5 b02:1", "b03:4 b05:3 b06:1"),
    "u4": ("b01:4 b02:4 b07:5 b08:3 b09:5", "b03:2"),
    "u5": ("b03:5 b03:1", "b01:3 b02:3 b04:3"),
    "u6": ("", "b01:1 b02:2 b03:3 b04:4 b05:5"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("market"))
    reviews = [
        make_review(
            user, entry[:3], float(entry[4:]), review_id=f"{split}-{user}-{index}"
        )
        for user, splits in REVIEWS.items()
        for split, entries in zip(("train", "test"), splits)
        for index, entry in enumerate(entries.split())
    ]
    write_rows(path, "businesses", BUSINESSES)
    write_rows(path, "reviews", reviews)
    return path


@pytest.fixture(scope="module")
def data(spark, folder):
    rating_set = read_labelled_rating_set(spark, folder, DEFAULT_MARKET)
    is_training = col("review_id").startswith("train")
    return replace(
        rating_set, ratings=rating_set.ratings.withColumn("is_training", is_training)
    )


@pytest.fixture(scope="module")
def model(data):
    return fit_content(data)


def test_unlabelled_restaurants_are_used_only_by_collaborative_model(
    spark, folder, data
):
    als_data = read_rating_set(spark, folder, DEFAULT_MARKET)
    assert (als_data.ratings.count(), als_data.active_users.count()) == (32, 6)
    assert (data.ratings.count(), data.active_users.count()) == (27, 5)
    assert rows(data.top_user) == [("u1",)]


def test_idf_includes_restaurants_not_rated_by_active_users(data, model):
    shared_labels = ("Cafes", "Italian", "Japanese", "Pizza")
    singleton_labels = ("Bakeries", "Pop-Up Restaurants", "Sushi Bars", "Vegan")
    expected = [
        (label, math.log10(7 / (1 + (label in shared_labels))))
        for label in shared_labels + singleton_labels
    ]
    assert_rows_equal(
        compute_label_idf(data.restaurants).select("category", "idf"), expected
    )
    assert rows(model.restaurants.select("business_id")) == [
        (f"b0{n}",) for n in range(1, 7)
    ]


def test_like_and_dislike_cancel_out_in_profile_weights(model):
    weights = (
        explode_profile_weights(model.users)
        .filter("user_id IN ('u1', 'u5')")
        .drop("user_id")
    )
    assert_rows_equal(
        weights,
        [("Pizza", 2.0), ("Japanese", -(0.5**0.5)), ("Sushi Bars", -(0.5**0.5))],
    )


def test_unrelated_category_ranks_above_disliked_category(spark, folder, data, model):
    recommendations = model.for_users(data.top_user).recommend(data.ratings)
    assert_rows_equal(
        recommendations,
        [("u1", 1, "b05", 3.0), ("u1", 2, "b06", 2.657643)],
        within=1e-6,
    )
    distribution = category_mix(
        recommendations,
        read_restaurant_details(spark, folder, DEFAULT_MARKET),
        DEFAULT_MARKET.anchor,
    )
    expected = [("Cafes", 2, 1), ("Japanese", 1, 2), ("Pop-Up Restaurants", 1, 3)]
    assert_rows_equal(distribution.drop("user_id"), expected)


def test_labels_are_counted_and_ranked_in_one_shuffle(spark, folder):
    recommendations = spark.createDataFrame(
        [("u1", "b01"), ("u2", "b01")], ["user_id", "business_id"]
    )
    distribution = category_mix(
        recommendations,
        read_restaurant_details(spark, folder, DEFAULT_MARKET),
        DEFAULT_MARKET.anchor,
    )
    assert physical_plan(distribution).count("Exchange hashpartitioning") == 1
    labels = [("Italian", 1, 1), ("Pizza", 1, 2)]
    assert_rows_equal(
        distribution, [(user, *label) for user in ("u1", "u2") for label in labels]
    )


def test_larger_training_split_is_superset_of_smaller(spark, folder):
    markets = (
        replace(DEFAULT_MARKET, held_out_percent=percent, split_seed=7)
        for percent in (50, 10)
    )
    smaller_split, larger_split = (
        set(rows(read_rating_set(spark, folder, market).training)) for market in markets
    )
    assert set() < smaller_split < larger_split


def test_scans_use_predicate_pushdown_and_column_pruning(spark, folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        restaurants_plan = physical_plan(
            read_restaurant_details(spark, folder, DEFAULT_MARKET)
        )
        reviews_plan = physical_plan(
            select_valid_ratings(read_table(spark, folder, "reviews"))
        )
    assert (
        "EqualTo(city,Montréal)" in restaurants_plan and "hours" not in restaurants_plan
    )
    assert (
        "GreaterThanOrEqual(stars,1.0)" in reviews_plan and "text" not in reviews_plan
    )


def test_prediction_plan_has_no_python_udfs_or_cross_joins(data, model):
    plan = physical_plan(model.predict(data.held_out))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
