"""Tests that change feeds can be replayed, applied incrementally and resumed after a failure."""

import shutil

import pytest

from forkcast.models.collaborative import FactorModel
from forkcast.plans import maintenance, maintenance_sql
from forkcast.plans.shared_sql import (
    CONTENT_SCORE_CTES,
    catalog_ctes,
    apply_changes_sql,
    ratings,
)
from forkcast.sources.store import Store
from tests.support import (
    Stopped,
    add_file,
    assert_results_equal,
    rows,
    run_sql,
    split_table_randomly,
    stopping,
)

UPDATED_REVIEWS = apply_changes_sql("reviews", "review_changes", "review_id")
REBUILT_PROFILES = f"""
    WITH {catalog_ctes()}, {ratings("labels", UPDATED_REVIEWS)}, {CONTENT_SCORE_CTES}
    SELECT user_id, category, weight FROM profiles WHERE abs(weight) > 1e-9"""


def split_feed_in_half(data_dir, tmp_path, table, feed):
    """Create two directories, each with the same raw table and a random half of its change feed."""
    batch_dirs = [str(tmp_path / name) for name in ("first", "second")]
    for batch_dir, batch in zip(batch_dirs, split_table_randomly(data_dir, feed, 2)):
        for name in {"businesses", table}:
            shutil.copytree(f"{data_dir}/{name}.parquet", f"{batch_dir}/{name}.parquet")
        add_file(batch_dir, feed, batch)
    return batch_dirs


def test_change_feed_merge_is_order_independent_and_idempotent(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "log")
    first_dir, second_dir = split_feed_in_half(
        data_dir, tmp_path, "reviews", "review_changes"
    )
    for batch_dir in (first_dir, second_dir, data_dir):
        merged_df = maintenance.merge_review_changes(spark, batch_dir, output_dir)
    assert Store(spark, output_dir).version == 2
    assert_results_equal(merged_df, run_sql(data_dir, maintenance_sql.MERGED_REVIEWS))
    rows_written = spark.read.parquet(f"{output_dir}/reviews/000002-*").count()
    assert rows_written <= len(run_sql(second_dir, "FROM review_changes"))


@pytest.mark.parametrize("order", [1, -1])
def test_incremental_profile_refresh_matches_full_rebuild(
    spark, data_dir, tmp_path, order
):
    output_dir = str(tmp_path / "profiles")
    for batch_dir in split_feed_in_half(
        data_dir, tmp_path, "reviews", "review_changes"
    )[::order]:
        maintenance.refresh_profiles_after_changes(
            spark, batch_dir, output_dir=output_dir
        )
    assert_results_equal(
        Store(spark, output_dir).read("profiles"), run_sql(data_dir, REBUILT_PROFILES)
    )


@pytest.mark.parametrize("order", [1, -1])
def test_incremental_idf_refresh_matches_full_rebuild(spark, data_dir, tmp_path, order):
    for batch_dir in split_feed_in_half(
        data_dir, tmp_path, "businesses", "business_changes"
    )[::order]:
        drift_df = maintenance.refresh_category_idf(
            spark, batch_dir, output_dir=str(tmp_path / "idf")
        )
    assert_results_equal(drift_df, run_sql(data_dir, maintenance_sql.IDF_DRIFT))


def test_extend_user_index_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        index_df = maintenance.extend_user_index(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert Store(spark, str(tmp_path)).version == 2
    assert_results_equal(
        index_df, run_sql(data_dir, maintenance_sql.EXTENDED_USER_INDEX)
    )


def test_profile_refresh_is_idempotent_and_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    def refresh():
        return maintenance.refresh_profiles_after_changes(
            spark, data_dir, output_dir=str(tmp_path)
        )

    with stopping("after"), pytest.raises(Stopped):
        refresh()
    refresh()
    assert_results_equal(
        refresh(), run_sql(data_dir, maintenance_sql.CHANGED_PROFILE_WEIGHTS)
    )

    store = Store(spark, str(tmp_path))
    assert store.version == 2
    assert_results_equal(store.read("profiles"), run_sql(data_dir, REBUILT_PROFILES))


def test_retraining_recovers_from_failure_and_accumulates_changes(
    spark, data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    with stopping("before", label="after"), pytest.raises(Stopped):
        maintenance.als_retrain_after_changes(spark, data_dir, output_dir=model_dir)
    assert Store(spark, model_dir).notes["label"] == "before"
    initial_model = FactorModel.load(Store(spark, model_dir))

    for batch_dir in split_feed_in_half(
        data_dir, tmp_path, "reviews", "review_changes"
    ):
        report = maintenance.als_retrain_after_changes(
            spark, batch_dir, output_dir=model_dir
        ).collect()
    retrained_model = FactorModel.load(Store(spark, model_dir))
    assert set(rows(initial_model.ids.users)) < set(rows(retrained_model.ids.users))
    assert rows(initial_model.ids.restaurants) == rows(retrained_model.ids.restaurants)

    reviews_by_version = {"before": "reviews", "after": UPDATED_REVIEWS}
    assert sorted(row.model_version for row in report) == sorted(reviews_by_version)
    for row in report:
        counts_sql = f"""
            WITH {catalog_ctes()}, {ratings("restaurants", reviews_by_version[row.model_version])},
            training AS (FROM ratings WHERE is_training)
            SELECT count(DISTINCT user_id), count(DISTINCT business_id), count(*), (
                SELECT count(*) FROM ratings WHERE NOT is_training
                    AND user_id IN (SELECT user_id FROM training)
                    AND business_id IN (SELECT business_id FROM training))
            FROM training"""
        assert [row[1:5]] == rows(run_sql(data_dir, counts_sql))
        assert row.rmse < row.mean_rmse
