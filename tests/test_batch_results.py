"""Every exact batch query against its brute-force SQL, on the sample tables plus odd rows."""

import inspect
from functools import cache

import pytest

from forkcast.plans import content, features, maintenance, preparation, quality
from forkcast.plans.shared_sql import apply_changes_sql
from forkcast.sources.store import Store
from tests.exact_queries import BATCH_QUERIES
from tests.support import assert_rows_equal, assert_results_equal, rows, run_sql


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """Runs a query at most once, and gives its result and its stored tables."""

    @cache
    def once(query):
        folder = str(tmp_path_factory.mktemp(query.__name__))
        stores = "output_dir" in inspect.signature(query).parameters
        result = query(spark, data_dir, **({"output_dir": folder} if stores else {}))
        return result.toArrow(), Store(spark, folder)

    return once


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_result_matches_sql(run, data_dir, query):
    result, _ = run(query)
    assert len(result) > 0
    assert_results_equal(result, run_sql(data_dir, BATCH_QUERIES[query]))


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_als_ratings,
        quality.validate_reviews,
        content.content_holdout_predictions,
        maintenance.refresh_profiles_after_changes,
    ],
)
def test_the_strategies_for_large_tables_agree(spark, data_dir, cluster_scale, query):
    assert_results_equal(
        query(spark, data_dir), run_sql(data_dir, BATCH_QUERIES[query])
    )


@pytest.mark.parametrize(
    "query", [preparation.prepare_als_ratings, preparation.prepare_content_ratings]
)
def test_stored_id_maps_decode_the_stored_ratings(run, query):
    result, store = run(query)
    decoded = (
        store.read("ratings")
        .drop("user_id", "business_id")
        .join(store.read("user_index"), "user_idx")
        .join(store.read("restaurant_index"), "business_idx")
    )
    assert_results_equal(decoded.select(result.column_names), result)


def test_the_splits_are_stored_apart(run):
    _, store = run(preparation.train_test_split)
    for side in ("train", "test"):
        assert rows(store.read(side).select("split").distinct()) == [(side,)]


def test_every_review_is_either_clean_or_quarantined(run, data_dir):
    _, store = run(quality.validate_reviews)
    quarantine = store.read("quarantine")
    everything = store.read("clean").union(quarantine.drop("rules"))
    assert_results_equal(everything, run_sql(data_dir, "FROM reviews"))
    assert_rows_equal(
        quarantine.where("user_id = 'stray' OR isnan(stars)").select(
            "business_id", "rules"
        ),
        [
            (None, ["null_business"]),
            ("unlisted", ["unknown_business"]),
            ("twin", ["stars_out_of_range"]),
        ],
    )


def test_the_stored_vocabulary_names_the_flags(run):
    result, store = run(features.category_multi_hot)
    flags = next(
        row["flags"] for row in result.to_pylist() if row["business_id"] == "spaces"
    )
    held = {
        label for label, position in rows(store.read("vocabulary")) if flags[position]
    }
    assert held == {"Takeaway", "Takeaway ", "takeaway", ""}


def test_contributions_add_up_to_the_prediction(run):
    explained = run(content.explain_recommendations)[0].to_pandas()
    lists = run(content.content_recommend_all_users)[0].to_pandas()
    pair = ["user_id", "business_id"]
    totals = 3 + explained.groupby(pair).contribution.sum()
    assert totals.to_dict() == pytest.approx(lists.set_index(pair).prediction.to_dict())


@pytest.mark.parametrize(
    ("query", "table", "feed", "key"),
    [
        (maintenance.merge_review_changes, "reviews", "review_changes", "review_id"),
        (
            maintenance.merge_business_changes,
            "businesses",
            "business_changes",
            "business_id",
        ),
    ],
)
def test_merged_tables_keep_every_column(run, data_dir, query, table, feed, key):
    _, store = run(query)
    expected = run_sql(
        data_dir, f"SELECT DISTINCT * FROM {apply_changes_sql(table, feed, key)}"
    )
    assert_results_equal(store.read(table), expected)


def test_the_stored_label_weights_are_the_new_ones(run):
    drift, store = run(maintenance.refresh_category_idf)
    current = [
        row for row in rows(drift.select(["category", "new_df", "new_idf"])) if row[1]
    ]
    assert_rows_equal(
        store.read("category_idf").select("category", "df", "idf"), current
    )


def test_wide_matrices_hold_the_long_tables(run):
    wide, store = run(features.export_wide_matrices)
    label_of = {name: label for label, name in rows(store.read("label_columns"))}
    assert set(wide.column_names) == {"matrix", "id", *label_of}
    assert {"a.b `c`", "(empty)", "id (2)", "Takeaway", "takeaway (2)"} <= set(label_of)

    def cells(matrix):
        chosen = [row for row in wide.to_pylist() if row["matrix"] == matrix]
        return [
            (r["id"], label, r[n])
            for r in chosen
            for n, label in label_of.items()
            if r[n]
        ]

    vectors = run(features.weighted_restaurant_vectors)[0]
    assert_rows_equal(vectors.drop_columns("idf_weight"), cells("restaurant_unit"))
    assert_rows_equal(vectors.drop_columns("unit_weight"), cells("restaurant_idf"))
    assert_rows_equal(run(features.user_taste_profiles)[0], cells("user_profile"))


def test_a_large_vocabulary_continues_in_more_tables(
    spark, run, data_dir, tmp_path, monkeypatch
):
    whole, _ = run(features.export_wide_matrices)
    monkeypatch.setattr(features, "LABELS_PER_TABLE", whole.num_columns // 2)
    assert_results_equal(
        features.export_wide_matrices(spark, data_dir, output_dir=str(tmp_path)), whole
    )
    assert "user_profiles_2" in Store(spark, str(tmp_path)).tables
