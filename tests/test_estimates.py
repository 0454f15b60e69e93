"""Accuracy tests for sketches, approximate top-k search, clustering and regression."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest

from forkcast.plans import content, evaluation, similarity, supervised
from forkcast.plans.shared_sql import (
    CONTENT_CTES,
    LEADING_WHITESPACE_PATTERN,
    hash_bucket_sql,
)
from forkcast.session import configured
from forkcast.settings import SEARCH_CELL_ROWS
from forkcast.sources.store import Store
from tests.odd_rows import make_business, make_review
from tests.support import add_file, rmse, run_sql, run_sql_to_pandas, write_rows


@pytest.fixture(scope="module")
def ratings(data_dir):
    is_new = f"{hash_bucket_sql('42', 'business_id')} % 100 >= 80 AS is_new"
    return run_sql_to_pandas(
        data_dir, f"WITH {CONTENT_CTES} SELECT *, {is_new} FROM ratings"
    )


@pytest.fixture(scope="module")
def tastes(data_dir):
    """Return L2-normalized profiles, with one row per user and one column per label."""
    sql = "SELECT *, weight / user_norm AS share FROM profiles JOIN user_norms USING (user_id)"
    weights = run_sql_to_pandas(
        data_dir, f"WITH {CONTENT_CTES} SELECT user_id, category, share FROM ({sql})"
    )
    return weights.pivot(index="user_id", columns="category", values="share").fillna(0)


@pytest.fixture
def small_cells(spark):
    """Partition the sample into many search cells to simulate a large catalog."""
    with configured(spark, {SEARCH_CELL_ROWS.key: 4}):
        yield


def with_stars_flipped(data_dir, output_dir, condition):
    """Copy businesses and reviews, inverting the valid ratings that match ``condition``."""
    shutil.copytree(f"{data_dir}/businesses.parquet", output_dir / "businesses.parquet")
    stars_expr = f"if({condition} AND stars BETWEEN 1 AND 5, 6 - stars, stars) AS stars"
    add_file(
        output_dir,
        "reviews",
        run_sql(data_dir, f"SELECT * REPLACE ({stars_expr}) FROM reviews"),
    )
    return str(output_dir)


def index_by_review_id(df):
    return df.toPandas().set_index("review_id").sort_index()


def test_category_reach_is_within_five_percent(spark, data_dir):
    sql = f"""
        WITH labels AS (
            SELECT DISTINCT city, business_id, regexp_replace(piece, '{LEADING_WHITESPACE_PATTERN}', '') category
            FROM (SELECT *, unnest(string_split(categories, ',')) AS piece FROM businesses))
        SELECT city, category, count(*) AS n_rows, count(DISTINCT user_id) AS exact
        FROM labels JOIN reviews USING (business_id)
        WHERE city IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
    actual = similarity.approx_category_reach(spark, data_dir).toPandas()
    joined = actual.merge(run_sql_to_pandas(data_dir, sql), how="outer", validate="1:1")
    assert ((joined.n_users - joined.exact).abs() <= 0.05 * joined.exact).all()


def test_high_cardinality_reach_is_accurate_and_ignores_duplicates(spark, tmp_path):
    write_rows(
        tmp_path,
        "businesses",
        [make_business(str(business_id), "Pizza") for business_id in range(3)],
    )
    estimates = set()
    for users in (range(80_000), range(79_999, 0, -2)):
        reviews = [
            make_review(str(user), str(index % 3), 4)
            for index, user in enumerate(users)
        ]
        write_rows(tmp_path, "reviews", reviews)
        estimates.add(
            similarity.approx_category_reach(spark, str(tmp_path)).first().n_users
        )
    assert list(estimates) == [pytest.approx(80_000, rel=0.05)]


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    errors = run_sql_to_pandas(
        data_dir, f"WITH {CONTENT_CTES} SELECT rating, abs(error) AS error FROM scored"
    )
    actual = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len({(row.rating, row.pct) for row in actual}) == len(actual) == 25
    for rating, pct, n, estimate in actual:
        exact = np.sort(errors.error[errors.rating == rating])
        min_rank = math.floor(n * (pct - 0.5) / 100)
        max_rank = math.ceil(n * (pct + 0.5) / 100)
        assert n == len(exact)
        assert (
            exact[max(min_rank, 1) - 1] - 1e-9
            <= estimate
            <= exact[min(max_rank, n) - 1] + 1e-9
        )


def test_approx_recommendations_have_exact_scores_and_meet_tolerance(
    spark, data_dir, small_cells
):
    actual = content.approx_content_recommend(spark, data_dir).toPandas()
    ranked = run_sql_to_pandas(data_dir, f"WITH {CONTENT_CTES} FROM lists")
    exact_top_k = ranked[ranked["rank"] <= 10].groupby("user_id").prediction
    join_keys = ["user_id", "business_id"]
    joined = actual.merge(ranked, on=join_keys, suffixes=("", "_true"), validate="1:1")
    assert joined.groupby("user_id").size().equals(exact_top_k.size().rename(None))
    assert joined.prediction.to_numpy() == pytest.approx(
        joined.prediction_true.to_numpy()
    )
    assert (joined.prediction >= joined.user_id.map(exact_top_k.min()) - 0.010001).all()
    assert (joined.rank_true > 10).any()


def test_similar_users_are_within_tolerance(spark, data_dir, tastes, small_cells):
    actual = similarity.approx_similar_users(spark, data_dir).toPandas()
    cosines = (tastes @ tastes.T).to_numpy() - 9 * np.eye(len(tastes))
    user_idx, neighbor_idx = (
        tastes.index.get_indexer(actual[name]) for name in ("user_id", "similar_id")
    )
    assert len(actual) == np.minimum((cosines > 1e-9).sum(axis=1), 5).sum()
    assert actual.similarity.to_numpy() == pytest.approx(
        cosines[user_idx, neighbor_idx]
    )
    assert (actual.similarity >= np.sort(cosines)[user_idx, -5] - 0.010001).all()


def test_segments_are_compact_and_stored_profiles_match_centroids(
    spark, data_dir, tastes, tmp_path
):
    actual = similarity.taste_segments(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    actual = actual.set_index("user_id").loc[tastes.index]
    centroids = tastes.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        tastes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == list(range(8))
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.distance**2).sum() < 0.85 * tastes.var(ddof=0).sum() * len(tastes)

    for segment, n_users, profile in (
        Store(spark, str(tmp_path)).read("segments").collect()
    ):
        assert n_users == (actual.segment == segment).sum()
        stored_centroid = pd.Series(profile).reindex(centroids.columns, fill_value=0)
        assert stored_centroid.to_numpy() == pytest.approx(
            centroids.loc[segment].to_numpy()
        )


def test_like_probability_beats_baseline_without_label_leakage(
    spark, data_dir, ratings, tmp_path
):
    actual = index_by_review_id(supervised.like_probability(spark, data_dir))
    held_out = (
        ratings[~ratings.is_training]
        .drop_duplicates()
        .set_index("review_id")
        .sort_index()
    )
    assert actual.liked.equals(held_out.rating > 2)
    assert actual.probability.between(0, 1).all()
    assert (actual.groupby(["user_id", "business_id"]).probability.nunique() == 1).all()

    positive_scores = actual.probability[actual.liked]
    negative_scores = actual.probability[~actual.liked]
    assert (
        positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()
    ).mean() >= 0.75
    base_rate = (ratings.rating[ratings.is_training] > 2).mean()
    assert rmse(actual.probability - actual.liked) < rmse(base_rate - actual.liked)

    flipped_dir = with_stars_flipped(
        data_dir, tmp_path, f"{hash_bucket_sql('42')} % 100 >= 80"
    )
    flipped_result = index_by_review_id(supervised.like_probability(spark, flipped_dir))
    assert flipped_result.probability.to_numpy() == pytest.approx(
        actual.probability.to_numpy()
    )


def test_cold_start_predictions_beat_baseline_without_label_leakage(
    spark, data_dir, ratings, tmp_path
):
    actual = index_by_review_id(supervised.new_restaurant_predictions(spark, data_dir))
    cold_start_ratings = (
        ratings[ratings.is_new].drop_duplicates().set_index("review_id").sort_index()
    )
    assert actual.rating.equals(cold_start_ratings.rating)
    assert actual.prediction.between(1, 5).all()
    mean_rating = ratings.rating[~ratings.is_new].mean()
    assert rmse(actual.prediction - actual.rating) < rmse(mean_rating - actual.rating)

    flipped_dir = with_stars_flipped(
        data_dir, tmp_path, f"{hash_bucket_sql('42', 'business_id')} % 100 >= 80"
    )
    flipped_result = index_by_review_id(
        supervised.new_restaurant_predictions(spark, flipped_dir)
    )
    assert flipped_result.prediction.to_numpy() == pytest.approx(
        actual.prediction.to_numpy()
    )
