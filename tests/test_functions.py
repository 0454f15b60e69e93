"""Tests for column expressions."""

import hashlib

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col

from forkcast.functions.labels import split_labels, extract_category_labels
from forkcast.functions.metrics import ranking_order, error_metrics, snap_to_zero
from forkcast.functions.ratings import cosine_to_rating
from forkcast.functions.splits import assign_fold, in_training_split
from forkcast.functions.vectors import sparse_dot, to_dense
from forkcast.operators.literals import literal_rows


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression for each value of a column named x."""

    def evaluate_expression(expression, data_type, values):
        df = literal_rows(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_split_labels_strips_only_leading_whitespace(evaluate):
    texts = ["A, B ,b,,A", " \tA,\N{NO-BREAK SPACE}\N{EM SPACE}B, ", "", ","]
    expected = [[label.lstrip() for label in text.split(",")] for text in texts]
    assert evaluate(split_labels("x"), "string", [*texts, None]) == [*expected, None]


def test_category_labels_exclude_only_exact_anchor_matches(evaluate):
    texts = ["Bars, Pizza, Pizza", "Wine Bars, Bars ", "Bars"]
    expected = [["Pizza"], ["Wine Bars", "Bars "], []]
    assert evaluate(extract_category_labels("x", "Bars"), "string", texts) == expected


def test_splits_and_folds_are_assigned_by_md5_of_key(evaluate):
    keys = ["", "é", *map(str, range(200))]

    def hash_bucket(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)

    expected_is_training = [hash_bucket(f"42:{key}") % 100 < 80 for key in keys]
    assert evaluate(in_training_split("x"), "string", keys) == expected_is_training
    assert evaluate(assign_fold("x"), "string", keys) == [
        hash_bucket(f"fold:{key}") % 5 for key in keys
    ]


def test_cosine_is_scaled_and_clamped_to_rating_range(evaluate):
    cosines = [-1.0, 0.0, 0.25, 1 + 1e-15, None]
    assert evaluate(cosine_to_rating(col("x")), "double", cosines) == [
        1,
        3,
        3.5,
        5,
        None,
    ]


def test_floating_point_noise_snaps_to_zero(evaluate):
    assert evaluate(snap_to_zero(col("x")), "double", [-1e-12, 1e-6, None]) == [
        0,
        1e-6,
        None,
    ]


def test_sparse_dot_is_zero_for_disjoint_labels(evaluate):
    vectors = [{"a": 3.0, "c": 9.0}, {"c": 9.0}, None]
    product = sparse_dot("map('a', 2D, 'b', 5D)", "x")
    assert evaluate(product, "map<string, double>", vectors) == [6, 0, None]


def test_dense_vectors_are_filled_with_zeros(evaluate):
    dense = evaluate(to_dense("x", 3), "map<int, int>", [{1: 7}, {0: 1, 2: 3}, {}])
    assert dense == [[0, 7, 0], [1, 0, 3], [0, 0, 0]]


def test_ranking_rounds_to_six_decimals_and_breaks_ties_by_id(spark):
    scores = [("c", 2.0000004), ("a", 1.9999996), ("b", 2.0), ("d", 2.0000006)]
    df = literal_rows(spark, scores, "id string, score double")
    ordered = df.orderBy(ranking_order("score", "id"))
    assert [row.id for row in ordered.collect()] == ["d", "a", "b", "c"]


def test_error_metrics_match_mllib(spark):
    predictions = spark.range(50).selectExpr(
        "id % 5 + 1 AS rating", "sin(id) + 3 AS prediction"
    )
    summary = predictions.agg(*error_metrics()).first()
    for metric in ("rmse", "mae"):
        evaluator = RegressionEvaluator(labelCol="rating", metricName=metric)
        assert summary[metric] == pytest.approx(evaluator.evaluate(predictions))
