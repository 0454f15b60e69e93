"""Tests that backtesting does not reshuffle each rating for every later quarter."""

import re
from unittest.mock import patch

from forkcast.models import experiments
from forkcast.models.ratings import prepare_ratings
from forkcast.operators.literals import literal_rows
from forkcast.plans.evaluation import backtest_models
from forkcast.session import configured
from forkcast.settings import SLICE_ROWS, AlsSettings, Market
from tests.support import assert_rows_equal, physical_plan, rows

# Synthetic (user, restaurant, stars, quarter) rows. The "diner" restaurant has no labels.
VISITS = [
    ("a", "sushi", 5, 0),
    ("a", "sushi", 5, 0),
    ("a", "tacos", 1, 1),
    ("a", "tacos", 5, 1),
    ("a", "sushi", 4, 3),
    ("b", "tacos", 1, 0),
    ("b", "diner", 3, 1),
    ("b", "tacos", 1, 2),
    ("b", "tacos", 2, 3),
]


def test_ratings_are_weighted_once_and_replicated_after_joins(
    spark, either_scale, capsys
):
    visits = literal_rows(
        spark, VISITS, "user_id string, business_id string, stars int, q int"
    )
    reviews = visits.selectExpr(
        "*",
        "concat(user_id, business_id, stars, q) AS review_id",
        "make_timestamp(2023, 3 * q + 2, 1, 0, 0, 0) AS date",
    )
    restaurants = visits.select("business_id").distinct()
    labelled = restaurants.filter("business_id <> 'diner'")
    labelled = labelled.selectExpr("*", "array(business_id) AS labels")
    data = prepare_ratings(restaurants, reviews, Market(min_user_ratings=2), ["date"])
    with (
        patch.object(
            experiments, "profile_weights", wraps=experiments.profile_weights
        ) as weights_spy,
        patch.object(experiments, "Trials", wraps=experiments.Trials) as trials_spy,
    ):
        report = experiments.backtest(data, labelled, AlsSettings(2, 0.5, 1))
    metrics = report.selectExpr(
        "quarter(quarter_start)", "n_content", "content_rmse", "n_als"
    )
    assert_rows_equal(
        metrics, [(1, 0, None, 0), (2, 2, 2.0, 0), (3, 0, None, 1), (4, 2, 1.0, 2)]
    )

    training = trials_spy.call_args.args[0]
    assert rows(training.groupBy("trial").count()) == [(1, 2), (2, 6), (3, 7)]
    assert weights_spy.call_args.args[0].count() == 8
    training.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_profiles_shuffle_by_label_only_when_users_are_skewed(spark, data_dir):
    def run_backtest():
        with patch.object(
            experiments, "ContentModel", wraps=experiments.ContentModel
        ) as model_spy:
            report = backtest_models(spark, data_dir, settings=AlsSettings(2, 0.5, 1))
        return report, model_spy.call_args.args[0]

    label_shuffle_pattern = re.compile(r"Exchange hashpartitioning\(.*category")
    report, profiles = run_backtest()
    assert not label_shuffle_pattern.search(physical_plan(profiles))
    assert dict(profiles.dtypes)["taste"] == "map<int,double>"

    with configured(spark, {SLICE_ROWS.key: 25}):
        skewed_report, profiles = run_backtest()
    assert label_shuffle_pattern.search(physical_plan(profiles))
    assert_rows_equal(skewed_report, rows(report))
