"""Tests that queries return correct results under repeated executor loss."""

import pytest

from forkcast.plans import (
    content,
    evaluation,
    graph,
    maintenance,
    preparation,
    similarity,
)
from tests.exact_queries import BATCH_QUERIES
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    losing_executors,
    rows,
    run_sql,
)

pytestmark = pytest.mark.exhaustive


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_als_ratings,
        content.content_recommend_all_users,
        similarity.similar_restaurants_by_fans,
        graph.rating_graph_components,
        graph.bias_baseline,
        maintenance.refresh_profiles_after_changes,
    ],
)
def test_exact_queries_recover_from_executor_loss(
    spark, data_dir, cluster_scale, query
):
    with losing_executors(spark, every_seconds=1):
        result = query(spark, data_dir).toArrow()
    assert_results_equal(result, run_sql(data_dir, BATCH_QUERIES[query]))


def test_als_recovers_from_executor_loss(spark, data_dir):
    expected = rows(evaluation.als_evaluate(spark, data_dir))
    with losing_executors(spark, every_seconds=3):
        assert_rows_equal(
            evaluation.als_evaluate(spark, data_dir), expected, within=1e-6
        )
