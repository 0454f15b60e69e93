"""Tests that preparing and fitting models for all cities avoids unnecessary rating shuffles."""

from unittest.mock import patch

from forkcast.models import collaborative
from forkcast.operators.materialize import get_table_size
from forkcast.plans.inputs import read_rating_set
from forkcast.session import configured
from forkcast.settings import BROADCAST_BYTES, ALL_CITIES_MARKET, AlsSettings
from tests.support import assert_results_equal, physical_plan, count_shuffle_rows


def test_preparing_all_cities_shuffles_counts_but_not_ratings(spark, data_dir):
    def prepare():
        return read_rating_set(spark, data_dir, ALL_CITIES_MARKET)

    data = prepare()
    assert (
        data.users.count()
        <= count_shuffle_rows(spark, prepare)
        < data.all_ratings.count()
    )


def test_inactive_users_do_not_force_shuffle_of_training_ratings(spark, data_dir):
    data = read_rating_set(spark, data_dir, ALL_CITIES_MARKET)
    settings = AlsSettings(2, 0.5, 1)
    expected = collaborative.fit_factors(data, settings)
    broadcast_conf = {
        BROADCAST_BYTES.key: get_table_size(expected.ids.users).bytes - 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with (
        configured(spark, broadcast_conf),
        patch.object(
            collaborative, "RatingMatrix", wraps=collaborative.RatingMatrix
        ) as matrix_spy,
    ):
        model = collaborative.fit_factors(data, settings)
        assert "Exchange hashpartitioning" not in physical_plan(
            matrix_spy.call_args.args[0]
        )
    assert_results_equal(model.users, expected.users)
    assert_results_equal(model.restaurants, expected.restaurants)
    assert_results_equal(model.ids.users, expected.ids.users)
