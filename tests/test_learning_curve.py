"""Tests for learning curve data movement with single-block and multi-block training subsets."""

from unittest.mock import patch
from forkcast.operators import cached_fits
from forkcast.plans.evaluation import als_learning_curve
from forkcast.session import configured
from forkcast.settings import (
    BLOCK_RATINGS,
    BROADCAST_BYTES,
    SHUFFLED_RATINGS,
    AlsSettings,
)
from tests.support import assert_rows_equal, rows, count_shuffle_rows


def test_additional_reg_params_do_not_reshuffle_ratings(spark, data_dir):
    def measure_shuffle_rows(*reg_params):
        grid = [AlsSettings(2, reg, 1) for reg in reg_params]
        return count_shuffle_rows(
            spark, lambda: als_learning_curve(spark, data_dir, grid=grid)
        )

    one_reg_rows = measure_shuffle_rows(0.5)
    three_reg_rows = measure_shuffle_rows(0.3, 0.4, 0.5)
    assert 10_000 < one_reg_rows <= three_reg_rows < one_reg_rows + 100


def test_large_training_subsets_materialize_predictions_without_ids(spark, data_dir):
    def compute_learning_curve():
        grid = [AlsSettings(2, 0.5, 1, blocks=2)]
        return als_learning_curve(spark, data_dir, grid=grid, training_percents=(80,))

    expected = rows(compute_learning_curve())
    conf = {
        SHUFFLED_RATINGS.key: 1000,
        BLOCK_RATINGS.key: 1500,
        BROADCAST_BYTES.key: -1,
    }
    with (
        configured(spark, conf),
        patch.object(
            cached_fits, "materialize", wraps=cached_fits.materialize
        ) as materialize_spy,
    ):
        assert_rows_equal(compute_learning_curve(), expected, within=1e-6)
    assert materialize_spy.call_args.args[0].columns == [
        "trial",
        "rating",
        "is_training",
        "prediction",
    ]
