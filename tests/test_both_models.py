"""Tests that the content and collaborative models share a single read of the reviews table."""

from unittest.mock import patch

from forkcast.plans import inputs
from forkcast.settings import DEFAULT_MARKET
from tests.support import rows


def test_reviews_are_read_once_and_each_model_gets_its_own_rating_set(
    spark, data_dir, either_scale
):
    with (
        patch.object(inputs, "read_table", side_effect=inputs.read_table) as read_spy,
        patch.object(inputs, "fit_content"),
        patch.object(inputs, "fit_factors"),
    ):
        (_, content_data), (_, als_data) = inputs.fit_both_models(
            spark, data_dir, DEFAULT_MARKET
        )
    assert [call.args[2] for call in read_spy.call_args_list].count("reviews") == 1

    standalone_data = inputs.read_labelled_rating_set(spark, data_dir, DEFAULT_MARKET)
    assert 0 < standalone_data.ratings.count() < als_data.ratings.count()
    for name in ("restaurants", "users", "all_ratings", "ratings"):
        actual = getattr(content_data, name)
        expected = getattr(standalone_data, name)
        assert actual.columns == expected.columns and rows(actual) == rows(expected)
