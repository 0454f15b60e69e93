"""Tests for when multi-block ALS iterates over cached blocks instead of using MLlib."""

import pytest
from forkcast.operators.factorization import RatingMatrix
from forkcast.operators.materialize import materialize
from forkcast.session import configured
from forkcast.settings import BLOCK_RATINGS, SHUFFLED_RATINGS, SLICE_ROWS, AlsSettings
from tests.support import rows

GRID = [AlsSettings(2, 0.5, 5, blocks=2), AlsSettings(12, 0.1, 2, blocks=2)]
LARGE_SCALE_CONF = {SHUFFLED_RATINGS.key: 100, BLOCK_RATINGS.key: 100}


def test_falls_back_to_mllib_for_many_blocks_or_implicit_feedback(spark):
    ratings = spark.range(500).selectExpr("id % 37 user", "id % 23 item", "1 rating")
    with configured(spark, LARGE_SCALE_CONF):
        matrix = RatingMatrix(ratings)
        assert matrix.iterates_in_cache(AlsSettings())
        assert not matrix.iterates_in_cache(AlsSettings(confidence=5.0))
    with configured(spark, {**LARGE_SCALE_CONF, BLOCK_RATINGS.key: 10}):
        assert not RatingMatrix(ratings).iterates_in_cache(AlsSettings())
