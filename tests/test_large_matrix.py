"""Tests for factorizing a single large matrix (e.g. all cities) over cached blocks."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from forkcast.operators.factorization import RatingMatrix
from forkcast.session import configured
from forkcast.settings import BLOCK_RATINGS, SHUFFLED_RATINGS, SLICE_ROWS, AlsSettings
from tests.support import rows


@pytest.mark.parametrize("items, slice_rows", [(23, 10**6), (23, 30), (1, 10**6)])
def test_factorize_matches_mllib_and_uses_it_only_for_initialization(
    spark, items, slice_rows
):
    id_exprs = ("IF(id % 4 = 0, 0, id % 37) user", f"id % {items} item")
    ratings_df = spark.range(900).selectExpr(*id_exprs, "id % 5 + 1 rating")
    model = (
        ALS(rank=3, maxIter=5, regParam=0.1, seed=123).setNumBlocks(2).fit(ratings_df)
    )
    conf = {
        SHUFFLED_RATINGS.key: 300,
        BLOCK_RATINGS.key: 300,
        SLICE_ROWS.key: slice_rows,
    }
    with (
        configured(spark, conf),
        patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as fit_spy,
    ):
        factor_dfs = RatingMatrix(ratings_df).factorize(
            AlsSettings(3, 0.1, 5, 123, blocks=2)
        )
    assert [call.args[0].getMaxIter() for call in fit_spy.call_args_list] == [0]
    for actual, expected in zip(
        factor_dfs, (model.userFactors, model.itemFactors), strict=True
    ):
        actual, expected = (
            np.array([[n, *v] for n, v in rows(df)]) for df in (actual, expected)
        )
        assert actual == pytest.approx(expected, abs=1e-5)
