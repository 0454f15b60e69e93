"""Tests comparing an ALS half-step with solving each ID's normal equations individually."""

from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest

from forkcast.operators.arrays import chunk_batches, matrix_column
from forkcast.operators.factorization import _NormalEquationSolver
from forkcast.settings import AlsSettings


@pytest.mark.parametrize(("batch_rows", "most_calls"), [(4, 600), (1000, 60)])
def test_solver_is_vectorized_across_ids_in_batch(spark, batch_rows, most_calls):
    rng = np.random.default_rng(0)
    ids = np.repeat(np.arange(600, dtype=np.int32), rng.integers(1, 10, 600))
    fixed_factors = rng.normal(size=(len(ids), 5)).astype(np.float32)
    ratings = rng.integers(1, 6, len(ids)).astype(np.float32)
    columns = {
        "slice": ids,
        "id": ids,
        "rating": ratings,
        "factors": matrix_column(fixed_factors),
    }
    batches = chunk_batches([pa.record_batch(columns)], most=batch_rows)
    mock_df = Mock(mapInArrow=lambda func, _: pa.Table.from_batches(func(batches)))

    with patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy:
        actual = (
            _NormalEquationSolver(AlsSettings(5, 0.5), 0.0)
            .reduce_slices(mock_df)
            .sort_by("id")
        )

    assert solve_spy.call_count <= most_calls
    assert actual["id"].to_pylist() == list(range(600))
    for entity_id, vector in enumerate(actual["factors"].to_pylist()):
        x = fixed_factors[ids == entity_id].astype(float)
        y = ratings[ids == entity_id]
        expected = np.linalg.solve(x.T @ x + 0.5 * len(x) * np.eye(5), x.T @ y)
        assert vector == pytest.approx(expected, abs=1e-6)
