"""Tests for batched ALS fits: small trials share one shuffle, and large trials use a few blocks."""

import pytest
from forkcast.operators.factorization import block_count
from forkcast.operators.materialize import materialize
from forkcast.settings import AlsSettings
from tests.support import rows

GRID = [AlsSettings(2, 0.5, 3, blocks=2), AlsSettings(12, 0.1, 4, blocks=2)]


@pytest.mark.parametrize("parts", [1, 4, 5, 12])
def test_block_count_grows_only_when_block_size_limit_is_exceeded(parts):
    small_count, large_count, huge_count = (
        block_count(n * 10**6, parts, 5 * 10**6) for n in (1, 30, 1000)
    )
    assert small_count == large_count and huge_count >= 200
    assert large_count % parts == huge_count % parts == 0
