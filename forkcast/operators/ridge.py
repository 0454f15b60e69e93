"""Many small ridge regressions in a few array operations, for use inside tasks."""

from collections.abc import Iterator

import numpy as np

_MAX_BATCH_VALUES = 2**16


def batch_ratings_by_count(
    owners: np.ndarray, others: np.ndarray, ratings: np.ndarray, factors: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Owners with equally many ratings, a few at a time, with a row of others and ratings each."""
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners)
    starts = np.cumsum(counts) - counts
    for count in np.unique(counts):
        alike = np.flatnonzero(counts == count)
        step = _MAX_BATCH_VALUES // (count * factors) + 1
        for some in np.split(alike, range(step, len(alike), step)):
            entries = order[starts[some, None] + np.arange(count)]
            yield some, others[entries], ratings[entries, None]


def split_rating_batch(
    stack: tuple[np.ndarray, ...], factors: int
) -> Iterator[list[np.ndarray]]:
    """A stack that was made for shorter vectors, a few owners at a time."""
    owners, others, _ = stack
    step = _MAX_BATCH_VALUES // (others.shape[1] * factors) + 1
    for at in range(0, len(owners), step):
        yield [column[at : at + step] for column in stack]


def solve_ridge(
    fixed: np.ndarray, others: np.ndarray, wanted: np.ndarray, reg: float
) -> np.ndarray:
    """Ridge solutions, from one equation per rating or one per factor, whichever are fewer."""
    count, factors = others.shape[1], fixed.shape[1]
    if count < factors:
        known = fixed.take(others, axis=0).astype(np.float64)
        # The copy avoids the routine for symmetric products, which is slow on tiny matrices.
        weights = np.linalg.solve(
            known @ known.copy().mT + reg * count * np.eye(count), wanted
        )
        return np.einsum("nr,nrf->nf", weights[..., 0], known)
    return np.linalg.solve(*build_normal_equations(fixed, others, wanted, reg))[..., 0]


def build_normal_equations(
    fixed: np.ndarray, others: np.ndarray, wanted: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Both sides of each owner's equations, which add up over any split of its ratings."""
    count, factors = others.shape[1], fixed.shape[1]
    left = reg * count * np.eye(factors)
    right = 0
    step = _MAX_BATCH_VALUES // factors + 1
    for at in range(0, count, step):
        known = fixed.take(others[:, at : at + step], axis=0).astype(np.float64)
        left = left + known.mT @ known
        right = right + known.mT @ wanted[:, at : at + step]
    return left, right
