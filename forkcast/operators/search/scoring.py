"""Scoring functions for query-candidate pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Term:
    """One vector column's score: ``offset + scale * inner product``, clipped to ``[low, high]``.

    The column is an array or a map on both sides. ``scale`` must be positive.
    """

    column: str
    scale: float = 1.0
    offset: float = 0.0
    low: float = -np.inf
    high: float = np.inf

    def apply(self, products: np.ndarray) -> np.ndarray:
        """Scale, offset and clip the given inner products."""
        return np.clip(products * self.scale + self.offset, self.low, self.high)


@dataclass(frozen=True)
class Scoring:
    """Scores a pair as the mean of its terms. A match must score strictly higher than ``above``."""

    terms: tuple[Term, ...]
    above: float = -np.inf

    @property
    def columns(self) -> list[str]:
        """The vector columns required on both queries and candidates."""
        return [term.column for term in self.terms]

    def score(self, term_products: Sequence[np.ndarray]) -> np.ndarray:
        """Compute scores from one array of inner products per term.

        The score is monotonically non-decreasing in each inner product.
        """
        term_scores = [
            term.apply(products) for term, products in zip(self.terms, term_products)
        ]
        return (
            term_scores[0]
            if len(term_scores) == 1
            else sum(term_scores) / len(term_scores)
        )
