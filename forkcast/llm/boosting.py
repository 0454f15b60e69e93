"""Gradient-boosted binary classifier, fitted with aggregations and applied as a SQL expression.

Trees are grown level-wise on the logistic loss, using the second-order gain of Chen and Guestrin
(2016). At each level, Spark sums the gradients per node, feature and bin, and only that histogram
is collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, percentile, size

from forkcast.operators.materialize import materialize, get_table_size

_ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization.

    Attributes:
        trees: Number of trees.
        depth: Maximum tree depth.
        bins: Number of quantiles per feature to use as split candidates.
        learning_rate: Shrinkage factor applied to each Newton step.
        penalty: L2 regularization on leaf values.
        min_gain: Loss reduction that a split must exceed.
    """

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 0.1


class Split(NamedTuple):
    """A split that sends rows left if their bin for feature index ``feature`` is <= ``bin``."""

    feature: int
    bin: int


@dataclass
class Tree:
    """A binary tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(
        self,
        split_sql: Callable[[Split], str],
        leaf_sql: Callable[[int], str],
        node: int = 1,
    ) -> str:
        """Build SQL that traverses the tree, using ``leaf_sql(node)`` as each leaf's result."""
        if node not in self.splits:
            return leaf_sql(node)
        left, right = (
            self.sql(split_sql, leaf_sql, 2 * node + side) for side in range(2)
        )
        return f"IF({split_sql(self.splits[node])}, {left}, {right})"

    def value_sql(self, split_sql: Callable[[Split], str]) -> str:
        """Build SQL for the tree's contribution to a row's log odds."""
        return self.sql(split_sql, lambda node: f"{self.values[node]}D")


@dataclass(frozen=True)
class Ensemble:
    """Fitted trees with their base log odds and each feature's upper bin edges."""

    bin_ends: Mapping[str, Sequence[float]]
    base: float
    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Compute the positive-class probability from the feature columns."""
        features = list(self.bin_ends.items())

        def split_sql(split: Split) -> str:
            name, edges = features[split.feature]
            return f"{name} <= {edges[split.bin]}D"

        return expr(_probability_sql(self.base, self.trees, split_sql))


def fit_ensemble(
    examples: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> Ensemble:
    """Fit boosted trees that predict the boolean ``label`` from non-null numeric features.

    For empty or single-class input, the ensemble predicts the smoothed positive rate.
    """
    examples = materialize(examples.select("label", *features))
    quantile_levels = [i / settings.bins for i in range(settings.bins)]
    quantiles = (percentile(name, quantile_levels) for name in features)
    num_positives, *edges = examples.agg(count_if("label"), *quantiles).first()
    bin_edges = {
        name: sorted(set(values or [0.0])) for name, values in zip(features, edges)
    }
    base = log(
        (num_positives + 1) / (get_table_size(examples).rows - num_positives + 1)
    )

    bins = array(*(_bin_index(name, edges) for name, edges in bin_edges.items()))
    weighted = materialize(examples.groupBy("label", bins.alias("bins")).count())
    weighted = weighted.coalesce(
        get_table_size(weighted).rows // _ROWS_PER_PARTITION + 1
    )
    trees = []
    for _ in range(settings.trees):
        scored = weighted.withColumn(
            "p", expr(_probability_sql(base, trees, _bin_split_sql))
        )
        trees.append(_grow_tree(scored, bin_edges, settings))
    return Ensemble(bin_edges, base, trees)


def _grow_tree(
    scored: DataFrame,
    bin_edges: Mapping[str, Sequence[float]],
    settings: BoostingSettings,
) -> Tree:
    def newton_step(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] / (sums[..., 1] + settings.penalty)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] * newton_step(sums) / 2

    valid_bins = np.arange(settings.bins + 1) < [
        [len(edges)] for edges in bin_edges.values()
    ]
    tree, level = Tree(), [1]
    while level and level[0] < 2**settings.depth:
        for node, histogram in _build_histograms(
            scored, tree, level, valid_bins.shape
        ).items():
            left = histogram.cumsum(axis=1)
            total = left[0, -1]
            gains = np.where(
                valid_bins,
                leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total),
                0,
            )
            # Round the gains so that equivalent splits tie regardless of summation order.
            best = Split(
                *map(int, np.unravel_index(gains.round(6).argmax(), gains.shape))
            )
            sums = {node: total}
            if gains[best] > settings.min_gain:
                tree.splits[node] = best
                sums = {2 * node: left[best], 2 * node + 1: total - left[best]}
            tree.values |= {
                n: settings.learning_rate * float(newton_step(s))
                for n, s in sums.items()
            }
        level = [
            2 * node + side
            for node in level
            if node in tree.splits
            for side in range(2)
        ]
    return tree


def _build_histograms(
    scored: DataFrame, tree: Tree, nodes: Sequence[int], shape: tuple[int, int]
) -> dict[int, np.ndarray]:
    """Sum the residuals and Hessians per feature and bin for each node."""
    sums = (
        scored.withColumn("node", expr(tree.sql(_bin_split_sql, str)))
        .filter(col("node").isin(nodes))
        .selectExpr("*", "posexplode(bins) AS (feature, bin)")
        .groupBy("node", "feature", "bin")
        .agg(expr("sum(count * (int(label) - p))"), expr("sum(count * p * (1 - p))"))
    )
    histograms = {node: np.zeros((*shape, 2)) for node in nodes}
    for node, feature_idx, bin_idx, *totals in sums.collect():
        histograms[node][feature_idx, bin_idx] = totals
    return histograms


def _bin_index(feature: str, edges: Sequence[float]) -> Column:
    return size(F.filter(lit(list(edges)), lambda edge: edge < col(feature)))


def _bin_split_sql(split: Split) -> str:
    return f"bins[{split.feature}] <= {split.bin}"


def _probability_sql(
    base: float, trees: Sequence[Tree], split_sql: Callable[[Split], str]
) -> str:
    log_odds = " + ".join([f"{base}D", *(tree.value_sql(split_sql) for tree in trees)])
    return f"1 / (1 + exp(-({log_odds})))"
