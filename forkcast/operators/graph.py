"""Iterative graph algorithms on edge DataFrames.

Neighbours are only reduced with aggregates that support map-side partial aggregation, and joined
through :mod:`forkcast.operators.joins`, so arbitrarily skewed node degrees are supported.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forkcast.operators.joins import lookup_join, repeated_lookup
from forkcast.operators.materialize import materialize, get_table_size

_CONTRACTIONS_PER_DRAW = 4
_PEELS_BEFORE_SHORTCUT = 8
_SWEEPS_PER_CHECKPOINT = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the edges ``(a, b)`` with its component's root: ``(node, root)``.

    Uses randomised contraction: each node merges into the first of itself and its neighbours in a
    pseudo-random order. Each step shrinks the graph by a constant factor, so even a long chain
    takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    root_mappings = []
    for step in count():
        seed, seed_step = divmod(step, _CONTRACTIONS_PER_DRAW)
        min_hash = f"min(least((xxhash64({seed}, a), a AS node), (xxhash64({seed}, b), b AS node)))"
        root_mapping = (
            _symmetrize_edges(edges).groupBy("a").agg(expr(f"{min_hash}.node AS root"))
        )
        root_mappings.append(materialize(root_mapping.withColumnRenamed("a", "node")))
        edges = materialize(
            _contract_edges(edges, root_mappings[-1]),
            as_table=seed_step == _CONTRACTIONS_PER_DRAW - 1,
        )
        if not get_table_size(edges).rows:
            break

    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        members = root_mapping.selectExpr("node AS member", "root AS node")
        roots = lookup_join(members, roots, ["node"], "left")
        roots = roots.selectExpr("member AS node", "coalesce(root, node) AS root")
    return roots


def find_k_core_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the nodes in the weighted k-core of the edges ``(a, b, weight)``.

    Repeatedly removes nodes with a weighted degree below ``min_degree`` and lowers their
    neighbours' degrees until all remaining nodes meet it. Only the degrees are rewritten; the edges
    are materialized once.
    """
    adjacency = materialize(
        _symmetrize_edges(edges).selectExpr("a AS node", "b AS neighbour", "weight")
    )
    degrees = materialize(adjacency.groupBy("node").agg(F.sum("weight").alias("total")))
    for step in count(1):
        removed = materialize(degrees.filter(f"total < {min_degree}").select("node"))
        if not get_table_size(removed).rows:
            break
        remaining = degrees.filter(f"total >= {min_degree}")
        if step % _PEELS_BEFORE_SHORTCUT == 0:
            removed = materialize(
                _cascade_removals(removed, adjacency, degrees, min_degree)
            )
            remaining = remaining.join(removed, "node", "anti")
        decrements = (
            lookup_join(adjacency, removed, ["node"], "semi")
            .groupBy(col("neighbour").alias("node"))
            .agg(F.sum("weight").alias("lost"))
        )
        joined = remaining.join(decrements, "node", "left")
        degrees = materialize(
            joined.selectExpr("node", "total - coalesce(lost, 0) AS total")
        )
    return degrees.select("node")


def propagate_bipartite(
    forward_edges: DataFrame, backward_edges: DataFrame, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Run alternating message passing on a bipartite graph.

    Both DataFrames hold edges ``(source, target, offset, gain)``. A pass sets each target to the
    sum of ``offset + gain * source_value`` over its incoming edges, and values start at 0. One
    sweep is a forward pass followed by a backward pass.

    Returns:
        The ``(node, value)`` results of the last forward pass and the last backward pass.
    """
    with (
        repeated_lookup(forward_edges, "source") as join_forward,
        repeated_lookup(backward_edges, "source") as join_backward,
    ):
        left_values = forward_edges.selectExpr("source", "0D AS value").limit(0)
        for sweep in range(1, sweeps):
            left_values = _aggregate_messages(
                join_backward(_aggregate_messages(join_forward(left_values)))
            )
            if sweep % _SWEEPS_PER_CHECKPOINT == 0:
                left_values = materialize(left_values)
        right_values = materialize(_aggregate_messages(join_forward(left_values)))
        left_values = materialize(_aggregate_messages(join_backward(right_values)))
    return right_values.toDF("node", "value"), left_values.toDF("node", "value")


def _aggregate_messages(edges_with_values: DataFrame) -> DataFrame:
    """Sum messages per target, renaming ``target`` to ``source`` for the next pass."""
    total = expr("sum(offset + gain * coalesce(value, 0))")
    return edges_with_values.groupBy("target").agg(total).toDF("source", "value")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_columns)


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their roots, dropping self-loops and duplicate edges."""
    a_mapped = lookup_join(edges.selectExpr("a AS node", "b"), root_mapping, ["node"])
    both_mapped = lookup_join(
        a_mapped.selectExpr("root AS a", "b AS node"),
        root_mapping,
        ["node"],
        costly=True,
    )
    contracted = both_mapped.filter("a <> root")
    return contracted.selectExpr(
        "least(a, root) AS a", "greatest(a, root) AS b"
    ).distinct()


def _cascade_removals(
    removed: DataFrame, adjacency: DataFrame, degrees: DataFrame, min_degree: int
) -> DataFrame:
    """Return the removed nodes plus all nodes reachable from them through critical edges.

    An edge is critical if both endpoints would fall below ``min_degree`` without it. A chain of
    such edges would otherwise be removed at one node per iteration.
    """
    required_edges = lookup_join(adjacency, degrees, ["node"]).filter(
        f"total - weight < {min_degree}"
    )
    critical_edges = required_edges.selectExpr("node AS a", "neighbour AS b").intersect(
        required_edges.select("neighbour", "node")
    )
    components = materialize(find_connected_components(critical_edges))
    affected_roots = components.join(removed, "node", "semi").select("root").distinct()
    affected_nodes = lookup_join(components, affected_roots, ["root"], "semi").select(
        "node"
    )
    return removed.union(affected_nodes).distinct()
