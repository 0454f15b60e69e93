"""Tests for graph operators on topologies where single-hop iteration converges slowly."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from forkcast.operators import graph
from forkcast.operators.literals import literal_rows
from tests.support import assert_rows_equal, rows

EDGE_SCHEMA = "a int, b int, weight long"


@pytest.fixture
def checkpoints():
    """Count how often the graph operators materialize an intermediate result."""
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        yield materialize_spy


def reference_k_core(edges, min_degree):
    while True:
        degrees = Counter()
        for a, b, weight in edges:
            degrees.update({a: weight, b: weight})
        remaining_edges = [
            edge
            for edge in edges
            if min(degrees[edge[0]], degrees[edge[1]]) >= min_degree
        ]
        if remaining_edges == edges:
            return [(node,) for node in degrees]
        edges = remaining_edges


def test_connected_components_converge_quickly_on_long_chain(spark, checkpoints):
    chain = [(node, node + 1, 1) for node in range(1000)]
    star = [(5000, node, 1) for node in range(5001, 5500)]
    edges = literal_rows(spark, [*chain, *star, (-1, -2, 1), (-3, -3, 1)], EDGE_SCHEMA)
    components = {}
    for node, root in rows(graph.find_connected_components(edges)):
        components.setdefault(root, set()).add(node)
    expected = [{-3}, {-2, -1}, set(range(1001)), set(range(5000, 5500))]
    assert sorted(components.values(), key=min) == expected
    assert checkpoints.call_count < 60


def test_k_core_converges_quickly_on_cascading_removals(spark, checkpoints):
    chain = [(node, node + 1, 2 + node % 2) for node in range(120)]
    cycle = [(1000 + node, 1000 + (node + 1) % 6, 3) for node in range(6)]
    edges = [*chain, (120, 121, 5), *cycle]
    assert_rows_equal(
        graph.find_k_core_nodes(literal_rows(spark, edges, EDGE_SCHEMA), 5),
        reference_k_core(edges, 5),
    )
    assert checkpoints.call_count < 70


def test_k_core_matches_reference_on_random_graph(spark, cluster_scale):
    rng = random.Random(3)
    pairs = {(rng.randrange(60), -1 - int(40 * rng.random() ** 2)) for _ in range(300)}
    edges = [(a, b, rng.choice([1, 1, 2])) for a, b in sorted(pairs)]
    expected = reference_k_core(edges, 5)
    assert 0 < len(expected) < 90
    assert_rows_equal(
        graph.find_k_core_nodes(literal_rows(spark, edges, EDGE_SCHEMA), 5), expected
    )
