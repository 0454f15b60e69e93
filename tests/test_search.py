"""Tests comparing top-k search with a brute-force reference implementation."""

import math
import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from forkcast.operators import cooccurrence
from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize
from forkcast.operators.search import Scoring, Term, kernel, top_matches
from forkcast.operators.search.cells import Cells
from forkcast.operators.search.tiles import TiledMatrix
from forkcast.session import configured
from forkcast.settings import HEAVY_USER_LIKES, SEARCH_CELL_ROWS
from tests.support import assert_rows_equal, rows

SPARSE = Scoring((Term("labels", scale=2, offset=3),))
POSITIVE = Scoring((Term("labels"),), above=0.0)
DENSE = Scoring((Term("factors"),))
BLEND = Scoring((*SPARSE.terms, Term("factors", low=-0.5, high=0.5)))
VECTOR_SCHEMA = "labels map<string, double>, factors array<double>"
ARROW_TYPES = (pa.string(), pa.map_(pa.string(), pa.float64()), pa.list_(pa.float64()))


def make_vectors(rng, count, prefix, vocabulary=12, length=4, twin_share=1 / 3):
    """Generate ``(id, labels, factors)`` rows with signed weights.

    ``twin_share`` is the expected fraction of rows with identical vectors.
    """

    def sample_vector():
        labels = {
            int(vocabulary * rng.random() ** 2) for _ in range(rng.randint(1, length))
        }
        weights = {str(label): rng.uniform(-0.4, 1) for label in sorted(labels)}
        norm = math.hypot(*weights.values())
        return {k: w / norm for k, w in weights.items()}, [
            rng.gauss(0, 1) for _ in range(3)
        ]

    duplicate = sample_vector()
    return [
        (f"{prefix}{n}", *(duplicate if rng.random() < twin_share else sample_vector()))
        for n in range(count)
    ]


def score(scoring, query, candidate):
    dot_products = {
        "labels": sum(w * candidate[1].get(label, 0) for label, w in query[1].items()),
        "factors": math.sumprod(query[2], candidate[2]),
    }
    values = [
        term.offset + term.scale * dot_products[term.column] for term in scoring.terms
    ]
    return sum(min(max(v, t.low), t.high) for v, t in zip(values, scoring.terms)) / len(
        values
    )


def brute_force_top_k(scoring, queries, candidates, k, excluded):
    """Return ``(query, rank, candidate, score)`` rows. ``k`` and ``excluded`` are keyed by query ID."""
    matches = []
    for query in queries:
        scored = [(c[0], score(scoring, query, c)) for c in candidates]
        eligible = [
            s for s in scored if s[1] > scoring.above and s[0] not in excluded[query[0]]
        ]
        eligible.sort(key=lambda entry: (-round(entry[1], 6), entry[0]))
        matches += [
            (query[0], rank, *entry)
            for rank, entry in enumerate(eligible[: k[query[0]]], 1)
        ]
    return matches


def make_edge_case_requests(rng, scoring, queries, candidates):
    """Generate per-query ``k`` values that may exceed the catalog size, and top-match exclusions."""
    k = {query[0]: rng.choice([1, 3, 10, 2**31 - 1]) for query in queries}
    excluded = defaultdict(set)
    exclusion_k = {query[0]: rng.choice([0, 5, 40]) for query in queries}
    for query, _, candidate, _ in brute_force_top_k(
        scoring, queries, candidates, exclusion_k, excluded
    ):
        if rng.random() < 0.8:
            excluded[query].add(candidate)
    excluded[queries[0][0]] = {"unknown", *(candidate[0] for candidate in candidates)}
    return k, excluded


def as_batch(vectors, id_column, **columns):
    arrays = [
        pa.array(values, dtype) for values, dtype in zip(zip(*vectors), ARROW_TYPES)
    ]
    return pa.record_batch(
        {**dict(zip((id_column, "labels", "factors"), arrays)), **columns}
    )


def as_queries(queries, k, excluded, thresholds=None):
    threshold_ids, threshold_scores = zip(
        *(thresholds or [(None, None)] * len(queries))
    )
    return as_batch(
        queries,
        "query",
        k=pa.array([k[query[0]] for query in queries], pa.int32()),
        excluded=pa.array(
            [list(excluded[q[0]]) for q in queries], pa.list_(pa.string())
        ),
        bar=pa.array(threshold_scores, pa.float64()),
        bar_id=pa.array(threshold_ids, pa.string()),
    )


def find_cells_above_threshold(
    spark, scoring, candidates, queries, thresholds, cell_rows
):
    """Return the candidate-to-cell mapping and the cells selected for each query.

    A cell is selected if its upper bound outranks the query's ``(id, score)`` threshold.
    """
    candidates_df = materialize(
        literal_rows(spark, candidates, f"candidate string, {VECTOR_SCHEMA}")
    )
    with configured(spark, {SEARCH_CELL_ROWS.key: cell_rows}):
        cells = Cells.of(candidates_df, [], scoring.columns)
    (directory_page,) = (
        cells.directory().toArrow().sort_by("candidate").combine_chunks().to_batches()
    )
    query_batch = as_queries(queries, defaultdict(int), defaultdict(set), thresholds)
    selected_cells = kernel.choose_cells(
        query_batch, directory_page, scoring, cells.count
    )["chosen"].to_pylist()
    cell_by_candidate = dict(rows(cells.members.select("candidate", "cell")))
    return cell_by_candidate, [
        {entry["cell"] for entry in entries} for entries in selected_cells
    ]


@given(
    draw=st.integers().map(random.Random),
    scoring=st.sampled_from([SPARSE, POSITIVE, DENSE, BLEND]),
    count=st.sampled_from([1, 2, 40, 400]),
    vocabulary=st.sampled_from([1, 12, 2000]),
)
@settings(deadline=None, derandomize=True, max_examples=60)
def test_scan_cell_matches_brute_force(draw, scoring, count, vocabulary):
    candidates = sorted(make_vectors(draw, count, "c", vocabulary))
    queries = make_vectors(draw, 10, "q", vocabulary, length=10)
    k, excluded = make_edge_case_requests(draw, scoring, queries, candidates)
    with patch.object(kernel, "_LABELS_AT_ONCE", 100):
        cell = as_batch(candidates, "candidate")
        actual = pa.table(
            kernel.scan_cell(as_queries(queries, k, excluded), cell, scoring)
        )
    expected = brute_force_top_k(scoring, queries, candidates, k, excluded)
    assert_rows_equal(actual.select(["query", "rank", "candidate", "score"]), expected)


@pytest.mark.parametrize("scoring", [SPARSE, DENSE])
def test_bounds_prune_most_cells_without_losing_top_matches(spark, scoring):
    rng = random.Random(0)
    candidates = make_vectors(rng, 10_000, "c", vocabulary=60)
    queries = make_vectors(rng, 20, "q", vocabulary=60, length=15, twin_share=0)
    top_k = brute_force_top_k(
        scoring, queries, candidates, defaultdict(lambda: 11), defaultdict(set)
    )
    thresholds = [entry[2:] for entry in top_k if entry[1] == 11]
    cell_by_candidate, selected_cells = find_cells_above_threshold(
        spark, scoring, candidates, queries, thresholds, cell_rows=50
    )
    assert all(
        cell_by_candidate[match] in selected_cells[int(q[1:])]
        for q, rank, match, _ in top_k
        if rank <= 10
    )
    assert sum(map(len, selected_cells)) < 0.2 * 200 * len(queries)


def test_top_k_matches_brute_force(spark, either_scale):
    rng = random.Random(1)
    candidates = make_vectors(rng, 400, "c")
    queries = make_vectors(rng, 60, "q", length=8)
    k, excluded = make_edge_case_requests(rng, BLEND, queries, candidates)
    k["q1"] = 0
    excluded_pairs = [
        (query, candidate) for query in excluded for candidate in excluded[query]
    ]
    actual_df = top_matches(
        literal_rows(
            spark,
            [(*q, k[q[0]]) for q in queries],
            f"asker string, {VECTOR_SCHEMA}, n int",
        ),
        literal_rows(spark, candidates, f"item string, {VECTOR_SCHEMA}"),
        ("asker", "item"),
        BLEND,
        "n",
        exclude=literal_rows(spark, excluded_pairs * 2, "asker string, item string"),
    )
    expected = brute_force_top_k(BLEND, queries, candidates, k, excluded)
    assert_rows_equal(actual_df.select("asker", "rank", "item", "score"), expected)


def test_three_pass_search_returns_complete_results(spark):
    rng = random.Random(2)
    candidates = make_vectors(rng, 1500, "c")
    queries = make_vectors(rng, 8, "q")
    k = {query[0]: (5, 1400)[i % 2] for i, query in enumerate(queries)}
    queries_df = literal_rows(
        spark, [(*q, k[q[0]]) for q in queries], f"q string, {VECTOR_SCHEMA}, n int"
    )
    candidates_df = literal_rows(spark, candidates, f"c string, {VECTOR_SCHEMA}")
    with configured(spark, {SEARCH_CELL_ROWS.key: 40}):
        actual_df = top_matches(queries_df, candidates_df, ("q", "c"), DENSE, "n").drop(
            "factors_score"
        )
    assert_rows_equal(
        actual_df, brute_force_top_k(DENSE, queries, candidates, k, defaultdict(set))
    )


@pytest.mark.parametrize("n_queries", [50, 1500], ids=["one_batch", "many_batches"])
def test_top_k_is_independent_of_query_batching(spark, n_queries):
    rng = random.Random(3)
    candidates = make_vectors(rng, 60, "c")
    queries = make_vectors(rng, n_queries, "q")
    queries_df = literal_rows(spark, queries, f"q string, {VECTOR_SCHEMA}")
    candidates_df = literal_rows(spark, candidates, f"c string, {VECTOR_SCHEMA}")
    with configured(spark, {SEARCH_CELL_ROWS.key: 10}):
        actual_df = top_matches(queries_df, candidates_df, ("q", "c"), DENSE, 3).drop(
            "factors_score"
        )
    k = defaultdict(lambda: 3)
    assert_rows_equal(
        actual_df, brute_force_top_k(DENSE, queries, candidates, k, defaultdict(set))
    )


def test_queries_are_shuffled_once_when_candidates_fit_in_one_task(spark):
    rng = random.Random(5)
    candidates = make_vectors(rng, 3000, "c")
    queries = make_vectors(rng, 30, "q", length=8)
    queries_df = literal_rows(spark, queries, f"q string, {VECTOR_SCHEMA}")
    candidates_df = literal_rows(spark, candidates, f"c string, {VECTOR_SCHEMA}")
    cogroup = GroupedData.cogroup
    with patch.object(
        GroupedData, "cogroup", autospec=True, side_effect=cogroup
    ) as cogroup_spy:
        actual_df = top_matches(queries_df, candidates_df, ("q", "c"), SPARSE, 10).drop(
            "labels_score"
        )
    assert cogroup_spy.call_count == 1
    k = defaultdict(lambda: 10)
    assert_rows_equal(
        actual_df, brute_force_top_k(SPARSE, queries, candidates, k, defaultdict(set))
    )


def test_sparse_dot_products_use_few_labels_per_tile():
    vectors = [{"shared": 1.0, f"own {n}": n / 4} for n in range(300)]
    tiles = TiledMatrix(pa.array(vectors, ARROW_TYPES[1]))
    query = pa.array([{"shared": 2.0, "own 40": 1.0, "own 299": -4.0}], ARROW_TYPES[1])
    dot_products = (
        np.vstack(list(tiles.rough_products(tiles.matrix(query)))).ravel().tolist()
    )
    assert dot_products == [{40: 12.0, 299: -297.0}.get(n, 2.0) for n in range(300)]
    assert max(tile_labels.shape[-1] for _, tile_labels, _, _ in tiles._tiles) < 40


def test_ranking_is_exact_for_scores_indistinguishable_in_float32():
    steps = random.Random(6).sample(range(900), 900)
    candidates = [
        (f"c{n:03}", {}, [1000 + step * 1e-7, -1000.0]) for n, step in enumerate(steps)
    ]
    queries = [("q", {}, [100.0, 100.0])]
    k = {"q": 5}
    excluded = defaultdict(set)
    cell = as_batch(candidates, "candidate")
    actual = pa.table(kernel.scan_cell(as_queries(queries, k, excluded), cell, DENSE))
    expected = brute_force_top_k(DENSE, queries, candidates, k, excluded)
    assert_rows_equal(actual.select(["query", "rank", "candidate", "score"]), expected)


def test_cells_of_duplicate_vectors_are_pruned_by_id_tiebreak(spark):
    duplicates = [(str(n), {}, [1.0, 2.0]) for n in range(1000, 1400)]
    query = ("q", {}, [1.0, 1.0])
    _, selected_cells = find_cells_above_threshold(
        spark, DENSE, duplicates, [query], [("1029", 3.0)], cell_rows=20
    )
    assert selected_cells == [{0, 1}]


def test_item_similarity_counts_all_heavy_users_without_pair_expansion(spark):
    rng = random.Random(4)
    regular_like_counts = [rng.randint(1, 8) for _ in range(150)]
    like_counts = [120, *(rng.randint(9, 15) for _ in range(300)), *regular_like_counts]
    items_by_user = [rng.sample(range(120), like_count) for like_count in like_counts]
    likes = [
        (f"u{user}", f"i{item}")
        for user, items in enumerate(items_by_user)
        for item in items
    ]
    users_by_item = defaultdict(set)
    for user_id, item in likes:
        users_by_item[item].add(user_id)
    items = [
        (item, dict.fromkeys(users, len(users) ** -0.5), [])
        for item, users in users_by_item.items()
    ]
    expected = brute_force_top_k(
        POSITIVE,
        items,
        items,
        dict.fromkeys(users_by_item, 4),
        {i: {i} for i in users_by_item},
    )

    with (
        configured(spark, {HEAVY_USER_LIKES.key: 8}),
        patch.object(
            cooccurrence, "_shared_fans", wraps=cooccurrence._shared_fans
        ) as shared_fans_spy,
    ):
        likes_df = literal_rows(spark, likes * 2, "fan string, item string")
        actual = cooccurrence.find_similar_items(likes_df, 4).toArrow()
    assert shared_fans_spy.call_args.args[0].count() == sum(regular_like_counts)
    assert_rows_equal(actual.drop_columns("n_shared"), expected)
    assert all(
        n == len(users_by_item[item] & users_by_item[other])
        for item, _, other, n, _ in rows(actual)
    )
