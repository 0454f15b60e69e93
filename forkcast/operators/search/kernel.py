"""Per-task kernels that score a batch of queries against one cell or a page of cell bounds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkcast.functions.metrics import SCORE_SCALE
from forkcast.operators.arrays import (
    chunk_batches,
    dense_matrix,
    list_column,
    flatten_list_column,
    expand_ranges,
    sparse_matrix,
)
from forkcast.operators.search.scoring import Scoring
from forkcast.operators.search.tiles import TiledMatrix, flag_consecutive_duplicates

_LABELS_AT_ONCE = 1024
# Number of vectors in a tile that share an upper bound. They are scored exactly unless pruned.
_GROUP_ROWS = 64
_GROUP_BATCH_SIZE = 512
# Sized so that the inner products of one tile and one query batch fit in the CPU cache.
_QUERY_BATCH_SIZE = 512
# Growth factor for the number of groups scored in each iteration.
_EXPANSION_FACTOR = 16
# Relative margin that keeps upper bounds valid despite floating-point rounding differences.
_BOUND_TOLERANCE = 1e-12


def scan_cell(
    queries: pa.RecordBatch,
    cell: pa.RecordBatch,
    scoring: Scoring,
    tolerance: float = 0.0,
) -> dict:
    """Return each query's top ``k`` matches and their ``rank`` in the cell, as a dict of columns.

    Single-precision inner products give upper bounds for small groups of vectors. Only groups that
    could improve a query's top-k by more than ``tolerance`` are scored exactly. Consecutive
    duplicate vectors in ascending ID order are scored once.
    """
    tiebreaks, thresholds = _compute_tiebreaks_and_thresholds(
        cell["candidate"], queries
    )
    is_duplicate = np.diff(tiebreaks, prepend=1) > 0
    for name in scoring.columns:
        is_duplicate &= flag_consecutive_duplicates(cell[name])
    run_starts = np.flatnonzero(~is_duplicate)
    matrices = [TiledMatrix(cell[name].take(run_starts)) for name in scoring.columns]
    scanner = _CellScanner(
        scoring,
        tolerance,
        matrices,
        run_starts,
        np.diff(run_starts, append=len(cell)),
        tiebreaks,
    )

    excluded = list_column(
        *_find_excluded_indices(queries, cell["candidate"]), len(queries)
    )
    query_cols = {name: queries[name] for name in (*scoring.columns, "k")}
    query_cols |= {
        "row": np.arange(len(queries)),
        "bar": thresholds,
        "excluded": excluded,
    }
    width = len(run_starts) // _GROUP_ROWS + sum(matrix.width for matrix in matrices)
    batch_results = map(
        scanner.matches,
        chunk_batches([pa.record_batch(query_cols)], 2 * width, _QUERY_BATCH_SIZE),
    )
    query_idx, ranks, candidate_idx, *products = map(
        np.concatenate, zip(*batch_results)
    )
    matched_queries = queries.drop_columns([*scoring.columns, "excluded"]).take(
        query_idx
    )
    return {
        **dict(zip(matched_queries.schema.names, matched_queries.columns)),
        "rank": ranks + 1,
        "candidate": cell["candidate"].take(candidate_idx),
        "score": scoring.score(products),
        **{f"{t.column}_score": t.apply(p) for t, p in zip(scoring.terms, products)},
    }


def choose_cells(
    queries: pa.RecordBatch, page: pa.RecordBatch, scoring: Scoring, width: int
) -> dict:
    """Select up to ``width`` cells per query, by highest upper bound above the query's threshold.

    Returns the query columns plus a ``chosen`` column that lists the selected cells.
    """
    tiebreaks, thresholds = _compute_tiebreaks_and_thresholds(
        page["candidate"], queries
    )
    bounds = scoring.score(
        [_compute_upper_bounds(queries[name], page, name) for name in scoring.columns]
    )
    rank_keys = _compute_rank_keys(bounds, tiebreaks, scoring)
    rank_keys[_find_excluded_indices(queries, page["candidate"])] = -np.inf
    top_cells = _top_k_indices(rank_keys, min(width, len(page)))
    query_idx, ranks = np.nonzero(
        np.take_along_axis(rank_keys, top_cells, 1) > thresholds[:, None]
    )
    cells = (
        page.select(["cell", "candidate"])
        .to_struct_array()
        .take(top_cells[query_idx, ranks])
    )
    chosen = list_column(query_idx, cells, len(queries))
    return {**dict(zip(queries.schema.names, queries.columns)), "chosen": chosen}


@dataclass(frozen=True)
class _CellScanner:
    """Branch-and-bound top-k search over a cell's deduplicated vectors.

    For each run of identical vectors, ``firsts`` holds its first row and ``copies`` its length.
    ``handicaps`` holds each candidate's tie-break penalty.
    """

    scoring: Scoring
    tolerance: float
    tiles: list[TiledMatrix]
    firsts: np.ndarray
    copies: np.ndarray
    handicaps: np.ndarray

    def matches(self, queries: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the query row, rank, candidate row and per-term inner products of each match."""
        query_vectors = [
            t.matrix(queries[name]) for t, name in zip(self.tiles, self.scoring.columns)
        ]
        k = queries["k"].to_numpy()
        thresholds = queries["bar"].to_numpy().copy()
        parent_idx, excluded = flatten_list_column(queries["excluded"])
        excluded_pairs = pa.array(
            excluded.to_numpy().astype(np.int64) * len(queries) + parent_idx
        )
        max_copies = k + np.bincount(parent_idx, minlength=len(queries))

        def score_groups(
            query_idx: np.ndarray, group_idx: np.ndarray
        ) -> list[np.ndarray]:
            starts = group_idx * _GROUP_ROWS
            probe_idx, vector_idx = expand_ranges(
                starts, np.minimum(len(self.firsts) - starts, _GROUP_ROWS)
            )
            query_idx, run_starts = query_idx[probe_idx], self.firsts[vector_idx]
            products = [
                t.products(v, query_idx, vector_idx)
                for t, v in zip(self.tiles, query_vectors)
            ]
            quantized_scores = _compute_rank_keys(
                self.scoring.score(products), 0, self.scoring
            )
            above_threshold = (
                quantized_scores - self.handicaps[run_starts] > thresholds[query_idx]
            )
            num_copies = np.minimum(self.copies[vector_idx], max_copies[query_idx])
            pair_idx, candidate_idx = expand_ranges(
                run_starts, num_copies * above_threshold
            )
            is_allowed = ~np.array(
                pc.is_in(
                    candidate_idx * len(queries) + query_idx[pair_idx], excluded_pairs
                )
            )
            pair_idx, candidate_idx = pair_idx[is_allowed], candidate_idx[is_allowed]
            rank_keys = quantized_scores[pair_idx] - self.handicaps[candidate_idx]
            return [
                query_idx[pair_idx],
                rank_keys,
                candidate_idx,
                *(arr[pair_idx] for arr in products),
            ]

        bounds = self._bounds(query_vectors)
        num_groups = 1
        ranks = np.arange(0)
        results = score_groups(ranks, ranks)
        while len(active_queries := np.flatnonzero(bounds.max(axis=1) > thresholds)):
            top_groups = _top_k_indices(
                bounds[active_queries], min(num_groups, bounds.shape[1])
            )
            pending = np.stack(
                [np.tile(active_queries, top_groups.shape[1]), top_groups.T.ravel()]
            )
            while (
                pending := pending[:, bounds[*pending] > thresholds[pending[0]]]
            ).size:
                batch, pending = np.hsplit(
                    pending, [_GROUP_BATCH_SIZE + len(ranks) // _GROUP_ROWS]
                )
                bounds[*batch] = -np.inf
                results = [
                    np.concatenate(arrays)
                    for arrays in zip(results, score_groups(*batch))
                ]
                order = np.lexsort((-results[1], results[0]))
                query_idx, ranks = expand_ranges(
                    np.zeros_like(k), np.bincount(results[0], None, len(k))
                )
                is_kth, keep_mask = ranks == k[query_idx] - 1, ranks < k[query_idx]
                thresholds[query_idx[is_kth]] = np.maximum(
                    thresholds[query_idx[is_kth]], results[1][order[is_kth]]
                )
                keep_mask &= results[1][order] > queries["bar"].to_numpy()[query_idx]
                results, ranks = [arr[order[keep_mask]] for arr in results], ranks[
                    keep_mask
                ]
            num_groups *= _EXPANSION_FACTOR
        return queries["row"].to_numpy()[results[0]], ranks, *results[2:]

    def _bounds(self, query_vectors: list[np.ndarray]) -> np.ndarray:
        """Return an upper bound on the rank key for each query and group, minus the tolerance."""
        terms, group_maxima = self.scoring.terms, []
        scaled = [
            (t, term.scale * v) for t, term, v in zip(self.tiles, terms, query_vectors)
        ]
        for term_products in zip(*(t.rough_products(v) for t, v in scaled)):
            if len(terms) > 1:
                for term, products in zip(terms, term_products):
                    products.clip(
                        term.low - term.offset, term.high - term.offset, out=products
                    )
            total = reduce(iadd, term_products)
            if pad_rows := -len(total) % _GROUP_ROWS:
                total = np.pad(total, ((0, pad_rows), (0, 0)), "edge")
            group_maxima.append(
                total.reshape(-1, _GROUP_ROWS, total.shape[1]).max(axis=1)
            )
        correction = sum(
            term.offset + t.rough_error(v) for term, (t, v) in zip(terms, scaled)
        )
        bounds = (np.vstack(group_maxima).T.copy() + correction[:, None]) / len(terms)
        box_bounds = [
            t.ceiling(v) * (1 + _BOUND_TOLERANCE)
            for t, v in zip(self.tiles, query_vectors)
        ]
        bounds.clip(
            np.mean([t.low for t in terms]),
            self.scoring.score(box_bounds)[:, None],
            bounds,
        )
        min_tiebreaks = np.minimum.reduceat(self.handicaps, self.firsts[::_GROUP_ROWS])
        return _compute_rank_keys(
            bounds, min_tiebreaks + np.floor(self.tolerance * SCORE_SCALE), self.scoring
        )


def _compute_tiebreaks_and_thresholds(
    ids: pa.Array, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ID's tie-break penalty and each query's threshold as a rank key.

    Penalties lie in [0, 1) and increase with the ID, so lower IDs win ties.
    """
    order = pc.sort_indices(ids).to_numpy()
    tiebreaks = np.empty(len(ids))
    tiebreaks[order] = np.arange(len(ids)) / (len(ids) + 1)
    thresholds = _quantize_scores(queries["bar"].fill_null(-np.inf).to_numpy())
    if queries["bar_id"].null_count < len(queries):
        threshold_ids = (
            queries["bar_id"].fill_null(ids[0]).to_numpy(zero_copy_only=False)
        )
        positions = np.searchsorted(
            ids.take(order).to_numpy(zero_copy_only=False), threshold_ids
        )
        thresholds -= positions / (len(ids) + 1)
    return tiebreaks, thresholds


def _compute_rank_keys(
    scores: np.ndarray, tiebreaks: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Subtract tie-break penalties from quantized scores to get a single sort key for ranking."""
    rank_keys = _quantize_scores(scores) - tiebreaks
    rank_keys[scores <= scoring.above] = -np.inf
    return rank_keys


def _find_excluded_indices(
    queries: pa.RecordBatch, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and position in ``ids`` of each excluded ID that occurs in ``ids``."""
    query_idx, excluded = flatten_list_column(queries["excluded"])
    positions = pc.index_in(excluded, ids).fill_null(-1).to_numpy()
    return query_idx[positions >= 0], positions[positions >= 0]


def _top_k_indices(keys: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` largest keys in each row, largest first."""
    if count == 1:
        return keys.argmax(axis=1, keepdims=True)
    top_idx = np.argpartition(keys, -count, axis=1)[:, -count:]
    return np.take_along_axis(
        top_idx, np.argsort(-np.take_along_axis(keys, top_idx, 1)), 1
    )


def _compute_upper_bounds(
    query_vectors: pa.Array, page: pa.RecordBatch, name: str
) -> np.ndarray:
    """Upper-bound the inner product for each query and cell from the cell's bounding box and norm.

    Returns the tighter of two bounds. The first is the maximum over the box's corners. The second
    is the Lagrangian relaxation of the norm constraint: for any positive ``m``, the inner product
    is at most ``m * norm**2 / 2`` plus the maximum of ``dot(q, c) - m * dot(c, c) / 2`` over the
    box, which is separable by coordinate.
    """
    box = (page[f"{name}_low"], page[f"{name}_high"])
    norm = page[f"{name}_norm"].to_numpy()
    box_bound, active_sq_norm = 0, 0
    for query, low, high in _iter_aligned_matrices(query_vectors, *box):
        positive = np.maximum(query, 0)
        negative = np.minimum(query, 0)
        box_bound = box_bound + positive @ high.T + negative @ low.T
        active_sq_norm = (
            active_sq_norm + positive**2 @ (high > 0).T + negative**2 @ (low < 0).T
        )
    multiplier = np.sqrt(np.where(active_sq_norm > 0, active_sq_norm, 1)) / np.where(
        norm > 0, norm, 1
    )
    relaxed_bound = multiplier * norm**2 / 2
    for query, low, high in _iter_aligned_matrices(query_vectors, *box):
        min_squares = np.clip(0, low, high) ** 2
        relaxed_bound -= multiplier * min_squares.sum(axis=1) / 2
        for dim, values in enumerate(query.T):
            query_idx = np.flatnonzero(values)
            q = values[query_idx, None]
            m = multiplier[query_idx]
            optimum = np.clip(q / m, low[:, dim], high[:, dim])
            relaxed_bound[query_idx] += (
                q * optimum - m * (optimum**2 - min_squares[:, dim]) / 2
            )
    bounds = np.minimum(box_bound, relaxed_bound)
    return bounds + _BOUND_TOLERANCE * np.abs(bounds)


def _iter_aligned_matrices(
    queries: pa.Array, *other_cols: pa.Array
) -> Iterator[list[np.ndarray]]:
    """Yield vector columns as matrices with aligned dimensions, chunking sparse ones by label."""
    if not pa.types.is_map(queries.type):
        yield [dense_matrix(column) for column in (queries, *other_cols)]
        return
    labels = other_cols[0].keys.unique()
    for start in range(0, max(len(labels), 1), _LABELS_AT_ONCE):
        label_chunk = labels[start : start + _LABELS_AT_ONCE]
        yield [sparse_matrix(column, label_chunk) for column in (queries, *other_cols)]


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_SCALE + 0.5)
