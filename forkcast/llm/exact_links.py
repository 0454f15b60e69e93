"""Count exact Jaccard similarity edges within candidate groups, without materializing all pairs.

Each set is delta-encoded against its group's pivot, which is compact for near duplicates. Jaccard
distance is a metric, so by the triangle inequality the *core* sets, within half the maximum distance
of the pivot, all match each other and need no comparison. The other sets are compared in pairs of
blocks (tiles) of bounded size, and each tile emits only a count and one spanning edge per set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from forkcast.llm.chosen_path import SimilarityJoinSettings, find_component_roots
from forkcast.llm.words import counts_to_offsets
from forkcast.operators.joins import lookup_join, salted_join
from forkcast.operators.materialize import materialize

# Fixed per-set overhead, in shingles, when sizing blocks. It bounds the number of sets in a block.
_SET_WEIGHT = 256
_COLUMN_BATCH_SIZE = 2048


def find_exact_edges(members: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Find similarity edges within each group of ``(set_id, group, pivot, copies, shingles)``.

    ``pivot`` is the id of one set in the group, ideally a central one.

    Returns:
        Rows ``(set_id, linked_to, n_links)``. A set's ``n_links`` sum to the total ``copies`` of
        its neighbors. ``linked_to`` gives the same connected components as the full edge list.
    """
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    deltas = materialize(_compute_pivot_deltas(materialize(members), threshold))

    def block_count_sql(condition: str) -> str:
        weight = f"sum(IF({condition}, size(delta) + {_SET_WEIGHT}, 0))"
        return (
            f"least(ceil({weight} / {settings.block_shingles}), count_if({condition}))"
        )

    group_stats = deltas.groupBy("group").agg(
        expr("sum(IF(core, copies, 0)) AS core_copies"),
        expr(f"{block_count_sql('core')} AS core_blocks"),
        expr(f"{block_count_sql('NOT core')} AS outer_blocks"),
    )
    deltas_with_stats = lookup_join(deltas, group_stats, ["group"])
    core_edges = deltas_with_stats.filter("core").selectExpr(
        "set_id", "pivot AS linked_to", "core_copies - copies AS n_links"
    )
    return core_edges.union(
        _compare_tiles(_tiles(deltas_with_stats), threshold)
    ).filter("n_links > 0")


def _compute_pivot_deltas(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's size, symmetric difference from the pivot, and core membership."""
    pivots = members.filter("set_id = pivot").selectExpr("group", "shingles AS centre")
    with_pivots = salted_join(members, pivots, ["group"])
    numer, denom = threshold.as_integer_ratio()
    return with_pivots.selectExpr(
        "set_id",
        "group",
        "pivot",
        "copies",
        "size(shingles) AS size",
        "concat(array_except(shingles, centre), array_except(centre, shingles)) AS delta",
        f"{4 * denom}L * size(delta) <= {denom - numer}L * (size + size(centre) + size(delta)) AS core",
    )


def _tiles(deltas_with_stats: DataFrame) -> DataFrame:
    """Return one row per block pair in a group, except core-core pairs. Outer blocks come first."""
    hash_bucket = "pmod(xxhash64(set_id), IF(core, core_blocks, outer_blocks))"
    other_blocks = "sequence(0, outer_blocks + IF(core, 0, core_blocks) - 1)"
    replicated = deltas_with_stats.filter("outer_blocks > 0").selectExpr(
        "*",
        f"{hash_bucket} + IF(core, outer_blocks, 0) AS block",
        f"explode({other_blocks}) AS other",
    )
    entry = "(set_id, copies, size, block <= other AS is_left, block >= other AS is_right, delta)"
    tiles = replicated.groupBy(
        "group", least("block", "other"), greatest("block", "other")
    )
    return tiles.agg(expr(f"collect_list({entry}) AS sets")).select("sets")


def _compare_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    numer, denom = threshold.as_integer_ratio()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *scalar_columns, deltas = batch["sets"].flatten().flatten()
            copies, sizes, is_left, is_right = (
                np.asarray(column, np.int64) for column in scalar_columns
            )
            roots = np.arange(len(ids))
            n_links = np.zeros(len(ids), np.int64)
            offsets = counts_to_offsets(batch["sets"].value_lengths().to_numpy())
            for start, end in zip(offsets, offsets[1:]):
                left, right = (
                    start + np.flatnonzero(mask[start:end])
                    for mask in (is_left, is_right)
                )
                diff_sizes = _symmetric_difference_sizes(
                    deltas.take(left), deltas.take(right)
                )
                size_sums = sizes[left, None] + sizes[right]
                # Jaccard similarity is (size_sums - diff_sizes) / (size_sums + diff_sizes).
                adjacency = (denom - numer) * size_sums >= (denom + numer) * diff_sizes
                if np.array_equal(left, right):
                    adjacency = np.triu(adjacency, 1)
                n_links[left] += adjacency @ copies[right]
                n_links[right] += copies[left] @ adjacency
                rows, columns = np.nonzero(adjacency)
                endpoints = (left[rows] - start, right[columns] - start)
                roots[start:end] = start + find_component_roots(end - start, *endpoints)
            yield pa.record_batch(
                {"set_id": ids, "linked_to": ids.take(roots), "n_links": n_links}
            )

    return tiles.mapInArrow(
        compare_batches, "set_id long, linked_to long, n_links long"
    )


def _symmetric_difference_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the symmetric difference size for every pair of a left and a right set."""
    common_values = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    lengths = [
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    ]
    diff_sizes = np.add.outer(*lengths)
    for start in range(0, len(common_values), _COLUMN_BATCH_SIZE):
        columns = common_values[start : start + _COLUMN_BATCH_SIZE]
        diff_sizes -= 2 * (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return diff_sizes


def _incidence_matrix(sets: pa.ListArray, columns: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix indicating which of the sorted ``columns`` each set contains."""
    values = sets.flatten().to_numpy()
    column_indices = np.searchsorted(columns, values)
    found = columns.take(column_indices, mode="clip") == values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[sets.value_parent_indices().to_numpy()[found], column_indices[found]] = 1
    return matrix
