"""Approximate nearest neighbour search over many sparse unit vectors, using an inverted file (IVF).

Each vector is assigned to its nearest centroid and compared with the members of its few nearest
clusters. The centroids are fitted on a bounded sample. A second sample is searched exhaustively to
estimate how many clusters must be probed to reach the target recall.
Queries with fewer than ``k`` results fall back to probing all clusters.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from forkcast.functions.metrics import ZERO_TOLERANCE, ranking_order
from forkcast.operators.arrays import (
    chunk_batches,
    matrix_column,
    one_batch,
    sparse_matrix,
)
from forkcast.operators.joins import lookup_join
from forkcast.operators.literals import constant_array
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import top_per_group
from forkcast.operators.search.cells import Cells, get_max_cell_rows
from forkcast.operators.search.scoring import Scoring
from forkcast.operators.search.top_matches import CellSearch

_log = logging.getLogger(__name__)

_TARGET_RECALL = 0.93
_RECALL_SAMPLE_SIZE = 1000
_MAX_CLUSTERS = 512
_SAMPLE_PER_CLUSTER = 50
_MAX_CENTROID_LABELS = 512
_KMEANS_ITERATIONS = 6


def indexed_neighbours(
    vectors: DataFrame, id_col: str, scoring: Scoring, k: int
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each vector, excluding the vector itself.

    Returns ``(query, rank, candidate, score)`` rows. The scores are exact.
    """
    (column,) = scoring.columns
    vectors = materialize(project(vectors, f"{id_col} AS query", column))
    num_vectors = get_table_size(vectors).rows
    max_cell_rows = get_max_cell_rows(vectors)
    num_clusters = min(math.isqrt(num_vectors) // 6 + 1, _MAX_CLUSTERS)
    centroids = _Centres.fit(
        _sample_queries(vectors, _SAMPLE_PER_CLUSTER * num_clusters, 0),
        column,
        num_clusters,
    )

    assignments_df = centroids.nearest(vectors, 1).withColumn(
        "cluster", expr("clusters[0]")
    )
    cluster_sizes = dict(assignments_df.groupBy("cluster").count().collect())
    # Hash-partition clusters that are too large for one task into multiple cells.
    cell_counts = (
        math.ceil(cluster_sizes.get(i, 0) / max_cell_rows) for i in range(num_clusters)
    )
    cell_offsets = constant_array(list(accumulate(cell_counts, initial=0)))
    start_cell = f"{cell_offsets}[cluster]"
    end_cell = f"{cell_offsets}[cluster + 1]"
    members_df = assignments_df.selectExpr(
        "query AS candidate",
        column,
        f"xxhash64(map_entries({column})) AS at",
        f"{start_cell} + pmod(xxhash64(query), {end_cell} - {start_cell}) AS cell",
    )
    cells = Cells(materialize(members_df, as_table=True), [], [column], max_cell_rows)

    def probe_clusters(
        queries: DataFrame, num_queries: int, num_probes: int
    ) -> DataFrame:
        nearest_df = centroids.nearest(queries, num_probes)
        probes_df = nearest_df.selectExpr(
            "query", column, "posexplode(clusters) AS (probe, cluster)"
        )
        query_cells_df = probes_df.filter(f"{end_cell} > {start_cell}").selectExpr(
            "*",
            f"{k} AS k",
            f"explode(sequence(bigint({start_cell}), {end_cell} - 1)) AS cell",
        )
        search = CellSearch(scoring, cells, None, None, True, num_queries * num_probes)
        return search.scan(search.without_bars(query_cells_df), carry=["probe"])

    def find_top_k(queries: DataFrame, num_queries: int, num_probes: int) -> DataFrame:
        matches_df = probe_clusters(queries, num_queries, num_probes).select(
            "query", "candidate", "score"
        )
        return top_per_group(
            matches_df, ["query"], ranking_order("score", "candidate"), k
        )

    ground_truth_df = probe_clusters(
        _sample_queries(vectors, _RECALL_SAMPLE_SIZE, 1),
        _RECALL_SAMPLE_SIZE,
        num_clusters,
    )
    neighbours_df = materialize(
        find_top_k(vectors, num_vectors, _estimate_probe_count(ground_truth_df, k)),
        as_table=True,
    )
    incomplete_df = materialize(
        vectors.select("query").join(
            neighbours_df.filter(f"rank = {k}"), "query", "anti"
        )
    )
    if not get_table_size(incomplete_df).rows:
        return neighbours_df
    fallback_df = find_top_k(
        lookup_join(vectors, incomplete_df, ["query"], "semi"),
        get_table_size(incomplete_df).rows,
        num_clusters,
    )
    return lookup_join(neighbours_df, incomplete_df, ["query"], "anti").union(
        fallback_df
    )


def _estimate_probe_count(matches_df: DataFrame, k: int) -> int:
    """Return the fewest probes that reach the target recall on an exhaustively searched sample."""
    query_window = Window.partitionBy("query")
    ranked_df = matches_df.withColumn(
        "rank", row_number().over(query_window.orderBy(desc("score")))
    )
    ranked_df = ranked_df.withColumn(
        "last", F.min(expr(f"IF(rank <= {k}, score, NULL)")).over(query_window)
    )
    true_neighbours_df = top_per_group(
        ranked_df.filter(f"score >= last - {ZERO_TOLERANCE}"), ["query"], ["probe"], k
    )
    hits_by_probe = sorted(true_neighbours_df.groupBy("probe").count().collect())
    cumulative_hits = list(accumulate(hits for _, hits in hits_by_probe))
    for (probe, _), hits in zip(hits_by_probe, cumulative_hits):
        if hits >= _TARGET_RECALL * cumulative_hits[-1]:
            _log.info(
                "Visiting %d clusters has a recall of %.3f.",
                probe + 1,
                hits / cumulative_hits[-1],
            )
            return probe + 1
    return _MAX_CLUSTERS


def _sample_queries(vectors: DataFrame, approx_size: int, seed: int) -> DataFrame:
    return vectors.filter(
        f"pmod(xxhash64(query, {seed}), {get_table_size(vectors).rows}) < {approx_size}"
    )


@dataclass(frozen=True)
class _Centres:
    column: str
    labels: pa.Array
    directions: np.ndarray

    @classmethod
    def fit(cls, sample_df: DataFrame, column: str, num_clusters: int) -> "_Centres":
        """Fit spherical k-means on the sample's most frequent labels."""
        vectors = one_batch(sample_df.toArrow().sort_by("query"))[column]
        label_counts = vectors.keys.value_counts().sort("descending", "counts")
        labels = label_counts.field("values")[:_MAX_CENTROID_LABELS]
        points = sparse_matrix(vectors, labels)
        centroids = points[
            np.random.default_rng(0).permutation(len(points))[:num_clusters]
        ]
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(
                ZERO_TOLERANCE
            )
        return cls(column, labels, centroids)

    def nearest(self, vectors: DataFrame, num_clusters: int) -> DataFrame:
        """Add a ``clusters`` column with each vector's nearest cluster IDs, nearest first."""

        def rank_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, len(self.labels)):
                similarities = (
                    sparse_matrix(batch[self.column], self.labels) @ self.directions.T
                )
                cluster_ids = np.argsort(-similarities.round(9), kind="stable")[
                    :, :num_clusters
                ].astype(np.int32)
                yield batch.append_column("clusters", matrix_column(cluster_ids))

        clusters_field = StructField("clusters", ArrayType(IntegerType()))
        return vectors.mapInArrow(
            rank_clusters, StructType([*vectors.schema, clusters_field])
        )
