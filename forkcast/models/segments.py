"""User segmentation by taste profile."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, sqrt

from forkcast.functions.vectors import collect_map, sparse_dot, to_ml_vector
from forkcast.models.catalog import collect_sparse_vectors, build_vocabulary
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size

NUM_SEGMENTS = 8
_SEED = 123
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Segmentation:
    """Cluster assignments and per-segment statistics.

    Attributes:
        members: Each user's ``segment`` and ``distance`` from its centroid.
        segments: Each segment's ``n_users`` and ``mean_profile``.
    """

    members: DataFrame
    segments: DataFrame


def segment_users(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Segmentation:
    """Cluster unit-length ``taste`` vectors with k-means."""
    profiles = materialize(profiles)
    assignments = materialize(
        _assign_segments(profiles, num_segments).join(profiles, "user_id")
    )
    segment_sizes = assignments.groupBy("segment").agg(expr("count(*) AS n_users"))
    segments = materialize(
        assignments.selectExpr("segment", "explode(taste) AS (category, share)")
        .groupBy("segment", "category")
        .agg(expr("sum(share) AS total"))
        .join(segment_sizes, "segment")
        .selectExpr("*", "total / n_users AS mean")
        .groupBy("segment", "n_users")
        .agg(
            collect_map("category", "mean").alias("mean_profile"),
            expr("sum(mean * mean) AS mean_square"),
        )
    )
    squared_distance = 1 - 2 * sparse_dot("taste", "mean_profile") + col("mean_square")
    members = lookup_join(assignments, segments, ["segment"]).select(
        "user_id",
        "segment",
        sqrt(greatest(squared_distance, lit(0.0))).alias("distance"),
    )
    return Segmentation(members, segments.drop("mean_square"))


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    if not get_table_size(profiles).rows:
        return profiles.selectExpr("user_id", "0 AS segment")
    vocabulary = build_vocabulary(profiles.selectExpr("map_keys(taste) AS labels"))
    shares = profiles.selectExpr("user_id", "explode(taste) AS (category, share)")
    features = to_ml_vector("entries", get_table_size(vocabulary).rows).alias(
        "features"
    )
    user_vectors = materialize(
        collect_sparse_vectors(shares, "user_id", "share", vocabulary)
    )
    user_vectors = user_vectors.select("user_id", features)
    kmeans = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(user_vectors).transform(user_vectors).select("user_id", "segment")
