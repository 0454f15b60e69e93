"""Algorithms on the bipartite user-restaurant rating graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from forkcast.functions.metrics import snap_to_zero
from forkcast.functions.ratings import is_like
from forkcast.models.ratings import RatingSet, count_ratings, mean_rating
from forkcast.models.reports import union_users_and_restaurants
from forkcast.operators.graph import (
    propagate_bipartite,
    find_connected_components,
    find_k_core_nodes,
)
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.operators.materialize import materialize
from forkcast.session import run_concurrently

BIAS_DAMPING = 5
BIAS_SWEEPS = 10
WALK_RESTART = 0.15
WALK_STEPS = 20

# User and restaurant ids may collide, so node ids have a one-letter prefix.
_USER_NODE = "concat('u', user_id)"
_RESTAURANT_NODE = "concat('r', business_id)"


def filter_k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the rated pairs in the k-core, where each node has ``min_ratings`` or more ratings."""
    pairs = materialize(
        ratings.groupBy("user_id", "business_id").agg(
            expr("count(*) AS n_ratings"), expr("avg(rating) AS mean_rating")
        )
    )
    edges = pairs.selectExpr(
        f"{_USER_NODE} a", f"{_RESTAURANT_NODE} b", "n_ratings AS weight"
    )
    core_nodes = materialize(find_k_core_nodes(edges, min_ratings))
    for node_expr in (_USER_NODE, _RESTAURANT_NODE):
        pairs = pairs.withColumn("node", expr(node_expr))
        pairs = lookup_join(pairs, core_nodes, ["node"], "semi", costly=True)
    return pairs.drop("node")


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user's and restaurant's connected component, with component sizes.

    A component is identified by its lowest restaurant id.
    """
    edges = ratings.selectExpr(
        f"{_USER_NODE} AS a", f"{_RESTAURANT_NODE} AS b"
    ).distinct()
    nodes = materialize(
        find_connected_components(edges).selectExpr(
            "IF(startswith(node, 'u'), 'user', 'restaurant') AS side",
            "substring(node, 2) AS id",
            "root",
        )
    )
    sizes = nodes.groupBy("root").agg(
        expr("min(id) FILTER (WHERE side = 'restaurant') AS component"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'restaurant') AS n_restaurants"),
    )
    return lookup_join(nodes, sizes, ["root"]).drop("root")


def fit_biases(
    training: DataFrame, damping: float = BIAS_DAMPING, iterations: int = BIAS_SWEEPS
) -> DataFrame:
    """Fit biases around the global mean, updating restaurants and then users in each iteration.

    Each bias is the sum of residuals after subtracting the mean and the other side's biases,
    divided by the number of ratings plus ``damping``.
    """
    keys = ("user_id", "business_id")
    totals = training.groupBy(*keys).agg(
        expr("count(*) AS n"), expr("sum(rating) AS total")
    )
    mean, pairs, *count_dfs = run_concurrently(
        training.sparkSession,
        partial(mean_rating, training),
        partial(materialize, totals),
        *(partial(materialize, count_ratings(training, [key])) for key in keys),
    )
    counts = dict(zip(keys, count_dfs))
    global_mean = lit(mean).cast("double")
    pairs = pairs.withColumn("excess", col("total") - col("n") * global_mean)

    def build_edges(source: str, target: str) -> DataFrame:
        return lookup_join(pairs, counts[target], [target]).selectExpr(
            f"{source} AS source",
            f"{target} AS target",
            f"excess / (n_ratings + {damping}D) AS offset",
            f"-n / (n_ratings + {damping}D) AS gain",
        )

    def build_report(biases: DataFrame, key: str) -> DataFrame:
        joined = counts[key].toDF(key, "n_train").join(biases.toDF(key, "bias"), key)
        return joined.withColumns(
            {"bias": snap_to_zero(col("bias")), "global_mean": global_mean}
        )

    restaurants, users = propagate_bipartite(
        build_edges(*keys), build_edges(*reversed(keys)), iterations
    )
    return union_users_and_restaurants(
        build_report(users, "user_id"), build_report(restaurants, "business_id")
    )


def random_walk_from_top_user(
    data: RatingSet, restart_prob: float = WALK_RESTART, steps: int = WALK_STEPS
) -> DataFrame:
    """Score the top user's unrated restaurants by a random walk with restart over likes.

    The total probability mass stays at 1, so each step returns exactly ``restart_prob`` to the
    user. After an even number of steps the initial mass is on users, and restaurants hold only mass
    that restarted an odd number of steps ago. One propagation iteration therefore covers two steps.
    """
    if steps < 2 or steps % 2:
        raise ValueError("The walk takes a positive, even number of steps.")
    seed_user = materialize(data.top_user)
    likes = data.ratings.filter(is_like()).select("user_id", "business_id").distinct()
    likes = materialize(
        lookup_join(likes, seed_user, ["user_id"], "left", ["true AS is_start"])
    )

    def build_edges(source: str, target: str, restart_mass: str) -> DataFrame:
        transition_prob = f"{1 - restart_prob}D / n_ratings"
        return lookup_join(likes, count_ratings(likes, [source]), [source]).selectExpr(
            f"{source} AS source",
            f"{target} AS target",
            f"{restart_mass} * {transition_prob} AS offset",
            f"{transition_prob} AS gain",
        )

    forward_edges = build_edges(
        "user_id", "business_id", f"IF(is_start, {restart_prob}D, 0D)"
    )
    scores, _ = propagate_bipartite(
        forward_edges, build_edges("business_id", "user_id", "0D"), steps // 2
    )
    seen = data.of_users(seed_user).ratings.select("business_id").distinct()
    candidates = scores.toDF("business_id", "score").filter("score > 0")
    unseen = scope_join(candidates.join(seen, "business_id", "anti"), seed_user, [])
    return unseen.select("user_id", "business_id", "score")
