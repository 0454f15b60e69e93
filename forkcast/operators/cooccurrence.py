"""Exact item-item nearest neighbours by cosine similarity over user likes.

Pairwise co-occurrence counting is cheap for regular users, but its quadratic cost is prohibitive
for *heavy* users who like much of the catalog. Heavy users are always excluded from the self-join,
however many there are. Instead, each item stores a list of its heavy users, and a vector search
finds the item's top neighbours from those lists alone.

The result is still exact. A true neighbour either shares a regular user with the item or gets its
whole score from heavy users. In the latter case the vector search returns it, because every item
that outranks it in the search still does so once regular users are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from forkcast.functions.metrics import SCORE_SCALE, ranking_order
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import number_rows, top_per_group
from forkcast.operators.search import Scoring, Term, top_matches
from forkcast.settings import HEAVY_USER_LIKES

_NORM_PRODUCT_SQL = "sqrt(double(n_fans) * other_n_fans)"


def find_similar_items(likes: DataFrame, k: int) -> DataFrame:
    """Find each item's ``k`` most similar items from ``(fan, item)`` rows, ignoring duplicates.

    Returns:
        A DataFrame with ``item``, ``rank``, ``other``, ``n_shared`` and ``similarity``.
    """
    likes = materialize(likes.select("fan", "item").distinct())
    heavy_counts = (
        likes.groupBy("fan")
        .count()
        .filter(f"count > {HEAVY_USER_LIKES.get(likes.sparkSession)}")
    )
    heavy_users = number_rows(heavy_counts.select("fan"), ["fan"], "number")
    tagged_likes = lookup_join(likes, heavy_users, ["fan"], "left")
    item_stats = tagged_likes.groupBy("item").agg(
        expr("count(*) AS n_fans"),
        expr("count(number) AS n_prolific"),
        expr("sort_array(collect_list(number)) AS prolific"),
    )
    items = number_rows(item_stats, ["item"], "id")

    regular_likes = lookup_join(
        tagged_likes.filter("number IS NULL"), items, ["item"], take=["id"]
    )
    pairs = _shared_fans(regular_likes.select("fan", "id"))
    if get_table_size(heavy_users).rows:
        candidates = _prune_by_upper_bound(pairs, items, k).union(
            _heavy_user_candidates(items, k)
        )
        merged = candidates.groupBy("id", "other_id").agg(
            F.sum("n_shared").alias("n_shared")
        )
        total_shared = expr(
            "n_shared + size(array_intersect(prolific, other_prolific)) AS n_shared"
        )
        pairs = _join_item_columns(merged, items, "prolific").select(
            "id", "other_id", total_shared
        )
    cosine = expr(f"n_shared / {_NORM_PRODUCT_SQL}")
    scored = _join_item_columns(pairs, items, "n_fans").withColumn("similarity", cosine)
    top_k = top_per_group(scored, ["id"], ranking_order("similarity", "other_id"), k)
    neighbours = _join_item_columns(top_k, items, "item")
    return neighbours.selectExpr(
        "item", "rank", "other_item AS other", "n_shared", "similarity"
    )


def _shared_fans(likes: DataFrame) -> DataFrame:
    """Count item co-occurrences in regular users' ``(fan, id)`` rows.

    Returns:
        ``(id, other_id, n_shared)`` for both directions of each pair.
    """
    # The self-join fans out, so fix the partition count to stop AQE coalescing by input size.
    num_partitions = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user = likes.repartition(num_partitions, "fan")
    pairs = (
        by_user.toDF("fan", "a").join(by_user.toDF("fan", "b"), "fan").filter("a < b")
    )
    pair_counts = pairs.groupBy("a", "b").count()
    return pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (id, other_id)", "count AS n_shared"
    )


def _prune_by_upper_bound(pairs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Drop pairs that cannot reach the top ``k`` even with the maximum heavy-user overlap."""
    with_counts = materialize(_join_item_columns(pairs, items, "n_fans", "n_prolific"))
    lower_bounds = with_counts.selectExpr(
        "id", f"n_shared / {_NORM_PRODUCT_SQL} AS bar"
    )
    thresholds = top_per_group(lower_bounds, ["id"], [desc("bar")], k).filter(
        f"rank = {k}"
    )
    upper_bound = (
        f"(n_shared + least(n_prolific, other_n_prolific)) / {_NORM_PRODUCT_SQL}"
    )
    with_thresholds = lookup_join(with_counts, thresholds, ["id"], "left", ["bar"])
    candidates = with_thresholds.filter(
        f"{upper_bound} >= coalesce(bar, 0) - 1 / {SCORE_SCALE}"
    )
    return candidates.select(pairs.columns)


def _heavy_user_candidates(items: DataFrame, k: int) -> DataFrame:
    """Find pairs that could reach the top ``k`` through heavy users alone."""
    weights = (
        "map_from_arrays(prolific, array_repeat(1 / sqrt(n_fans), size(prolific)))"
    )
    vectors = materialize(
        items.filter("n_prolific > 0").selectExpr("id", f"{weights} AS vector")
    )
    neighbours = top_matches(
        vectors,
        project(vectors, "id AS other_id", "vector"),
        ("id", "other_id"),
        Scoring((Term("vector"),), above=0.0),
        k,
        exclude_self=True,
    )
    return neighbours.selectExpr("id", "other_id", "0L AS n_shared")


def _join_item_columns(pairs: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` for both items in each pair, prefixing the second item's with ``other_``."""
    pairs = materialize(pairs)
    other_items = project(
        items, *(f"{name} AS other_{name}" for name in ("id", *columns))
    )
    joined = lookup_join(pairs, items, ["id"], take=columns)
    return lookup_join(joined, other_items, ["other_id"], keys_from=pairs)
