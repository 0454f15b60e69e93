"""Recommendation and profile reports: details, category distributions, exposure and wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_remove, desc, explode, expr, row_number

from forkcast.functions.labels import split_labels
from forkcast.models.catalog import collect_dense_vectors
from forkcast.models.content import explode_profile_weights
from forkcast.models.ratings import RatingSet, count_ratings
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.operators.materialize import materialize

EMPTY_LABEL_COLUMN = "(empty)"


def union_users_and_restaurants(users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Union user and restaurant rows, identified by the columns ``side`` and ``id``."""
    value_columns = [name for name in users.columns if name != "user_id"]
    return users.selectExpr("'user' AS side", "user_id AS id", *value_columns).union(
        restaurants.selectExpr("'restaurant'", "business_id", *value_columns)
    )


def with_details(recs: DataFrame, details: DataFrame) -> DataFrame:
    """Join restaurant details to a user's ranked recommendations for display."""
    return recs.join(details, "business_id").select(
        "user_id",
        "rank",
        "business_id",
        "name",
        "prediction",
        "review_count",
        "business_rating",
        "categories",
    )


def category_mix(recs: DataFrame, details: DataFrame, anchor: str) -> DataFrame:
    """Count and rank the labels in each user's recommendations. Duplicate labels each count."""
    joined = lookup_join(
        recs, details, ["business_id"], take=["categories"], costly=True
    )
    labels = explode(array_remove(split_labels("categories"), anchor)).alias("category")
    # Repartition before exploding so one smaller shuffle serves both the count and the ranking.
    by_user = joined.select("user_id", "categories").repartition("user_id")
    grouped = by_user.select("user_id", labels).groupBy("user_id", "category")
    rank_window = Window.partitionBy("user_id").orderBy(desc("n"), "category")
    return grouped.agg(expr("count(*) AS n")).withColumn(
        "rank", row_number().over(rank_window)
    )


def restaurant_exposure(recs: DataFrame, data: RatingSet) -> DataFrame:
    """Compute recommendation counts and ranks per restaurant, including those never recommended."""
    exposure = materialize(
        recs.groupBy("business_id").agg(
            expr("count(*) AS n_lists"),
            expr("count_if(rank = 1) AS n_first"),
            expr("avg(rank) AS mean_rank"),
        )
    )
    restaurant_stats = (
        data.restaurants.select("business_id")
        .join(count_ratings(data.ratings, ["business_id"]), "business_id", "left")
        .join(exposure, "business_id", "left")
        .fillna(0, ["n_ratings", "n_lists", "n_first"])
    )
    with_total = scope_join(
        restaurant_stats, exposure.agg(expr("sum(n_first) AS total")), []
    )
    return with_total.selectExpr(
        *restaurant_stats.columns, "n_lists / total AS list_share"
    )


def list_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report retained, reranked, added and dropped recommendations per user in either input."""

    def collect_ranked(recs: DataFrame, name: str) -> DataFrame:
        ranked_ids = expr("sort_array(collect_list((rank, business_id))).business_id")
        return recs.groupBy("user_id").agg(ranked_ids.alias(name))

    joined = collect_ranked(old, "old").join(
        collect_ranked(new, "new"), "user_id", "full"
    )
    joined = joined.selectExpr(
        "user_id", "coalesce(old, array()) old", "coalesce(new, array()) new"
    )
    return joined.selectExpr(
        "user_id",
        "size(old) AS n_old",
        "size(new) AS n_new",
        "size(array_intersect(old, new)) AS n_kept",
        "n_kept - size(filter(old, (entry, place) -> entry = get(new, place))) AS n_moved",
        "array_except(new, old) AS entered",
        "array_except(old, new) AS dropped",
        "1 - n_kept / greatest(n_old, n_new) AS churn",
    )


def densify_profiles(profiles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per profile and vocabulary label, including zero weights."""
    dense = collect_dense_vectors(
        explode_profile_weights(profiles), "user_id", "weight", vocabulary
    )
    weights = dense.selectExpr("user_id", "posexplode(vector) AS (position, weight)")
    return lookup_join(weights, vocabulary, ["position"]).select(
        "user_id", "category", "weight"
    )


def label_columns(vocabulary: DataFrame, reserved: Sequence[str]) -> dict[str, str]:
    """Map each label to a unique column name, in vocabulary order.

    The label itself is used where possible. Column names are case-insensitive, so a label that
    collides with an earlier one or with a ``reserved`` name gets a numeric suffix such as ``(2)``.
    """
    used_names = {name.casefold() for name in reserved}
    names = {}
    for label in sorted(row.category for row in vocabulary.collect()):
        name = base = label or EMPTY_LABEL_COLUMN
        suffix = 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base} ({suffix})"
        used_names.add(name.casefold())
        names[label] = name
    return names


def vector_to_columns(
    vectors: DataFrame, names: Sequence[str], start: int = 0
) -> DataFrame:
    """Replace the dense ``vector`` column with one column per name, from index ``start``."""
    other_columns = [name for name in vectors.columns if name != "vector"]
    elements = (f"vector[{start + position}]" for position in range(len(names)))
    return vectors.selectExpr(*other_columns, *elements).toDF(*other_columns, *names)
