"""Select a market's restaurants and build feature vectors from their category labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from forkcast.functions.labels import extract_category_labels, unit_weight
from forkcast.functions.vectors import collect_map, to_dense
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.operators.ranking import number_rows
from forkcast.settings import Market


def in_market(market: Market) -> Column:
    """Match businesses in the market's city and anchor category, without normalizing the text."""
    in_city = isnotnull("city") if market.city is None else col("city") == market.city
    return in_city & col("categories").contains(market.anchor)


def in_catalog(market: Market) -> Column:
    """Match businesses in the market whose listed ``review_count`` meets the minimum."""
    return in_market(market) & expr(f"review_count >= {market.min_review_count}")


def select_restaurants(businesses: DataFrame, market: Market) -> DataFrame:
    """Select the market's restaurant ids, including the city for multi-city markets."""
    return businesses.filter(in_catalog(market)).select(*market.scope, "business_id")


def add_restaurant_labels(businesses: DataFrame, market: Market) -> DataFrame:
    """Return restaurants with their ``labels``, dropping those with only the anchor category."""
    labels = extract_category_labels("categories", market.anchor).alias("labels")
    labelled = businesses.filter(in_catalog(market)).select(
        *market.scope, "business_id", labels
    )
    return labelled.filter("size(labels) > 0")


def restaurant_details(businesses: DataFrame, market: Market) -> DataFrame:
    """Select the restaurant columns displayed in recommendation lists."""
    return businesses.filter(in_catalog(market)).selectExpr(
        "business_id", "name", "review_count", "stars AS business_rating", "categories"
    )


def explode_labels(labelled: DataFrame) -> DataFrame:
    """Explode ``labels`` into one row per ``category``, with its ``unit_weight``."""
    weighted = labelled.withColumn("unit_weight", unit_weight("labels"))
    return weighted.selectExpr("*", "explode(labels) AS category").drop("labels")


def compute_label_idf(restaurants: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute per-label document frequency ``df`` and unsmoothed ``idf`` over ``n_restaurants``."""
    restaurants = materialize(restaurants)
    labels = restaurants.selectExpr(*scope, "explode(labels) AS category")
    counts = labels.groupBy(*scope, "category").agg(expr("count(*) AS df"))
    if scope:
        totals = restaurants.groupBy(*scope).agg(expr("count(*) AS n_restaurants"))
        counts = lookup_join(counts, totals, scope)
    else:
        counts = counts.selectExpr(
            "*", f"{get_table_size(restaurants).rows}L AS n_restaurants"
        )
    return counts.selectExpr("*", "log10(n_restaurants / df) AS idf")


def build_label_vectors(restaurants: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``unit_weight``, ``idf`` and their product ``idf_weight`` per restaurant and label."""
    restaurants = materialize(restaurants)
    label_idf = compute_label_idf(restaurants, scope)
    labels = lookup_join(
        explode_labels(restaurants), label_idf, [*scope, "category"], take=["idf"]
    )
    return labels.selectExpr("*", "unit_weight * idf AS idf_weight")


def build_vocabulary(restaurants: DataFrame) -> DataFrame:
    """Materialize each distinct ``category`` with its ``position`` in code point order."""
    labels = restaurants.selectExpr("explode(labels) AS category").distinct()
    return number_rows(labels, ["category"], "position")


def collect_sparse_vectors(
    weights: DataFrame, key: str, value: str, vocabulary: DataFrame
) -> DataFrame:
    """Aggregate ``(key, category, value)`` rows into a position-indexed ``entries`` map per key."""
    indexed = lookup_join(weights, vocabulary, ["category"])
    return indexed.groupBy(key).agg(collect_map("position", value).alias("entries"))


def collect_dense_vectors(
    weights: DataFrame, key: str, value: str, vocabulary: DataFrame
) -> DataFrame:
    """Aggregate ``(key, category, value)`` rows into one dense ``vector`` per key."""
    vector = to_dense("entries", get_table_size(vocabulary).rows).alias("vector")
    return collect_sparse_vectors(weights, key, value, vocabulary).select(key, vector)
