"""Feature engineering for the content model: label IDF, restaurant vectors and user profiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forkcast.models.catalog import (
    compute_label_idf,
    build_label_vectors,
    explode_labels,
    collect_dense_vectors,
    build_vocabulary,
)
from forkcast.models.content import (
    audit_profiles,
    drop_zero_weights,
    profile_weights,
    build_user_profiles,
)
from forkcast.models.reports import densify_profiles, label_columns, vector_to_columns
from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize
from forkcast.plans.inputs import (
    read_labelled_restaurants,
    read_labelled_rating_set,
    read_requesting_users,
)
from forkcast.settings import DEFAULT_MARKET, Market
from forkcast.sources.store import publish

LABELS_PER_TABLE = 1000


def category_idf(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute each label's document frequency (restaurant count) and IDF."""
    return compute_label_idf(
        read_labelled_restaurants(spark, data_dir, market), market.scope
    )


def category_multi_hot(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Multi-hot encode each restaurant's labels and write the label index to ``vocabulary``."""
    restaurants = read_labelled_restaurants(spark, data_dir, market)
    vocabulary = build_vocabulary(restaurants)
    publish(spark, output_dir, {"vocabulary": vocabulary})
    label_flags = explode_labels(restaurants).selectExpr(
        "business_id", "category", "1 AS flag"
    )
    n_labels = "size(array_remove(vector, 0))"
    return collect_dense_vectors(
        label_flags, "business_id", "flag", vocabulary
    ).selectExpr(
        "business_id",
        "vector AS flags",
        f"{n_labels} AS n_labels",
        f"sqrt({n_labels}) AS norm",
    )


def weighted_restaurant_vectors(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Build unit-length and IDF-weighted label vectors for restaurants rated by active users."""
    data = read_labelled_rating_set(spark, data_dir, market)
    vectors = data.rated(build_label_vectors(data.restaurants, market.scope))
    return vectors.select("business_id", "category", "unit_weight", "idf_weight")


def user_taste_profiles(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute each active user's non-zero label weights from their training ratings.

    Likes increase a weight and dislikes decrease it.
    """
    data = read_labelled_rating_set(spark, data_dir, market)
    return drop_zero_weights(
        profile_weights(data.training, data.restaurants, market.user_key)
    )


def degenerate_profile_audit(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Report which profiles are empty under the norm check and the stricter signed-sum check."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return audit_profiles(
        profile_weights(data.training, data.restaurants, market.user_key), data
    )


def export_user_profiles(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return dense profiles over the full vocabulary for users who requested recommendations."""
    data = read_labelled_rating_set(spark, data_dir, market)
    profiles = build_user_profiles(
        data.of_users(read_requesting_users(spark, data_dir))
    )
    return densify_profiles(profiles, build_vocabulary(data.restaurants))


def top_user_profile(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the most active user's dense profile, to help interpret their recommendations."""
    data = read_labelled_rating_set(spark, data_dir, market)
    return densify_profiles(
        build_user_profiles(data.of_users(data.top_user)),
        build_vocabulary(data.restaurants),
    )


def export_wide_matrices(
    spark: SparkSession,
    data_dir: str,
    market: Market = DEFAULT_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Write restaurant vectors and user profiles with one column per label, for tabular tools.

    The ``matrix`` column is ``restaurant_unit`` or ``restaurant_idf`` for rated restaurants and
    ``user_profile`` for users. The ``label_columns`` table maps labels to column names.
    A vocabulary too large for one table is split across ``restaurant_vectors_2``,
    ``user_profiles_2`` and so on. The returned DataFrame joins these tables back together.
    """
    data = read_labelled_rating_set(spark, data_dir, market)
    vocabulary = build_vocabulary(data.restaurants)
    restaurant_vectors = materialize(data.rated(build_label_vectors(data.restaurants)))
    user_profiles = drop_zero_weights(profile_weights(data.training, data.restaurants))

    def build_matrix(
        name: str, weights: DataFrame, key_col: str, value_col: str
    ) -> DataFrame:
        dense_vectors = collect_dense_vectors(weights, key_col, value_col, vocabulary)
        return dense_vectors.selectExpr(
            f"'{name}' AS matrix", f"{key_col} AS id", "vector"
        )

    unit_matrix = build_matrix(
        "restaurant_unit", restaurant_vectors, "business_id", "unit_weight"
    )
    idf_matrix = build_matrix(
        "restaurant_idf", restaurant_vectors, "business_id", "idf_weight"
    )
    label_to_column = label_columns(vocabulary, reserved=["matrix", "id"])
    columns = list(label_to_column.values())
    matrices = {
        "restaurant_vectors": materialize(unit_matrix.union(idf_matrix)),
        "user_profiles": materialize(
            build_matrix("user_profile", user_profiles, "user_id", "weight")
        ),
    }
    offsets = range(0, max(len(columns), 1), LABELS_PER_TABLE)
    suffixes = ["", *(f"_{index + 1}" for index in range(1, len(offsets)))]
    tables = {
        name
        + suffix: vector_to_columns(
            vectors, columns[offset : offset + LABELS_PER_TABLE], offset
        )
        for name, vectors in matrices.items()
        for offset, suffix in zip(offsets, suffixes)
    }
    tables["label_columns"] = literal_rows(
        spark, list(label_to_column.items()), "label string, name string"
    )
    store = publish(spark, output_dir, tables)
    chunks = (
        DataFrame.union(*(store.read(name + suffix) for name in matrices))
        for suffix in suffixes
    )
    return reduce(lambda left, right: left.join(right, ["matrix", "id"]), chunks)
