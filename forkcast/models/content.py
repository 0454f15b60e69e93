"""Content-based filtering: match users' category preferences against restaurant labels.

Each like adds the restaurant's unit-length label vector to the user's profile, and each dislike
subtracts it. Restaurant profiles are IDF-weighted to emphasize rare labels. The prediction is the
cosine similarity of the two profiles, rescaled to the rating range.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forkcast.functions.metrics import ZERO_TOLERANCE, snap_to_zero
from forkcast.functions.ratings import (
    RATING_HALF_RANGE,
    RATING_MIDPOINT,
    cosine_to_rating,
    rating_sign,
)
from forkcast.functions.vectors import collect_map, sparse_dot
from forkcast.models.catalog import build_label_vectors, explode_labels
from forkcast.models.ratings import RatingSet
from forkcast.models.recommender import Recommender
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.operators.materialize import materialize
from forkcast.operators.search import Term
from forkcast.session import run_concurrently
from forkcast.settings import MAX_RATING, LIKE_THRESHOLD, MIN_RATING
from forkcast.sources.store import Store


class ProfileRule(Enum):
    """Determines which user profiles are treated as empty and excluded from predictions.

    ``NORM`` drops profiles whose weights are all zero. ``SIGNED_SUM`` also drops profiles whose
    positive and negative weights sum to zero; see :func:`audit_profiles`.
    """

    NORM = "norm"
    SIGNED_SUM = "signed_sum"


@dataclass(frozen=True)
class ContentModel(Recommender):
    """User and restaurant profiles: a unit label vector, ``taste``, and its original ``norm``."""

    term = Term("taste", RATING_HALF_RANGE, RATING_MIDPOINT, MIN_RATING, MAX_RATING)

    def prediction(self, user_vector: str, restaurant_vector: str) -> Column:
        return cosine_to_rating(sparse_dot(restaurant_vector, user_vector))

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Attribute each prediction's offset from the rating midpoint to the restaurant's labels.

        Returns ``profile_weight``, ``idf`` and ``contribution`` for each pair and ``category``.
        """
        item_cols = ["taste AS labels", "norm * sqrt(size(taste)) AS idf_norm"]
        joined = lookup_join(
            pairs, self.restaurants, ["business_id"], take=item_cols, costly=True
        )
        joined = lookup_join(joined, self.users, self.user_key, costly=True)
        user_weight_sql = "coalesce(try_element_at(taste, category), 0D)"
        return joined.selectExpr(
            "*", "explode(labels) AS (category, share)"
        ).selectExpr(
            *pairs.columns,
            "category",
            f"{user_weight_sql} * norm AS profile_weight",
            "share * idf_norm AS idf",
            f"{RATING_HALF_RANGE}D * {user_weight_sql} * share AS contribution",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the user and restaurant profiles, keyed by table name."""
        return {"user_tastes": self.users, "restaurant_tastes": self.restaurants}

    def save(self, store: Store) -> None:
        """Save the user and restaurant profiles in a single commit."""
        store.commit(self.tables())

    @classmethod
    def load(cls, store: Store) -> "ContentModel":
        """Load a saved model. Prediction does not require the catalog or the ratings."""
        users = store.read("user_tastes")
        scope = users.columns[: users.columns.index("user_id")]
        return cls(users, store.read("restaurant_tastes"), scope)

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether the store contains a complete model."""
        return "user_tastes" in store.tables


def fit_content(
    data: RatingSet,
    users: DataFrame | None = None,
    like_above: int = LIKE_THRESHOLD,
    rule: ProfileRule = ProfileRule.NORM,
) -> ContentModel:
    """Build user profiles from the training ratings, and profiles for all rated restaurants.

    IDF is computed over all labelled restaurants, including unrated ones. User profiles are
    independent, so pass a deduplicated ``users`` DataFrame to build only those users' profiles.
    """
    scope = data.market.scope

    def fit_users() -> DataFrame:
        user_data = data if users is None else data.of_users(users)
        return materialize(build_user_profiles(user_data, like_above, rule))

    def fit_items() -> DataFrame:
        return materialize(
            data.rated(build_restaurant_profiles(data.restaurants, scope))
        )

    return ContentModel(
        *run_concurrently(data.ratings.sparkSession, fit_users, fit_items), scope
    )


def build_user_profiles(
    data: RatingSet,
    like_above: int = LIKE_THRESHOLD,
    rule: ProfileRule = ProfileRule.NORM,
) -> DataFrame:
    """Build unit-length user profiles from training ratings, dropping those ``rule`` excludes."""
    user_key = data.market.user_key
    weights = profile_weights(data.training, data.restaurants, user_key, like_above)
    profiles = build_unit_vectors(drop_zero_weights(weights), user_key, "weight")
    if rule is ProfileRule.NORM:
        return profiles
    eligible_users = audit_profiles(weights, data).filter("kept_by_signed_sum")
    return profiles.join(eligible_users, user_key, "semi")


def build_restaurant_profiles(
    restaurants: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build an IDF-weighted unit vector for each labelled restaurant, dropping zero vectors."""
    return build_unit_vectors(
        build_label_vectors(restaurants, scope), [*scope, "business_id"], "idf_weight"
    )


def signed_weight(like_above: int = LIKE_THRESHOLD) -> Column:
    """Return an aggregate expression that sums ``unit_weight``, negated for dislikes."""
    return F.sum(rating_sign(like_above) * col("unit_weight"))


def profile_weights(
    ratings: DataFrame,
    restaurants: DataFrame,
    user_key: Sequence[str] = ("user_id",),
    like_above: int = LIKE_THRESHOLD,
    gather_users: bool = False,
) -> DataFrame:
    """Compute each user's ``weight`` for every ``category`` they rated. Weights may sum to zero.

    ``gather_users`` shuffles one row per rating instead of one per label, and leaves the result
    partitioned by ``user_id``. Each user's ratings must then fit in a single task.
    """
    labelled = lookup_join(ratings, restaurants, ["business_id"], take=["labels"])
    if gather_users:
        labelled = labelled.repartition("user_id")
    by_label = explode_labels(labelled).groupBy(*user_key, "category")
    return by_label.agg(signed_weight(like_above).alias("weight"))


def drop_zero_weights(weights: DataFrame) -> DataFrame:
    """Drop profile weights within ``ZERO_TOLERANCE`` of zero."""
    return weights.filter(f"abs(weight) > {ZERO_TOLERANCE}")


def explode_profile_weights(profiles: DataFrame) -> DataFrame:
    """Explode user profiles into ``(user_id, category, weight)`` rows with unnormalized weights."""
    entries = profiles.selectExpr(
        "user_id", "norm", "explode(taste) AS (category, share)"
    )
    return entries.selectExpr("user_id", "category", "share * norm AS weight")


def audit_profiles(weights: DataFrame, data: RatingSet) -> DataFrame:
    """Compute each profile's ``norm`` and ``signed_sum``, and flag whether it passes each rule.

    The signed sum excludes the label that sorts last in the vocabulary.
    """
    scope = data.market.scope
    last_label = data.restaurants.groupBy(*scope).agg(
        expr("max(array_max(labels)) AS last")
    )
    profile_stats = (
        scope_join(weights, last_label, scope)
        .groupBy(*data.market.user_key)
        .agg(
            snap_to_zero(expr("sqrt(sum(weight * weight))")).alias("norm"),
            snap_to_zero(expr("sum(IF(category = last, 0, weight))")).alias(
                "signed_sum"
            ),
        )
    )
    return profile_stats.selectExpr(
        "*", "norm <> 0 AS kept_by_norm", "signed_sum <> 0 AS kept_by_signed_sum"
    )


def build_unit_vectors(
    weights: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Aggregate label weights into one L2-normalized vector per key, dropping zero vectors."""
    vectors = weights.groupBy(*keys).agg(
        collect_map("category", value).alias("taste"),
        expr(f"sqrt(sum({value} * {value})) AS norm"),
    )
    return vectors.filter(f"norm >= {ZERO_TOLERANCE}").selectExpr(
        *keys,
        "transform_values(taste, (label, weight) -> weight / norm) AS taste",
        "norm",
    )
