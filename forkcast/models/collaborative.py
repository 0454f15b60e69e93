"""Collaborative filtering: latent user and restaurant factors learned from ratings alone."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt

from forkcast.functions.ratings import is_like
from forkcast.functions.vectors import dense_dot
from forkcast.models.indexes import IdMaps
from forkcast.models.ratings import RatingSet
from forkcast.models.recommender import Recommender, nearest_neighbours
from forkcast.operators.factorization import RatingMatrix, solve_vectors
from forkcast.operators.joins import broadcast_if_small, lookup_join
from forkcast.operators.materialize import materialize
from forkcast.operators.search import Term
from forkcast.session import run_concurrently
from forkcast.settings import DEFAULT_ALS, IMPLICIT_ALS, TOP_K, AlsSettings
from forkcast.sources.files import HadoopFolder
from forkcast.sources.store import Store, TableWrite


@dataclass(frozen=True)
class FactorModel(Recommender):
    """Predicts the unclipped dot product of the user and restaurant ``factors``.

    Only users and restaurants present in the training data have factors.
    """

    term = Term("factors")

    ids: IdMaps
    settings: AlsSettings

    def prediction(self, user_vector: str, restaurant_vector: str) -> Column:
        return dense_dot(user_vector, restaurant_vector)

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for users with a few ratings each, holding restaurant factors fixed."""
        joined = lookup_join(
            ratings, self.restaurants, ["business_id"], take=["factors"]
        )
        by_user = joined.groupBy(*self.scope, "user_id").agg(
            expr("count(*) AS n_ratings"),
            expr("collect_list((factors, rating)) AS rated"),
        )
        return solve_vectors(by_user, self.settings.reg)

    def similar_restaurants(self, k: int = TOP_K) -> DataFrame:
        """Find each restaurant's nearest neighbours by cosine similarity, skipping zero vectors."""
        with_norm = self.restaurants.withColumn(
            "norm", sqrt(dense_dot("factors", "factors"))
        )
        unit_vectors = with_norm.filter("norm > 0").selectExpr(
            "business_id", "transform(factors, factor -> factor / norm) AS direction"
        )
        return nearest_neighbours(unit_vectors, "business_id", "direction", k)

    def save(
        self,
        store: Store,
        supersede: bool = False,
        label: str | None = None,
        extras: Mapping[str, TableWrite] | None = None,
    ) -> None:
        """Save the factors, both id mappings, the settings and any ``extras`` in a single commit.

        Raises if the store already contains a model, unless ``supersede`` is set. A superseded
        model can still be loaded by its version number.
        """
        self.check_room(store, supersede)
        factor_tables = {
            "user_factors": self.users,
            "restaurant_factors": self.restaurants,
        }
        store.commit(
            {**factor_tables, **self.ids.tables(), **(extras or {})},
            {
                "label": label,
                "scope": list(self.scope),
                "settings": asdict(self.settings),
            },
        )

    @classmethod
    def load(cls, store: Store) -> "FactorModel":
        """Load a saved model. Prediction does not require the catalog or the ratings."""
        return cls(
            store.read("user_factors"),
            store.read("restaurant_factors"),
            store.notes["scope"],
            IdMaps(store.read("user_index"), store.read("restaurant_index")),
            AlsSettings(**store.notes["settings"]),
        )

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether the store contains a complete model."""
        return "user_factors" in store.tables

    @classmethod
    def check_room(cls, store: Store, supersede: bool) -> None:
        """Raise if a model exists and ``supersede`` is false. Call before fitting to fail fast."""
        if cls.is_saved(store) and not supersede:
            raise FileExistsError(f"{store.root} already holds a model.")


def fit_factors(
    data: RatingSet, settings: AlsSettings = DEFAULT_ALS, ids: IdMaps | None = None
) -> FactorModel:
    """Fit an ALS model on the training ratings.

    Each user has a separate index per city in the market's scope. This makes the rating matrix
    block diagonal, so a single fit trains an independent model for every city.
    """
    return _fit(data, data.training, settings, ids or IdMaps.build(data))


def fit_implicit(data: RatingSet, settings: AlsSettings = IMPLICIT_ALS) -> FactorModel:
    """Fit implicit-feedback ALS on like counts per user and restaurant. Scores predict visits."""
    likes = data.training.filter(is_like()).groupBy(
        *data.market.user_key, "business_id"
    )
    implicit_ratings = likes.agg(expr("log2(1 + count(DISTINCT review_id)) AS rating"))
    return _fit(data, implicit_ratings, settings, IdMaps.build(data))


def import_mllib_model(
    path: str, data: RatingSet, settings: AlsSettings = DEFAULT_ALS
) -> FactorModel:
    """Import a saved MLlib ``ALSModel``, or the best model of a saved ``CrossValidatorModel``.

    MLlib does not save id mappings, so they are rebuilt from the original training ``data`` and
    match those of a default ``StringIndexer``. ``settings`` provides the fold-in regularization.
    """
    is_tuned = HadoopFolder(data.ratings.sparkSession, path).exists("bestModel")
    model = ALSModel.load(f"{path}/bestModel" if is_tuned else path)
    settings = replace(settings, factors=model.rank)
    return _build_factor_model(
        model.userFactors, model.itemFactors, data, IdMaps.build(data), settings
    )


def _fit(
    data: RatingSet, ratings: DataFrame, settings: AlsSettings, ids: IdMaps
) -> FactorModel:
    active_ids = ids.for_active_users(data)
    entries = active_ids.attach(ratings).selectExpr(
        "user_idx AS user", "business_idx AS item", "rating"
    )
    model = _build_factor_model(
        *RatingMatrix(entries).factorize(settings), data, active_ids, settings
    )
    return replace(model, ids=ids)


def _build_factor_model(
    users: DataFrame,
    items: DataFrame,
    data: RatingSet,
    ids: IdMaps,
    settings: AlsSettings,
) -> FactorModel:
    """Build a model from user and item ``(index, factors)`` rows, mapping indexes back to ids."""
    scope = data.market.scope
    users = users.toDF("user_idx", "factors").join(
        broadcast_if_small(ids.users), "user_idx"
    )
    restaurants = items.toDF("business_idx", "factors")
    restaurants = restaurants.join(broadcast_if_small(ids.restaurants), "business_idx")
    if scope:
        restaurants = restaurants.join(data.restaurants, "business_id")
    factor_tables = run_concurrently(
        users.sparkSession,
        lambda: materialize(users.select(*scope, "user_id", "factors")),
        lambda: materialize(restaurants.select(*scope, "business_id", "factors")),
    )
    return FactorModel(*factor_tables, scope, ids, settings)
