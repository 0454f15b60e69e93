"""Mappings from string ids to the dense integer indexes required for matrix factorisation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from forkcast.models.ratings import RatingSet
from forkcast.operators.joins import fits_broadcast, lookup_join
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import number_rows
from forkcast.session import run_concurrently


def index_users(
    users: DataFrame, scope: Sequence[str] = (), start: int = 0
) -> DataFrame:
    """Add ``user_idx``, ordered by ``n_ratings`` descending and then by id."""
    return number_rows(users, [desc("n_ratings"), "user_id", *scope], "user_idx", start)


def index_restaurants(restaurants: DataFrame, start: int = 0) -> DataFrame:
    """Add ``business_idx``, in code point order of the id."""
    return number_rows(restaurants, ["business_id"], "business_idx", start)


def index_new_users(
    id_map: DataFrame, users: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return mappings for users missing from ``id_map``, continuing its index sequence."""
    id_map = materialize(id_map)
    new = index_users(
        users.join(id_map, [*scope, "user_id"], "anti"),
        scope,
        get_table_size(id_map).rows,
    )
    return project(new, *id_map.columns)


def index_new_restaurants(id_map: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return mappings for restaurants missing from ``id_map``, continuing its index sequence."""
    id_map = materialize(id_map)
    new = index_restaurants(
        restaurants.join(id_map, "business_id", "anti"), get_table_size(id_map).rows
    )
    return project(new, *id_map.columns)


@dataclass(frozen=True)
class IdMaps:
    """A model's id-to-index mappings for users and restaurants."""

    users: DataFrame
    restaurants: DataFrame

    @classmethod
    def build(cls, data: RatingSet, catalog: DataFrame | None = None) -> "IdMaps":
        """Index users and restaurants from 0, optionally using a wider restaurant ``catalog``."""
        catalog = data.restaurants if catalog is None else catalog
        users, restaurants = run_concurrently(
            data.users.sparkSession,
            lambda: index_users(data.users, data.market.scope),
            lambda: index_restaurants(catalog.select("business_id")),
        )
        return cls(project(users, *data.market.user_key, "user_idx"), restaurants)

    def extended(self, data: RatingSet) -> "IdMaps":
        """Add new ids from ``data``. Existing ids keep their index, even if no longer present."""

        def extend_users() -> DataFrame:
            new = index_new_users(self.users, data.users, data.market.scope)
            return materialize(self.users.union(new))

        def extend_restaurants() -> DataFrame:
            new = index_new_restaurants(self.restaurants, data.restaurants)
            return materialize(self.restaurants.union(new))

        return IdMaps(
            *run_concurrently(self.users.sparkSession, extend_users, extend_restaurants)
        )

    def for_active_users(self, data: RatingSet) -> "IdMaps":
        """Return id maps that cover ``data.ratings`` with the same indexes but are cheaper to join.

        The user map is filtered to active users only if it is too large to broadcast.
        """
        if fits_broadcast(self.users):
            return self
        active = lookup_join(
            self.users, data.active_users, data.market.user_key, "semi"
        )
        return replace(self, users=materialize(active))

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Add ``user_idx`` and ``business_idx`` to ratings."""
        user_key = [name for name in self.users.columns if name != "user_idx"]
        with_users = lookup_join(ratings, self.users, user_key)
        return lookup_join(
            with_users, self.restaurants, ["business_id"], keys_from=ratings
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the id maps keyed by table name."""
        return {"user_index": self.users, "restaurant_index": self.restaurants}
