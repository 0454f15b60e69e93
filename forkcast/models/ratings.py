"""Prepare training and evaluation ratings from the raw review log."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, desc, expr

from forkcast.functions.ratings import has_valid_stars, truncate_stars
from forkcast.functions.splits import in_training_split
from forkcast.operators.joins import fits_broadcast, lookup_join
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import first_per_group
from forkcast.settings import Market

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingSet:
    """A market's prepared data, reusable without rescanning the raw log.

    Attributes:
        market: The market that the data covers.
        restaurants: All restaurants, including unrated ones.
        users: Users who rated at least one of the restaurants, with ``n_ratings``.
        all_ratings: The ratings of all those users, including duplicates and repeat visits.
        ratings: The ratings of active users, with an ``is_training`` flag.
    """

    market: Market
    restaurants: DataFrame
    users: DataFrame
    all_ratings: DataFrame
    ratings: DataFrame

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return self.ratings.filter("is_training")

    @property
    def held_out(self) -> DataFrame:
        """The held-out split used for evaluation."""
        return self.ratings.filter("NOT is_training")

    @property
    def rated_pairs(self) -> DataFrame:
        """The distinct user-restaurant pairs rated by active users, across both splits."""
        return self.ratings.select(*self.market.user_key, "business_id").distinct()

    @property
    def active_users(self) -> DataFrame:
        """The users with enough ratings to be modelled."""
        return self.users.filter(f"n_ratings >= {self.market.min_user_ratings}")

    @property
    def occasional_ratings(self) -> DataFrame:
        """The ratings of users below the activity threshold."""
        with_counts = lookup_join(self.all_ratings, self.users, self.market.user_key)
        return with_counts.filter(f"n_ratings < {self.market.min_user_ratings}").drop(
            "n_ratings"
        )

    @property
    def top_user(self) -> DataFrame:
        """The active user with the most ratings in each city, with ties broken by lowest id."""
        order = [desc("n_ratings"), "user_id"]
        return first_per_group(self.active_users, self.market.scope, order).drop(
            "n_ratings"
        )

    def rated(self, restaurants: DataFrame) -> DataFrame:
        """Filter ``restaurants`` to those rated by an active user."""
        rated_ids = self.ratings.select("business_id").distinct()
        return restaurants.join(rated_ids, "business_id", "semi")

    def of_users(self, users: DataFrame) -> "RatingSet":
        """Return a view with ``ratings`` filtered to the given distinct users."""
        return replace(
            self, ratings=lookup_join(self.ratings, users, self.market.user_key, "semi")
        )

    def of_restaurants(self, restaurants: DataFrame) -> "RatingSet":
        """Filter to a subset of restaurants and recompute active users from their ratings."""
        restaurants = materialize(restaurants)
        excluded = self.restaurants.join(restaurants, "business_id", "anti")
        filtered_ratings = lookup_join(
            self.all_ratings, excluded, ["business_id"], "anti"
        )
        return _build_rating_set(self.market, restaurants, filtered_ratings)

    def with_latest_held_out(self) -> "RatingSet":
        """Hold out each user's latest review and its duplicates. Requires a ``date`` column."""
        keys = self.market.user_key
        latest = self.ratings.groupBy(*keys).agg(
            expr("max((date, review_id)).review_id latest")
        )
        flagged = lookup_join(self.ratings, latest, keys).withColumn(
            "is_training", expr("review_id <> latest")
        )
        return replace(self, ratings=materialize(flagged.drop("latest")))


def select_valid_ratings(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ids, ``rating`` and ``keep`` columns from reviews with a user id and valid stars."""
    valid_reviews = reviews.filter("user_id IS NOT NULL").filter(has_valid_stars())
    rating = truncate_stars().alias("rating")
    return valid_reviews.select("review_id", "user_id", "business_id", rating, *keep)


def get_restaurant_ratings(
    restaurants: DataFrame,
    reviews: DataFrame,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return valid ratings of the given restaurants, with each restaurant's ``scope`` columns."""
    return lookup_join(
        select_valid_ratings(reviews, keep), restaurants, ["business_id"], take=scope
    )


def count_ratings(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rating rows per key as ``n_ratings``."""
    return ratings.groupBy(*keys).agg(expr("count(*) AS n_ratings"))


def prepare_ratings(
    restaurants: DataFrame, reviews: DataFrame, market: Market, keep: Sequence[str] = ()
) -> RatingSet:
    """Filter reviews to the given restaurants, find active users, and assign the training split.

    The activity filter runs once, before the split. ``keep`` lists extra review columns to retain.
    """
    restaurants = materialize(restaurants)
    if not get_table_size(restaurants).rows:
        _log.warning(
            "No business belongs to %a. Is the city spelled as in the catalog?", market
        )
    all_ratings = get_restaurant_ratings(restaurants, reviews, market.scope, keep)
    # Filtering to a small market can leave tiny partitions, so rebalance them. Skip this for all
    # cities (most rows remain) or a catalog too large to broadcast (the join already shuffles).
    if not market.scope and fits_broadcast(project(restaurants, "business_id")):
        all_ratings = all_ratings.hint("rebalance")
    is_training = in_training_split("review_id", market)
    return _build_rating_set(
        market, restaurants, all_ratings.withColumn("is_training", is_training)
    )


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean rating, or ``None`` if there are no ratings."""
    return ratings.agg(avg("rating")).collect()[0][0]


def _build_rating_set(
    market: Market, restaurants: DataFrame, all_ratings: DataFrame
) -> RatingSet:
    all_ratings = materialize(all_ratings)
    users = materialize(count_ratings(all_ratings, market.user_key))
    ratings = _filter_active_user_ratings(all_ratings, users, market)
    return RatingSet(market, restaurants, users, all_ratings, ratings)


def _filter_active_user_ratings(
    ratings: DataFrame, users: DataFrame, market: Market
) -> DataFrame:
    """Return active users' ratings, materializing them only if the join requires a shuffle."""
    is_active = f"n_ratings >= {market.min_user_ratings}"
    if not fits_broadcast(users):
        users = materialize(users.filter(is_active))
    active = (
        lookup_join(ratings, users, market.user_key).filter(is_active).drop("n_ratings")
    )
    return active if fits_broadcast(users) else materialize(active)
