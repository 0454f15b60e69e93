"""Popularity-based fallback recommendations for users that no model covers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from forkcast.functions.metrics import SCORE_SCALE
from forkcast.functions.ratings import is_like
from forkcast.models.ratings import count_ratings
from forkcast.operators.joins import lookup_join, scope_join
from forkcast.operators.materialize import materialize
from forkcast.operators.search import Scoring, Term, top_matches
from forkcast.settings import TOP_K


def count_fans(ratings: DataFrame) -> DataFrame:
    """Count distinct users who liked each restaurant (``n_fans``), omitting those with no likes."""
    likes = ratings.filter(is_like())
    return likes.groupBy("business_id").agg(expr("count(DISTINCT user_id) AS n_fans"))


def rank_by_popularity(ratings: DataFrame, users: DataFrame, k: int | str) -> DataFrame:
    """Return each user's top ``k`` unrated restaurants by ``n_fans``.

    History length and ``k`` are unbounded, so a fixed-size candidate list is not enough. This runs
    a one-dimensional search instead, scaled so that one fan is the smallest tie-breaking increment.
    """
    ratings = materialize(ratings)
    users = materialize(users)
    matches = top_matches(
        users.selectExpr("*", "array(1D) AS fame"),
        count_fans(ratings).selectExpr(
            "business_id", f"array(n_fans / {SCORE_SCALE}) AS fame"
        ),
        ("user_id", "business_id"),
        Scoring((Term("fame"),)),
        k,
        exclude=lookup_join(ratings, users, ["user_id"], "semi"),
    )
    return matches.select("user_id", "rank", "business_id")


def recommend_popular(
    ratings: DataFrame, users: DataFrame, fewer_than: int, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` unrated restaurants by ``n_fans`` for cold-start users in ``users``.

    These users have at most ``fewer_than - 1`` ratings, so ``k + fewer_than - 1`` candidates always
    cover their recommendations and no search is needed.
    """
    ratings = materialize(ratings)
    active_users = count_ratings(ratings, ["user_id"]).filter(
        f"n_ratings >= {fewer_than}"
    )
    cold_start_users = materialize(users.join(active_users, "user_id", "anti"))
    histories = (
        lookup_join(ratings, cold_start_users, ["user_id"], "semi")
        .groupBy("user_id")
        .agg(expr("collect_set(business_id) AS seen"))
    )
    candidates = (
        count_fans(ratings)
        .orderBy(desc("n_fans"), "business_id")
        .limit(k + fewer_than - 1)
        .agg(
            expr(
                "sort_array(collect_list((-n_fans, business_id, n_fans))) AS shortlist"
            )
        )
    )
    unseen = "filter(shortlist, entry -> array_contains(seen, entry.business_id) IS NOT TRUE)"
    return (
        scope_join(cold_start_users.join(histories, "user_id", "left"), candidates, [])
        .selectExpr("user_id", f"posexplode(slice({unseen}, 1, {k})) AS (place, entry)")
        .selectExpr("user_id", "place + 1 AS rank", "entry.business_id", "entry.n_fans")
    )
