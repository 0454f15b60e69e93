"""Hybrid recommendations ranked by the mean of the content and collaborative predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame

from forkcast.models.collaborative import FactorModel
from forkcast.models.content import ContentModel
from forkcast.operators.search import Scoring, top_matches
from forkcast.settings import MAX_RATING, TOP_K, MIN_RATING

BLEND_SCORING = Scoring(
    (ContentModel.term, replace(FactorModel.term, low=MIN_RATING, high=MAX_RATING))
)


def recommend_blend(
    content: ContentModel, factors: FactorModel, seen: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` unseen restaurants for each user present in both models.

    The search ranks directly by the blended score, so it also finds restaurants outside both
    models' own top ``k``. The collaborative prediction is clipped to the rating scale first.
    """
    matches = top_matches(
        content.users.join(factors.users, "user_id"),
        content.restaurants.join(factors.restaurants, "business_id"),
        ("user_id", "business_id"),
        BLEND_SCORING,
        k,
        exclude=seen,
    )
    return matches.selectExpr(
        "user_id",
        "rank",
        "business_id",
        "taste_score AS content_prediction",
        "factors_score AS als_prediction",
        "score",
    )
