"""Recommendation requests, grouped so that each user's recommendations are computed only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize
from forkcast.settings import TOP_K


@dataclass(frozen=True)
class Requests:
    """Valid requests, each with a non-null ``user_id`` and a positive ``top_k``.

    Attributes:
        rows: Deduplicated requests with their ``top_k``.
        users: One row per requesting user, with their maximum ``top_k`` as ``longest``.
    """

    rows: DataFrame
    users: DataFrame

    @classmethod
    def of(cls, raw: DataFrame) -> "Requests":
        """Filter and deduplicate raw requests. A null ``top_k`` defaults to ``TOP_K``."""
        rows = raw.selectExpr(
            "request_id", "user_id", f"coalesce(top_k, {TOP_K}) AS top_k"
        )
        rows = materialize(rows.filter("user_id IS NOT NULL AND top_k > 0").distinct())
        return cls(
            rows,
            materialize(rows.groupBy("user_id").agg(expr("max(top_k) AS longest"))),
        )

    def answer(self, recs: DataFrame) -> DataFrame:
        """Return the user's first ``top_k`` recommendations for each request.

        The join key is user and rank, so the join never produces rows beyond a request's ``top_k``.
        """
        recs = materialize(recs)
        lengths = recs.groupBy("user_id").agg(expr("max(rank) AS length"))
        requested_ranks = lookup_join(self.rows, lengths, ["user_id"]).selectExpr(
            "request_id",
            "user_id",
            "explode(sequence(1, least(top_k, length))) AS rank",
        )
        return lookup_join(requested_ranks, recs, ["user_id", "rank"], costly=True)
