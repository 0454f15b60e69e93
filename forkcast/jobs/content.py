"""Content-based job that turns JSON exports into recommendations and reports."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.jobs.ingest import read_exports
from forkcast.models.catalog import (
    add_restaurant_labels,
    restaurant_details,
    build_vocabulary,
)
from forkcast.models.content import fit_content
from forkcast.models.evaluation import held_out_errors
from forkcast.models.ratings import prepare_ratings
from forkcast.models.reports import category_mix, densify_profiles, with_details
from forkcast.operators.joins import scope_join
from forkcast.operators.materialize import materialize
from forkcast.session import run_concurrently
from forkcast.settings import DEFAULT_MARKET, TOP_K, REPORT_TOP_K, Market
from forkcast.sources.store import publish


def run_content_job(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    output_dir: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Fit and evaluate the content model, and recommend to the most active user.

    A single commit writes the holdout ``errors``, the user's top 10 ``recommendations``, the
    ``category_mix`` of their top 20, their dense label ``profile``, and the quarantined records.

    Returns:
        The top 10 recommendations, with the model's error metrics on every row.
    """
    businesses, reviews, quarantine = read_exports(spark, business_path, review_path)
    businesses = materialize(businesses)
    data = prepare_ratings(add_restaurant_labels(businesses, market), reviews, market)
    model, top_user, vocabulary = run_concurrently(
        spark,
        lambda: fit_content(data),
        lambda: materialize(data.top_user),
        lambda: build_vocabulary(data.restaurants),
    )
    user_model = model.for_users(top_user)
    top_recs = materialize(user_model.top_unseen(data.ratings, REPORT_TOP_K))
    details = restaurant_details(businesses, market)
    store = publish(
        spark,
        output_dir,
        {
            "errors": held_out_errors(model, data),
            "recommendations": with_details(
                top_recs.filter(f"rank <= {TOP_K}"), details
            ),
            "category_mix": category_mix(top_recs, details, market.anchor),
            "profile": densify_profiles(user_model.users, vocabulary),
            **quarantine,
        },
    )
    return scope_join(store.read("recommendations"), store.read("errors"), [])
