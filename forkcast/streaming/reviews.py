"""Streaming tables derived from reviews: ingested reviews, business statistics and trends."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, window

from forkcast.functions.ratings import has_valid_stars
from forkcast.models.catalog import in_market
from forkcast.operators.changes import get_latest_changes, filter_newer_changes
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize
from forkcast.operators.ranking import first_per_group, top_per_group
from forkcast.settings import ALL_CITIES_MARKET, TOP_K, Market
from forkcast.sources.json_lines import REVIEW_FORMAT, accepted, parse_lines, rejected
from forkcast.sources.store import Append, Store, Upsert, TableWrite
from forkcast.sources.tables import read_table, stream_table
from forkcast.streaming.sink import (
    run_available_now,
    deduplicate_stream,
    union_with_stored,
)

TREND_WINDOW = "28 days"
TREND_SLIDE = "7 days"


def stream_review_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines and upsert reviews, keeping the row with the highest ``line_id`` per review.

    Rejected lines are appended to ``quarantine`` with their ``line_id`` and a reason.
    """
    store = Store(spark, output_dir)

    def ingest_batch(batch_df: DataFrame) -> Mapping[str, TableWrite]:
        latest_reviews = first_per_group(
            accepted(batch_df), ["review_id"], [desc("line_id")]
        )
        return {
            "reviews": Upsert(latest_reviews, ["review_id"], newest_by=["line_id"]),
            "quarantine": Append(rejected(batch_df, REVIEW_FORMAT)),
        }

    lines = stream_table(spark, data_dir, "review_lines")
    run_available_now(parse_lines(lines, REVIEW_FORMAT), store, ingest_batch)
    reviews = store.read("reviews")
    return reviews.select(
        "review_id", "line_id", "user_id", "business_id", "stars", "date"
    )


def stream_business_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each business's review count and mean stars as reviews are updated and deleted.

    The ``ledger`` table stores each review's current state. A newer change retracts the review's
    previous contribution and adds the new one, so only the affected businesses are rewritten.
    """
    store = Store(spark, output_dir)
    if "ledger" not in store.tables:
        reviews = read_table(spark, data_dir, "reviews").select(
            "review_id", "business_id", "stars"
        )
        null_change_columns = (
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        ledger = materialize(reviews.distinct().selectExpr("*", *null_change_columns))
        store.commit(_build_ledger_upserts(ledger, _to_stat_deltas(ledger, 1)))

    def apply_changes(changes: DataFrame) -> Mapping[str, TableWrite]:
        latest_changes = materialize(get_latest_changes(changes, "review_id"))
        stored_reviews = materialize(
            store.read("ledger", only=latest_changes.select("review_id"))
        )
        updates = materialize(
            filter_newer_changes(latest_changes, stored_reviews, "review_id")
        )
        retractions = _to_stat_deltas(
            stored_reviews.join(updates, "review_id", "semi"), -1
        )
        deltas = _to_stat_deltas(updates, 1).union(retractions)
        return _build_ledger_upserts(
            updates, union_with_stored(store, "stats", deltas, ["business_id"])
        )

    change_feed = stream_table(spark, data_dir, "review_changes").selectExpr(
        "review_id",
        "business_id",
        "IF(is_deleted, NULL, stars) stars",
        "changed_at",
        "change_id",
    )
    run_available_now(change_feed, store, apply_changes)
    mean_stars_expr = "double(total_stars) / n_reviews AS mean_stars"
    return store.read("stats").selectExpr("business_id", "n_reviews", mean_stars_expr)


def stream_trending_restaurants(
    spark: SparkSession,
    data_dir: str,
    market: Market = ALL_CITIES_MARKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each city's ten most reviewed restaurants per four-week window, sliding weekly.

    Counts never decrease, so only the previous top ten and the updated counts need to be reranked.
    """
    store = Store(spark, output_dir)
    businesses = read_table(spark, data_dir, "businesses")
    city_lookup = materialize(
        businesses.filter(in_market(market)).select("business_id", "city")
    )
    group_keys = ["window_start", "city"]
    rank_order = [desc("n_reviews"), "business_id"]

    def rerank(counts: DataFrame) -> Mapping[str, TableWrite]:
        counts_with_city = lookup_join(counts, city_lookup, ["business_id"])
        batch_top_k = top_per_group(
            counts_with_city, group_keys, rank_order, TOP_K
        ).drop("rank")
        candidates = union_with_stored(store, "trending", batch_top_k, group_keys)
        latest_counts = first_per_group(
            candidates, [*group_keys, "business_id"], rank_order
        )
        top_k = top_per_group(latest_counts, group_keys, rank_order, TOP_K)
        return {"trending": Upsert(top_k, [*group_keys, "rank"], bucket_by=group_keys)}

    reviews = stream_table(spark, data_dir, "reviews").filter(has_valid_stars())
    valid_reviews = reviews.select("review_id", "business_id", "stars", "date").dropna()
    windowed_counts = (
        deduplicate_stream(valid_reviews, ["review_id"])
        .groupBy(window("date", TREND_WINDOW, TREND_SLIDE), "business_id")
        .agg(expr("count(*) AS n_reviews"), expr("avg(stars) AS mean_stars"))
        .selectExpr(
            "window.start AS window_start", "business_id", "n_reviews", "mean_stars"
        )
    )
    run_available_now(windowed_counts, store, rerank, "update")
    return store.read("trending").select(
        *group_keys, "rank", "business_id", "n_reviews", "mean_stars"
    )


def _to_stat_deltas(reviews: DataFrame, sign: int) -> DataFrame:
    """Convert reviews to signed count and star deltas. Decimals make retractions cancel exactly."""
    valid_reviews = reviews.filter("business_id IS NOT NULL").filter(has_valid_stars())
    stars_delta_expr = f"CAST({sign} * stars AS decimal(38, 16)) AS total_stars"
    return valid_reviews.selectExpr(
        "business_id", f"{sign}L AS n_reviews", stars_delta_expr
    )


def _build_ledger_upserts(
    ledger_rows: DataFrame, partial_stats: DataFrame
) -> Mapping[str, TableWrite]:
    totals = partial_stats.groupBy("business_id").agg(
        expr("sum(n_reviews) AS n_reviews"), expr("sum(total_stars) AS total_stars")
    )
    return {
        "ledger": Upsert(ledger_rows, ["review_id"]),
        "stats": Upsert(totals, ["business_id"], remove_if="n_reviews = 0"),
    }
