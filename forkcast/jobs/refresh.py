"""End-to-end refresh job with four stages: load, merge, fit and score.

Each stage reads the persisted output of earlier stages, so it can be run or rerun independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from forkcast.jobs.ingest import read_exports
from forkcast.jobs.serving import score_from_models
from forkcast.operators.ranking import first_per_group
from forkcast.plans.inputs import fit_both_models
from forkcast.session import run_concurrently, new_scratch_path
from forkcast.settings import DEFAULT_ALS, DEFAULT_MARKET, AlsSettings, Market
from forkcast.sources.feeds import ChangeFeed
from forkcast.sources.store import Store, TableWrite, publish
from forkcast.sources.tables import read_table

# Loaded reviews are deduplicated by sorting on these columns descending and keeping the first row.
_REVIEW_PRECEDENCE = ("date", "stars", "user_id", "business_id")


def load_exports(
    spark: SparkSession, business_path: str, review_path: str, output_dir: str
) -> DataFrame:
    """Load the exports into ``businesses`` and ``reviews``, and quarantine rejected records.

    Queries can use ``output_dir`` as their ``data_dir``. Returns the loaded businesses.
    """
    businesses, reviews, quarantine = read_exports(spark, business_path, review_path)
    tables = {"businesses": businesses, "reviews": reviews, **quarantine}
    return publish(spark, output_dir, tables).read("businesses")


def merge_tables(
    spark: SparkSession, data_dir: str, loaded_dir: str, output_dir: str
) -> DataFrame:
    """Merge the raw tables, loaded exports and change feeds into business and review tables.

    Loaded rows are upserted over raw rows by ID, and change records override both. Changes from
    earlier runs are retained, so the feeds can arrive incrementally. Queries can use ``output_dir``
    as their ``data_dir``. Returns the merged businesses.
    """
    store = Store(spark, output_dir)

    def build_writes(
        table: str, feed_name: str, key: str, *order_by: str
    ) -> dict[str, TableWrite]:
        raw = read_table(spark, data_dir, table).withColumn("loaded", lit(False))
        loaded = read_table(spark, loaded_dir, table).withColumn("loaded", lit(True))
        deduped = first_per_group(
            raw.union(loaded), [key], [*map(desc, ("loaded", *order_by))]
        )
        feed = ChangeFeed(store, feed_name, read_table(spark, data_dir, feed_name), key)
        return {
            table: feed.applied_to(deduped.drop("loaded"), unique=True),
            **feed.writes(),
        }

    business_writes, review_writes = run_concurrently(
        spark,
        partial(build_writes, "businesses", "business_changes", "business_id"),
        partial(
            build_writes, "reviews", "review_changes", "review_id", *_REVIEW_PRECEDENCE
        ),
    )
    store.commit(business_writes | review_writes)
    return store.read("businesses")


def fit_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    market: Market = DEFAULT_MARKET,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Fit both models and save them as one new version. Returns the restaurant factors."""
    (content_model, _), (als_model, data) = fit_both_models(
        spark, data_dir, market, settings
    )
    store = Store(spark, model_dir)
    als_model.save(
        store,
        supersede=True,
        extras={**content_model.tables(), "rated": data.rated_pairs},
    )
    return store.read("restaurant_factors")


def run_refresh_job(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    data_dir: str,
    output_dir: str | None = None,
    market: Market = DEFAULT_MARKET,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Load the exports, merge them with the change feeds, fit both models and score the requests.

    The stages write to ``loaded``, ``merged``, ``models`` and ``answers/v<model version>`` under
    ``output_dir``. Returns the scored requests.
    """
    root = output_dir or new_scratch_path(spark, "refresh")
    loaded_dir, merged_dir, model_dir = (
        f"{root}/{name}" for name in ("loaded", "merged", "models")
    )
    load_exports(spark, business_path, review_path, loaded_dir)
    merge_tables(spark, data_dir, loaded_dir, merged_dir)
    fit_models(spark, merged_dir, model_dir, market, settings)
    answers_path = f"{root}/answers/v{Store(spark, model_dir).version}"
    return score_from_models(
        spark, model_dir, f"{data_dir}/score_requests.parquet", answers_path
    )
