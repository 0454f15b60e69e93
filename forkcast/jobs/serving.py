"""Batch inference from saved models, without training or modifying the model directory."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.models.collaborative import FactorModel
from forkcast.models.content import ContentModel
from forkcast.models.requests import Requests
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, write_table
from forkcast.sources.store import Store
from forkcast.sources.tables import SCHEMAS


def recommend_from_model(
    spark: SparkSession, model_dir: str, requests_path: str, answers_path: str
) -> DataFrame:
    """Recommend unseen restaurants for each request using a saved collaborative model.

    The model must have been saved with its ``rated`` pairs. A missing or incomplete model raises an
    error. Cold-start users get no rows. Results are written as plain Parquet.
    """
    store = Store(spark, model_dir)
    model = FactorModel.load(store)
    rated = store.read("rated")
    raw_requests = spark.read.schema(SCHEMAS["recommendation_requests"]).parquet(
        requests_path
    )
    requests = Requests.of(raw_requests)
    seen = lookup_join(rated, requests.users, ["user_id"], "semi")
    recommendations = requests.answer(
        model.for_users(requests.users).recommend(seen, "longest")
    )
    columns = ("request_id", "rank", "user_id", "business_id", "prediction")
    return write_table(recommendations.select(*columns), answers_path)


def score_from_models(
    spark: SparkSession, model_dir: str, requests_path: str, answers_path: str
) -> DataFrame:
    """Score each request with both saved models, returning null where a model has no prediction.

    Results are written as plain Parquet.
    """
    store = Store(spark, model_dir)
    requests = spark.read.schema(SCHEMAS["score_requests"]).parquet(requests_path)
    scored = materialize(requests.drop("requested_at").distinct())
    for name, model_cls in (
        ("content_prediction", ContentModel),
        ("als_prediction", FactorModel),
    ):
        scored = (
            model_cls.load(store)
            .predict(scored, "left")
            .withColumnRenamed("prediction", name)
        )
    return write_table(scored, answers_path)


def read_stored(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the current version of a job's output table for display or export as plain Parquet."""
    return Store(spark, output_dir).read(table)
