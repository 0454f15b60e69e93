"""Export the collaborative model in MLlib's format, for applications without this library."""

import json
import time
import uuid
from itertools import count

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from forkcast.models.collaborative import FactorModel
from forkcast.models.reports import union_users_and_restaurants
from forkcast.operators.literals import literal_rows
from forkcast.sources.files import HadoopFolder


def next_export_folder(spark: SparkSession, root: str, supersede: bool = False) -> str:
    """Return the first unused version folder (``v1``, ``v2``, ...), so nothing is overwritten.

    Raises ``FileExistsError`` if ``root`` contains a completed export, unless ``supersede`` is set.
    """
    folder = HadoopFolder(spark, root)
    next_version = next(
        version for version in count(1) if not folder.exists(f"v{version}")
    )
    if not supersede and any(
        folder.exists(f"v{n}/metadata") for n in range(1, next_version)
    ):
        raise FileExistsError(f"{root} already holds an export.")
    return f"{root}/v{next_version}"


def export_model(model: FactorModel, path: str) -> None:
    """Write the model to a new folder for ``ALSModel.load``, with both id maps as Parquet tables.

    The loaded model scores ``user_idx`` and ``business_idx``, and drops pairs with unknown ids.
    Metadata is written last, so an interrupted export cannot be loaded.
    """
    spark = model.users.sparkSession
    users = model.users.join(model.ids.users, model.user_key)
    restaurants = model.restaurants.join(model.ids.restaurants, "business_id")
    tables = {
        "userFactors": users.selectExpr("user_idx AS id", "factors AS features"),
        "itemFactors": restaurants.selectExpr(
            "business_idx AS id", "factors AS features"
        ),
        **model.ids.tables(),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": {
            "userCol": "user_idx",
            "itemCol": "business_idx",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {"predictionCol": "prediction"},
        "rank": model.settings.factors,
    }
    metadata_df = literal_rows(spark, [(json.dumps(metadata),)], "value string")
    metadata_df.coalesce(1).write.text(f"{path}/metadata")


def load_exported_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Load an export with MLlib and return its vectors as ``(side, id, idx, factors)``."""
    model = ALSModel.load(path)

    def attach_ids(
        vectors: DataFrame, id_map_name: str, index_column: str
    ) -> DataFrame:
        ids = spark.read.parquet(f"{path}/{id_map_name}").withColumnRenamed(
            index_column, "idx"
        )
        return vectors.toDF("idx", "factors").join(ids, "idx")

    return union_users_and_restaurants(
        attach_ids(model.userFactors, "user_index", "user_idx"),
        attach_ids(model.itemFactors, "restaurant_index", "business_idx"),
    )
