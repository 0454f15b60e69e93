"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.session import configured
from forkcast.sources.files import HadoopFolder
from forkcast.sources.store import Store, TableWrite

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
# Values already set on the session take precedence over these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    store: Store,
    build_writes: Callable[[DataFrame], Mapping[str, TableWrite]],
    output_mode: str = "append",
) -> None:
    """Process all available input, committing ``build_writes(batch_df)`` for each micro-batch.

    Each commit records its batch ID. If the query stops between that commit and Spark's own, the
    batch is replayed to rebuild Spark's state, and its writes are skipped.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{store.root}/_stream"
    if "batch_id" in store.notes and not HadoopFolder(spark, checkpoint_dir).exists(
        "metadata"
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so what the tables hold cannot be resumed."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_first_batch = "batch_id" not in store.notes
        if is_first_batch or (
            batch_id > store.notes["batch_id"] and get_table_size(batch_df).rows
        ):
            store.commit(build_writes(batch_df), {"batch_id": batch_id})

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    with configured(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONF.items()},
    ):
        query = writer.start()
    query.awaitTermination()
    if "batch_id" not in store.notes:
        # No input files have arrived yet. Commit an empty batch so the tables exist for readers.
        commit_batch(literal_rows(spark, [], stream.schema.toDDL()), -1)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, regardless of how many exact duplicates arrive or how late.

    Streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def union_with_stored(
    store: Store, table: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``df`` with the stored rows that match its keys, for re-aggregation."""
    if table not in store.tables:
        return df
    df = materialize(df)
    return df.union(
        store.read(table, only=df.select(*keys).distinct()).select(*df.columns)
    )
