"""Helpers for writing tables, comparing results and changing settings within a test."""

import io
import json
import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Literal
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkcast import settings
from forkcast.sources.files import HadoopFolder
from forkcast.sources.tables import SCHEMAS

# Thresholds low enough that a few hundred rows trigger the large-table strategies.
CLUSTER_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.BROADCAST_BYTES.key: -1,
    settings.SLICE_ROWS.key: 25,
    settings.SEARCH_CELL_ROWS.key: 18,
    settings.HEAVY_USER_LIKES.key: 8,
    settings.RATINGS_IN_FLIGHT.key: 1,
    settings.BUCKET_ROWS.key: 1000,
}


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping(moment: Literal["before", "after"], **notes: object) -> Iterator[None]:
    """Simulate a crash at the first commit matching ``notes``, once its rows are written."""
    original_create = HadoopFolder.create

    def failing_create(folder: HadoopFolder, name: str, text: str) -> None:
        is_target_commit = notes.items() <= json.loads(text)["notes"].items()
        if not is_target_commit or moment == "after":
            original_create(folder, name, text)
        if is_target_commit:
            raise Stopped

    with patch.object(HadoopFolder, "create", failing_create):
        yield


@contextmanager
def losing_executors(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = jsc.sc().env()

    def drop_executor_state():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_executor_state)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.statusTracker()
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # Long sessions evict skipped stages first. They wrote nothing, so ignoring them is safe.
    retained_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    return sum(
        sc.statusStore().lastStageAttempt(s).shuffleWriteRecords() for s in retained_ids
    )


def add_file(data_dir: str | Path, table: str, data: pa.Table) -> None:
    """Add one Parquet file to a raw table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(data, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_rows(data_dir: str | Path, table: str, records: list[dict]) -> None:
    """Append records to a raw table, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    add_file(data_dir, table, pa.Table.from_pylist(records, schema))


def split_table_randomly(
    data_dir: str | Path, table: str, num_splits: int
) -> list[pa.Table]:
    """Split a raw table randomly, ignoring time and key order. Duplicates may span splits."""
    data = run_sql(data_dir, f"FROM {table}")
    permutation = np.random.default_rng(0).permutation(len(data))
    return [data.take(indices) for indices in np.array_split(permutation, num_splits)]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the raw tables and return a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def rmse(errors: pd.Series) -> float:
    """Return the root mean squared error."""
    return math.sqrt((errors**2).mean())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is robust to floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], within: float = 1e-9
) -> None:
    """Assert that the rows match in any order, with ``within`` as the float tolerance."""
    actual_rows = rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, within) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_rows_equal(actual, rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if isinstance(value, (str, int, list))]
    timestamps = [value.isoformat() for value in row if hasattr(value, "isoformat")]
    return (
        exact_values,
        timestamps,
        [f"{value + 0.0:.5f}" for value in row if isinstance(value, float)],
    )


def _is_close(actual: object, expected: object, within: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=within, abs_tol=within
        )
    return actual == expected
