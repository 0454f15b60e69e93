"""Tests that streaming results match batch results despite out-of-order data, failures and restarts."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forkcast.session import configured
from forkcast.settings import TRIGGER_BYTES
from forkcast.sources.json_lines_sql import ACCEPTED_REVIEW_LINES
from forkcast.sources.store import Store
from forkcast.streaming import reviews, serving, users
from tests.exact_queries import STREAMING_QUERIES
from tests.support import (
    add_file,
    assert_results_equal,
    run_sql,
    split_table_randomly,
    stopping,
    write_rows,
)

# Source tables that arrive incrementally for each query. The error monitor is omitted because its
# model needs all reviews up front.
STREAM_SOURCE_TABLES = {
    reviews.stream_review_ingest: ["review_lines"],
    reviews.stream_business_stats: ["review_changes"],
    reviews.stream_trending_restaurants: ["reviews"],
    users.stream_active_users: ["reviews"],
    users.stream_taste_profiles: ["reviews"],
    serving.stream_score_requests: ["score_requests"],
    serving.stream_request_feedback: ["score_requests", "reviews"],
}


class IncrementalDataset:
    """A copy of the dataset whose streaming tables arrive in two randomly split batches."""

    def __init__(self, source_dir: str, work_dir: Path, streaming_tables: list[str]):
        self.data_dir = str(work_dir / "tables")
        self.output_dir = str(work_dir / "output")
        self._parts = {
            table: split_table_randomly(source_dir, table, 2)
            for table in streaming_tables
        }
        ignore_streaming = shutil.ignore_patterns(
            *(f"{table}.parquet" for table in streaming_tables)
        )
        shutil.copytree(source_dir, self.data_dir, ignore=ignore_streaming)

    def deliver(self) -> None:
        for table, batches in self._parts.items():
            add_file(self.data_dir, table, batches.pop())

    def run(self, spark, query):
        return query(spark, self.data_dir, output_dir=self.output_dir)


@pytest.mark.parametrize("query", STREAM_SOURCE_TABLES)
def test_batch_replayed_after_failure_is_applied_exactly_once(
    spark, data_dir, tmp_path, query
):
    dataset = IncrementalDataset(data_dir, tmp_path, STREAM_SOURCE_TABLES[query])
    dataset.deliver()
    with stopping("after", batch_id=0), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        dataset.run(spark, query)
    dataset.deliver()
    assert_results_equal(
        dataset.run(spark, query), run_sql(data_dir, STREAMING_QUERIES[query])
    )


def test_uncommitted_batch_is_reprocessed_on_restart(spark, data_dir, tmp_path):
    query = reviews.stream_review_ingest
    dataset = IncrementalDataset(data_dir, tmp_path, STREAM_SOURCE_TABLES[query])
    dataset.deliver()
    dataset.run(spark, query)
    dataset.deliver()
    with stopping("before", batch_id=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        dataset.run(spark, query)

    assert_results_equal(
        dataset.run(spark, query), run_sql(data_dir, STREAMING_QUERIES[query])
    )
    quarantine_df = (
        Store(spark, dataset.output_dir).read("quarantine").filter("reason IS NOT NULL")
    )
    rejected_lines_sql = (
        f"FROM review_lines ANTI JOIN ({ACCEPTED_REVIEW_LINES}) USING (line_id)"
    )
    assert_results_equal(
        quarantine_df.drop("reason"), run_sql(data_dir, rejected_lines_sql)
    )


def test_error_monitor_resumes_and_aggregates_by_utc_month(spark, data_dir, tmp_path):
    query = serving.stream_error_monitor
    dataset = IncrementalDataset(data_dir, tmp_path, ["reviews"])
    dataset.deliver()
    dataset.deliver()
    one_file_per_batch_conf = {
        TRIGGER_BYTES.key: 1,
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    with configured(spark, one_file_per_batch_conf):
        with stopping("after", batch_id=0), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            dataset.run(spark, query)
        result_df = dataset.run(spark, query)
    assert Store(spark, dataset.output_dir).notes == {"batch_id": 1}
    assert_results_equal(result_df, run_sql(data_dir, STREAMING_QUERIES[query]))


def test_restart_reuses_original_model(spark, data_dir, tmp_path):
    query = serving.stream_score_requests
    dataset = IncrementalDataset(data_dir, tmp_path, STREAM_SOURCE_TABLES[query])
    dataset.deliver()
    dataset.run(spark, query)
    dataset.deliver()
    add_file(
        dataset.data_dir, "reviews", run_sql(data_dir, "FROM reviews WHERE stars < 3")
    )
    assert_results_equal(
        dataset.run(spark, query), run_sql(data_dir, STREAMING_QUERIES[query])
    )


def test_feedback_join_distributes_hot_key_across_tasks(spark, tmp_path):
    join_key = {"user_id": "u", "business_id": "b"}
    event_time = datetime(2024, 5, 1)
    write_rows(
        tmp_path,
        "score_requests",
        [{**join_key, "request_id": 1, "requested_at": event_time}],
    )
    review_rows = [
        {**join_key, "review_id": str(n), "stars": 4, "date": event_time}
        for n in range(100)
    ]
    write_rows(tmp_path, "reviews", review_rows)
    with configured(spark, {"spark.sql.shuffle.partitions": 4}):
        matches_df = serving.stream_request_feedback(spark, str(tmp_path))
    rows_per_task = [
        n for _, n in matches_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == 100 and len(rows_per_task) > 1


def test_resume_fails_without_checkpoint(spark, data_dir, tmp_path):
    Store(spark, str(tmp_path)).commit({}, {"batch_id": 3})
    with pytest.raises(FileNotFoundError, match="cannot be resumed"):
        reviews.stream_review_ingest(spark, data_dir, str(tmp_path))


def test_stream_starts_with_empty_source_directory(
    spark, data_dir, tmp_path, cluster_scale
):
    query = users.stream_taste_profiles
    dataset = IncrementalDataset(data_dir, tmp_path, STREAM_SOURCE_TABLES[query])
    Path(dataset.data_dir, "reviews.parquet").mkdir()
    assert dataset.run(spark, query).isEmpty()
    dataset.deliver()
    dataset.deliver()
    assert_results_equal(
        dataset.run(spark, query), run_sql(data_dir, STREAMING_QUERIES[query])
    )
