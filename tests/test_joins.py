"""Tests for joins, row numbering and materialization under data skew."""

from types import SimpleNamespace

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import desc, spark_partition_id

from forkcast.models.indexes import index_users
from forkcast.models.ratings import count_ratings
from forkcast.operators.joins import lookup_join, repeated_lookup, scope_join
from forkcast.operators.materialize import (
    TableSize,
    materialize,
    project,
    get_table_size,
)
from forkcast.operators.ranking import first_per_group, number_rows, top_per_group
from forkcast.session import configured, get_shared_folder
from tests.support import assert_rows_equal, assert_results_equal, physical_plan

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical and a third have null keys."""
    return spark.range(0, 6000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(facts, table, cluster_scale, how):
    facts = facts.coalesce(3)
    assert_results_equal(
        lookup_join(facts, table, ["key"], how), facts.join(table, "key", how)
    )


def test_lookup_join_balances_hot_keys_duplicates_and_nulls(
    spark, facts, table, cluster_scale
):
    with configured(spark, MANY_PARTITIONS_CONF):
        joined_df = lookup_join(facts, table, ["key"], "left")
        row_counts = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(row_counts) < 6000 / 6


def test_lookup_table_is_broadcast_only_within_threshold(spark, facts, table):
    table = materialize(table)
    conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    for threshold, expected in (
        (get_table_size(table).bytes, True),
        (get_table_size(table).bytes - 1, False),
    ):
        with configured(spark, {**conf, "spark.forkcast.broadcastBytes": threshold}):
            assert (
                "Broadcast" in physical_plan(lookup_join(facts, table, ["key"]))
            ) == expected


def test_repeated_lookup_matches_plain_join(facts, table, either_scale):
    with repeated_lookup(facts.coalesce(3), "key") as join:
        assert_results_equal(join(table), facts.join(table, "key", "left"))


def test_scope_join_avoids_join_for_single_row_table(spark, table):
    df = spark.range(2)
    result_df = scope_join(df, table.filter("key = 4"), [])
    assert "Join" not in physical_plan(result_df)
    assert_rows_equal(result_df, [(0, 4, -4), (1, 4, -4)])
    assert scope_join(df, table.filter("key = 5"), []).isEmpty()


def test_row_numbers_are_consecutive_across_partitions(spark):
    ids_df = spark.range(500).selectExpr("id * 7919 % 500 AS value")
    with configured(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(ids_df, [desc("value")], "number", start=10)
    assert_rows_equal(numbered_df, [(value, 509 - value) for value in range(500)])
    assert number_rows(ids_df.filter("value < 0"), ["value"], "number").isEmpty()
    with pytest.raises(OverflowError):
        number_rows(ids_df, ["value"], "number", start=2**31 - 499)


def test_user_index_matches_mllib_string_indexer(spark):
    ratings_df = spark.range(300).selectExpr("concat('u', id * id % 41) AS user_id")
    indexer = StringIndexer(inputCol="user_id", outputCol="user_idx").fit(ratings_df)
    indexed_df = index_users(count_ratings(ratings_df, ["user_id"])).select(
        "user_idx", "user_id"
    )
    assert_rows_equal(indexed_df, list(enumerate(indexer.labelsArray[0])))


def test_top_per_group_applies_partial_limit_before_shuffle(facts):
    plan = physical_plan(top_per_group(facts, ["key"], ["value"], 3))
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_first_per_group_preserves_existing_rank_column(spark):
    ranked_df = spark.range(4).selectExpr("id % 2 AS key", "id + 10 AS rank")
    assert_rows_equal(first_per_group(ranked_df, ["key"], ["rank"]), [(0, 10), (1, 11)])


@pytest.mark.parametrize("as_table", [False, True])
def test_materialize_measures_nested_column_sizes(spark, as_table):
    df = spark.range(3).selectExpr(
        "'abc' AS `a.b`", "map('k', (1 AS x, array(1, 2) AS y)) AS m"
    )
    materialized_df = materialize(df, as_table)
    assert get_table_size(materialized_df) == TableSize(3, {"a.b": 3 * 11, "m": 3 * 73})
    assert materialize(materialized_df) is materialized_df
    assert get_table_size(materialize(df.limit(0), as_table)) == TableSize(
        0, {"a.b": 0, "m": 0}
    )


def test_table_size_is_recomputed_when_metrics_time_out(spark, monkeypatch):
    monkeypatch.setattr("forkcast.operators.materialize._REPORT_WAIT_SECONDS", 0)
    assert get_table_size(materialize(spark.range(5))) == TableSize(5, {"id": 40})


def test_projection_propagates_only_known_column_sizes(spark):
    df = materialize(spark.range(2).selectExpr("'abc' AS text", "'unused' AS other"))
    assert get_table_size(project(df, "text AS t", "length(text) AS n")) == TableSize(
        2, {"t": 22, "n": 16}
    )
    with pytest.raises(ValueError, match="measured size"):
        get_table_size(project(df, "repeat(text, 9) AS text"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
