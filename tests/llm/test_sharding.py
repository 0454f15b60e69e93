"""Test sharding against a reference hash ring that assigns keys sequentially."""

import zlib
from bisect import bisect_right
from collections import Counter
from itertools import count

import pytest

from forkcast.llm import queries
from forkcast.llm.sharding import HashRing, assign_shards, ring_position, write_shards
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import rows


def assert_balanced(sharded_df, n_shards):
    assignments = rows(sharded_df.select("shard", "slot"))
    loads = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    }
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1


@pytest.mark.parametrize(
    "ring", [HashRing(7, 3), HashRing(5, 40, slack=0.05), HashRing(1, 1)]
)
def test_assigns_keys_clockwise_to_first_shard_with_capacity(spark, ring):
    keys_df = spark.range(1003).withColumn("at", ring_position("id"))
    loads = Counter()
    capacities = ring.capacities(1003)
    expected = []
    for key, position in sorted(keys_df.collect(), key=lambda row: row.at):
        first_node = bisect_right(ring.nodes, position, key=lambda node: node[0])
        clockwise_shards = (
            ring.nodes[node % len(ring.nodes)][1] for node in count(first_node)
        )
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        expected.append((key, position, shard, loads[shard]))
        loads[shard] += 1
    assert set(rows(assign_shards(keys_df.repartition(3), "id", ring))) == set(expected)


def test_adding_shard_or_keys_reassigns_few_keys(spark):
    def get_assignments(n_keys, ring):
        return dict(rows(assign_shards(spark.range(n_keys), "id", ring).drop("slot")))

    before = get_assignments(10_000, HashRing(24))
    for after, max_moved_ratio in (
        (get_assignments(10_000, HashRing(25)), 0.12),
        (get_assignments(10_100, HashRing(24)), 0.03),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_ratio * len(before)


def test_shards_stay_balanced_with_hot_keys_null_keys_and_duplicates(spark):
    corpus_df = documents(
        spark, [(1, "same")] * 200 + [(None, None)] * 90 + [*enumerate("abcdefg")]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(corpus_df, "Shard"), "doc_id", HashRing(24)
    )
    assert_balanced(sharded_df, 24)
    assert sharded_df.count() == 297 and preserves_conflicting_columns(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", HashRing(3)).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50), "id", HashRing(2))
    write_shards(sharded_df, f"{tmp_path}/out", rows_per_file=10)
    assert rows(
        spark.read.parquet(f"{tmp_path}/out").select(*sharded_df.columns)
    ) == rows(sharded_df)
    second_file_rows = spark.read.parquet(f"{tmp_path}/out/shard=0/part=1").collect()
    assert [row.slot for row in second_file_rows] == list(range(10, 20))


def test_report_covers_every_document(spark, corpus_dir, corpus_texts):
    report_df = queries.sharded_documents(spark, corpus_dir)
    assert_balanced(report_df, 24)
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in corpus_texts.items()
    }
    expected = {
        (key, len(text) + 8, zlib.crc32(text), "rows", None)
        for key, text in encoded_texts.items()
    }
    assert set(rows(report_df.drop("shard", "slot"))) == expected
