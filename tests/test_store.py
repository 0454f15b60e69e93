"""Tests that Store commits are atomic across tables and durable."""

import pyarrow.parquet as pq
import pytest

from forkcast.operators.literals import literal_rows
from forkcast.session import configured
from forkcast.settings import BUCKET_ROWS
from forkcast.sources import store as store_module
from forkcast.sources.store import Append, Store, Upsert
from tests.support import Stopped, assert_rows_equal, stopping


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_rows(spark, rows, "key string, value int")


def test_previous_version_is_readable_after_overwrite(spark, store, pairs):
    for value in (1, 2, 3):
        store.commit({"t": pairs(("a", value))}, {"value": value})
    assert_rows_equal(Store(spark, store.root).read("t"), [("a", 3)])
    first_snapshot = Store(spark, store.root, version=1)
    assert first_snapshot.notes == {"value": 1}
    assert_rows_equal(first_snapshot.read("t"), [("a", 1)])


def test_failed_commit_leaves_all_tables_unchanged(spark, store, pairs):
    store.commit({"t": pairs(("a", 1)), "u": pairs(("a", 1))})
    with stopping("before"), pytest.raises(Stopped):
        store.commit({"t": pairs(("b", 2)), "u": Append(pairs(("b", 2))), "v": pairs()})
    reopened_store = Store(spark, store.root)
    assert reopened_store.tables == ["t", "u"]
    assert_rows_equal(
        reopened_store.read("t").union(reopened_store.read("u")), [("a", 1)] * 2
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, store, pairs):
    concurrent_writer = Store(spark, store.root)
    store.commit({"t": pairs(("a", 1))})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit({"t": pairs(("a", 2))})
    assert_rows_equal(Store(spark, store.root).read("t"), [("a", 1)])


def test_commit_preserves_unrelated_files(store, pairs, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("mine")
    store.commit({"t": pairs(("a", 1))})
    assert (tmp_path / "t" / "notes.txt").read_text() == "mine"


def test_out_of_order_upsert_keeps_latest_record(store, pairs):
    for rows in ([("a", 5), ("b", 1)], [("a", 4), ("b", 2)]):
        store.commit({"t": Upsert(pairs(*rows), ["key"], newest_by=["value"])})
    assert_rows_equal(store.read("t"), [("a", 5), ("b", 2)])
    assert_rows_equal(store.read("t", only=pairs(("b", 0)).select("key")), [("b", 2)])


def test_compaction_preserves_rows(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    writes = [("a", 1), ("b", 1), ("c", 1), ("c", 0), ("a", 0), ("b", 2), ("c", 3)]
    for row in writes:
        upsert = Upsert(pairs(row), ["key"], remove_if="value = 0")
        store.commit({"state": upsert, "log": Append(pairs(row))})
    assert_rows_equal(store.read("state"), [("b", 2), ("c", 3)])
    assert_rows_equal(store.read("log"), writes)
    assert (
        len({path.rpartition("/")[0] for path in store.read("log").inputFiles()}) == 3
    )


def test_key_lookup_prunes_unrelated_buckets(spark, store, pairs, tmp_path):
    with configured(spark, {BUCKET_ROWS.key: 10}):
        for size in (150, 30, 1):
            store.commit(
                {"t": Upsert(pairs(*((str(n), size) for n in range(size))), ["key"])}
            )
    assert store.read("t").count() == 150

    expected = [("0", 1), ("20", 30), ("100", 150)]
    files = list(tmp_path.glob("t/*/key_bucket=*/*.parquet"))
    unrelated_files = [
        f
        for f in files
        if not set(pq.read_table(f)["key"].to_pylist()) & set(dict(expected))
    ]
    corrupted_files = [
        path for path in unrelated_files if path.parent.parent.name.startswith("000001")
    ]
    for path in corrupted_files:
        path.write_text("made unreadable for the test")
    assert len(files) == 16 + 4 and len(corrupted_files) >= 13
    assert_rows_equal(
        Store(spark, store.root).read("t", only=pairs(*expected).select("key")),
        expected,
    )


def test_raises_on_missing_table_or_upsert_key_mismatch(store, pairs):
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.commit({"t": pairs(("a", 1))})
    with pytest.raises(ValueError, match="keyed by"):
        store.commit({"t": Upsert(pairs(("a", 2)), ["key"])})
