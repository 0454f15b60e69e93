"""Exhaustive query tests on degenerate tables and with the large-table strategies.

These tests are slow. Run them with ``pytest -m exhaustive``.
"""

import re

import pytest

from forkcast.cli import get_table_queries
from forkcast.plans.shared_sql import hash_bucket_sql
from tests import odd_rows
from tests.exact_queries import BATCH_QUERIES, STREAMING_QUERIES
from tests.support import add_file, assert_results_equal, rows, run_sql, write_rows

pytestmark = pytest.mark.exhaustive

EXACT_QUERIES = {**BATCH_QUERIES, **STREAMING_QUERIES}
# SQL predicates that select each variant's edge-case rows: (reviews, all other tables).
VARIANTS = {
    "empty": ("false", "false"),
    "odd_rows_only": ("true", "true"),
    "nothing_to_train_on": (f"{hash_bucket_sql('42')} % 100 >= 80", "true"),
}


@pytest.fixture(scope="module", params=VARIANTS)
def degenerate_dir(request, spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    variant_dir = tmp_path_factory.mktemp(request.param)
    reviews_predicate, default_predicate = VARIANTS[request.param]
    write_rows(
        source_dir,
        "reviews",
        [odd_rows.make_review("regular", "plain", 4) for _ in range(60)],
    )
    for table, records in odd_rows.TABLES.items():
        write_rows(source_dir, table, records)
        predicate = reviews_predicate if table == "reviews" else default_predicate
        add_file(
            variant_dir, table, run_sql(source_dir, f"FROM {table} WHERE {predicate}")
        )
    return str(variant_dir)


@pytest.mark.parametrize("query", get_table_queries())
def test_degenerate_tables(spark, degenerate_dir, query):
    result = query(spark, degenerate_dir).toArrow()
    if query in EXACT_QUERIES:
        assert_results_equal(result, run_sql(degenerate_dir, EXACT_QUERIES[query]))
        return
    row_reprs = [repr(row) for row in rows(result)]
    assert not re.search(r"\b(nan|inf)\b", " ".join(row_reprs))
    assert "review_id" in result.column_names or len(set(row_reprs)) == len(row_reprs)
    for key in {"user_id", "business_id", "review_id"} & set(result.column_names):
        source_ids = run_sql(degenerate_dir, f"SELECT {key} FROM reviews")[key]
        assert set(result[key].to_pylist()) <= set(source_ids.to_pylist())


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_large_table_strategies_match_sql(spark, data_dir, cluster_scale, query):
    assert_results_equal(
        query(spark, data_dir), run_sql(data_dir, EXACT_QUERIES[query])
    )
