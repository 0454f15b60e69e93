"""Test document quality metrics against SQL, and host filtering on known failure rates."""

import numpy as np
import pytest

from forkcast.llm import queries, queries_sql
from forkcast.llm.quality import (
    TEXT_METRICS,
    drop_low_quality,
    fit_prior,
    evaluate_documents,
)
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import (
    run_corpus_sql,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, assert_results_equal, rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def hosted(spark):
    """Build a corpus with 20 good hosts, a large low-quality one, and one too small to reject."""
    counts_by_host = {f"sound{n}": (27 + n % 3, 3 - n % 3) for n in range(20)}
    counts_by_host |= {"farm": (60, 240), "unlucky": (1, 2), None: (1, 9)}
    records = [
        (None, text, host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [generate_text(host)] * n_passing + ["too short"] * n_failing
    ]
    return with_conflicting_columns(
        literal_rows(spark, records, SCHEMA), "kept", "n_words"
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries_sql.DOCUMENT_QUALITY_SQL)
    assert_results_equal(queries.document_quality(spark, corpus_dir), expected)


def test_metrics_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0, 1),
        "a a a a": (4, 4, 0, 0, 4, 1),
        "é\u00a0🙂 <b>\x0b#": (3, 7, 3, 0, 0, 1),
        "a b c\na b c\r\n\n\na b c\nd": (10, 10, 0, 1, 9, 4),
        "ab\n" * 200_000: (200_000, 400_000, 0, 199_999, 200_000, 200_000),
    }
    records = [(n, text, None) for n, text in enumerate(expected)] * 2
    metrics_df = evaluate_documents(literal_rows(spark, records, SCHEMA)).select(
        "doc_id", *TEXT_METRICS
    )
    assert_rows_equal(
        metrics_df, [(n, *values) for n, values in enumerate(expected.values())] * 2
    )


def test_metric_at_threshold_passes(spark):
    words = [f"w{n}" for n in range(60)]
    texts = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        " ".join(words[:45] + words[:15]): [],
        " ".join(words[:44] + words[:16]): ["repeated_words"],
        " ".join(words) + "#" * 18: [],
        " ".join(words) + "#" * 19: ["symbols"],
    }
    records = [(n, text, None) for n, text in enumerate(texts)]
    evaluated_df = evaluate_documents(literal_rows(spark, records, SCHEMA))
    assert_rows_equal(
        evaluated_df.select("doc_id", "failed_rules"), list(enumerate(texts.values()))
    )


def test_rejects_host_only_with_sufficient_evidence(hosted, either_scale):
    passing_pdf = evaluate_documents(hosted).where("size(failed_rules) = 0").toPandas()
    assert (passing_pdf.kept == (passing_pdf.host != "farm")).all()
    failure_rates = passing_pdf.groupby("host").host_rate.first()
    assert 0.75 < failure_rates["farm"] < 0.8 and 0.1 < failure_rates["unlucky"] < 0.5


def test_filter_is_consistent_with_report(hosted, either_scale):
    filtered_df = drop_low_quality(hosted)
    assert filtered_df.columns == hosted.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert rows(filtered_df.select("source")) == rows(
        evaluate_documents(hosted).where("kept").select("host")
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 4000)).tolist())
    prior = fit_prior(literal_rows(spark, list(counts), "n_docs long, n_failed long"))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(literal_rows(spark, [], SCHEMA)).isEmpty()
