"""Test phrase and proximity search against a brute-force scan."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from forkcast.llm import postings, queries, queries_sql
from forkcast.llm.decontamination import OverlapRule, drop_contaminated, measure_overlap
from forkcast.llm.phrase_index import PhraseIndex
from forkcast.llm.postings import Postings
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, assert_results_equal, rows


def make_benchmark(spark, items):
    return literal_rows(spark, list(items), "item_id long, text string")


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def scan(text, items, rule):
    """Compute ``(n_words, n_hit, item_ids, contaminated)`` for one text by brute force."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        phrase = tokenize_words(item)
        for offset in range(max(len(phrase) - rule.window + 1, bool(phrase))):
            window = phrase[offset : offset + rule.window]
            for start in (n for n, word in enumerate(words) if word == window[0]):
                lookahead = enumerate(
                    words[start : start + len(window) + rule.slop], start + 1
                )
                ends = [
                    next((end for end, word in lookahead if word == w), None)
                    for w in window
                ]
                if None not in ends:
                    hit_positions.update(range(start, ends[-1]))
                    matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 100 * len(
        hit_positions
    ) >= rule.min_percent * len(words)
    return len(words), len(hit_positions), sorted(matched_ids - {None}), is_contaminated


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries_sql.BENCHMARK_OVERLAP_SQL)
    assert 10 < sum(expected["contaminated"].to_pylist()) < 100
    assert_results_equal(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "rule", [OverlapRule(4), OverlapRule(5, slop=2, min_percent=30)]
)
def test_segmented_index_matches_brute_force_scan(spark, rule, tmp_path, either_scale):
    texts = [
        *(generate_text(n, n, vocabulary=5) for n in range(60)),
        *EDGE_CASE_TEXTS,
        "A-e,I;o a a a a a a",
    ]
    items = [(n % 7, generate_text(f"item{n}", 3 + n, vocabulary=6)) for n in range(9)]
    items += [*enumerate(EDGE_CASE_TEXTS, 10), (None, "a e i o"), (20, "a a a a a")]
    corpus = [*enumerate(texts), (59, texts[59])]
    PhraseIndex.build(documents(spark, corpus), col("doc_id"), f"{tmp_path}/index", 500)
    index = PhraseIndex.load(spark, f"{tmp_path}/index")
    overlap = measure_overlap(index, make_benchmark(spark, items), rule)
    assert_rows_equal(
        overlap, [(doc_id, *scan(text, items, rule)) for doc_id, text in corpus]
    )


def test_blockwise_phrase_search_respects_document_boundaries(spark):
    index = PhraseIndex.build(
        documents(spark, [(1, "a b c d"), (2, "e f")]), col("doc_id")
    )
    phrases = make_benchmark(spark, enumerate(["b c", "d e", "a b c", "f"]))
    matches = index.search(phrases, col("item_id"), window=2, block_bytes=4)
    assert rows(matches.drop("segment", "ordinal")) == [
        (1, 0, 1, 3),
        (1, 2, 0, 3),
        (2, 3, 1, 2),
    ]


def test_drops_rows_with_at_least_five_percent_overlap_regardless_of_id(spark):
    item = generate_text("item", 13)
    at_threshold, below_threshold = (
        f"{generate_text(n, n)} {item.upper()}!" for n in (247, 248)
    )
    clean_rows = [
        (1, below_threshold),
        (None, "fine"),
        (3, None),
        (4, f"{generate_text(4, 50_000)} {item}"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, at_threshold), (None, item)] * 2)
    )
    decontaminated = drop_contaminated(
        corpus, with_conflicting_columns(make_benchmark(spark, [(0, item)] * 2))
    )
    assert decontaminated.columns == corpus.columns and preserves_conflicting_columns(
        decontaminated
    )
    assert_rows_equal(decontaminated.select("doc_id", "text"), clean_rows * 2)


@pytest.mark.parametrize(
    "texts, items", [([], ["a"]), (["a"], []), ([None, ""], [None])]
)
def test_empty_inputs_drop_no_rows(spark, texts, items):
    decontaminated = drop_contaminated(
        documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert decontaminated.count() == len(texts)


def test_postings_encoding_round_trips():
    positions = [0, 127, 128 + 127, 2**14 + 300, 2**21 + 2**15, 2**28 + 2**22, 2**31]
    posting_lists = Postings(
        np.array([*positions, 2**32, 2**33 + 2**30]), np.array([0, 7, 8, 9])
    )
    assert all(
        map(np.array_equal, Postings.decode(posting_lists.encode()), posting_lists)
    )


def test_frequent_phrase_is_intersected_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 100)
    corpus, phrase = (Postings.of_words(np.zeros(n, np.int64), 1) for n in (100, 6))
    batches = list(
        postings.find_windows(corpus, phrase, np.array([0, 6]), width=3, slop=0)
    )
    assert [start.tolist() for _, start, _ in batches] == [list(range(98))] * 4
