"""Test the Chosen Path similarity join against a brute-force comparison of all shingle sets."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from forkcast.llm import queries
from forkcast.llm.chosen_path import (
    SimilarityJoinSettings,
    find_candidate_edges,
    find_component_roots,
)
from forkcast.llm.exact_links import find_exact_edges
from forkcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from forkcast.llm.shingles import shingle_set, minhash_signature
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan, rows


def brute_force_near_duplicates(corpus):
    """Return ``(doc_id, class_id, n_links, class_size)`` rows at a Jaccard threshold of 0.8."""
    shingle_sets = []
    for _, text in corpus:
        words = (text or "").encode().split()
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    degrees = [0] * len(shingle_sets)
    clusters = [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        shorter, longer = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 0 < 4 * longer <= 5 * shorter and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (shorter + longer):
            degrees[a] += 1
            degrees[b] += 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    ids = [doc_id for doc_id, _ in corpus]
    return [
        (
            doc_id,
            min({ids[m] for m in members} - {None}, default=None),
            degree,
            len(members),
        )
        for doc_id, degree, members in zip(ids, degrees, clusters)
    ]


def make_near_duplicates(seed, count, words, most_edits):
    rng = random.Random(seed)
    original = generate_text(seed, words)
    edits = (rng.sample(range(words), rng.randint(1, most_edits)) for _ in range(count))
    return [
        original,
        *(
            replace_words(original, *positions, word=f"e{n}")
            for n, positions in enumerate(edits)
        ),
    ]


@pytest.fixture(scope="module")
def odd_corpus():
    at_threshold = generate_text("tied", 49)
    chain = generate_text("chain", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Two words",
        *(at_threshold, replace_words(at_threshold, 20)),
        *(generate_text("under", 48), replace_words(generate_text("under", 48), 20)),
        *(replace_words(chain, *range(10, end, 10)) for end in range(10, 70, 10)),
        *(
            long_text,
            replace_words(long_text, 29_990),
            long_text[: len(long_text) // 2],
        ),
    ]
    duplicate_text = generate_text("repeated")
    null_id_text = generate_text("nameless")
    duplicate_id_rows = [
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, generate_text("other")),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, at_threshold),
        (None, null_id_text),
    ]


def test_sample_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = brute_force_near_duplicates(list(corpus_texts.items()))
    assert_rows_equal(queries.near_duplicate_classes(spark, corpus_dir), expected)


def test_clustering_handles_threshold_ties_chains_and_edge_cases(spark, odd_corpus):
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, odd_corpus), "n_links")
    )
    assert sorted(map(tuple, clusters_df.collect()), key=repr) == sorted(
        brute_force_near_duplicates(odd_corpus), key=repr
    )


def test_keeps_one_row_per_cluster(spark, odd_corpus):
    corpus_df = with_conflicting_columns(documents(spark, odd_corpus))
    deduplicated_df = drop_near_duplicates(corpus_df)
    expected = {
        row
        for row, assignment in zip(odd_corpus, brute_force_near_duplicates(odd_corpus))
        if row[0] == assignment[1]
    }
    assert (
        deduplicated_df.columns == corpus_df.columns
        and preserves_conflicting_columns(deduplicated_df)
    )
    assert sorted(rows(deduplicated_df.select("doc_id", "text")), key=repr) == sorted(
        expected, key=repr
    )


def test_deduplication_filter_scans_corpus_once(spark, tmp_path):
    corpus = [
        (0, generate_text(0)),
        (1, generate_text(0)),
        (2, replace_words(generate_text(0), 40)),
        (3, generate_text(3)),
    ]
    documents(spark, corpus).write.parquet(f"{tmp_path}/corpus")
    deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/corpus"))
    assert physical_plan(deduplicated_df).count("FileScan") == 1
    assert_rows_equal(deduplicated_df, [corpus[0], corpus[3]])


def test_deduplicates_rows_with_same_id_and_text(spark, cluster_scale):
    records = [
        (doc_id, generate_text(0), f"crawl {n}") for doc_id in (1, 2) for n in range(60)
    ]
    records += [
        (3, generate_text(3), "crawl 0"),
        (4, generate_text(3), "crawl 0"),
        (4, generate_text(3), "crawl 1"),
    ]
    corpus_df = literal_rows(spark, records, "doc_id long, text string, source string")
    assert_rows_equal(
        drop_near_duplicates(corpus_df).drop("source"),
        [(1, generate_text(0)), (3, generate_text(3))],
    )


def test_splitting_hot_groups_and_passages_preserves_all_edges(spark, either_scale):
    passage = generate_text("passage", 60)
    texts = [
        *make_near_duplicates(1, 120, words=120, most_edits=3),
        *[generate_text("copied")] * 100,
        *(f"{passage} {generate_text(n, 1 + n)}" for n in range(80)),
    ]
    settings = SimilarityJoinSettings(bucket_limit=30, block_shingles=8000)
    corpus = list(enumerate(texts))
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, corpus), settings),
        brute_force_near_duplicates(corpus),
    )


def test_counts_dense_group_edges_without_pairwise_comparison(spark):
    near_duplicates_df = documents(
        spark, enumerate(make_near_duplicates(2, 300, words=200, most_edits=1))
    )
    members_df = near_duplicates_df.selectExpr(
        "doc_id set_id", "0 group", "0L pivot", "2L copies", "text"
    )
    members_df = members_df.withColumn("shingles", shingle_set(col("text"), 5))
    edges_df = find_exact_edges(members_df, SimilarityJoinSettings(block_shingles=3000))
    assert_rows_equal(edges_df, [(n, 0, 600) for n in range(301)])


def test_recall_at_threshold_matches_estimate(spark):
    texts = [
        text
        for n in range(1500)
        for text in (generate_text(n, 49), replace_words(generate_text(n, 49), 20))
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        col("doc_id").alias("set_id"),
        minhash_signature(col("text"), 5).alias("signature"),
    )
    settings = SimilarityJoinSettings(recall=0.4)
    edges = rows(find_candidate_edges(signatures_df, settings))
    assert settings.further_runs([]) == 1 and all(a // 2 == b // 2 for a, b in edges)
    assert len(edges) / 1500 == pytest.approx(settings.recall_after([2]), abs=0.12)
    assert (
        find_candidate_edges(signatures_df, replace(settings, recall=0.999)).count()
        >= 1499
    )


def test_deeper_trees_and_higher_recall_require_more_runs():
    settings = SimilarityJoinSettings()
    planned_runs = settings.further_runs([])
    assert (
        settings.further_runs([2] * planned_runs)
        == 0
        < settings.further_runs([12] * planned_runs)
    )
    assert replace(settings, recall=0.9).further_runs([]) < planned_runs
    assert SimilarityJoinSettings(threshold=1).further_runs([]) == 1


def test_shuffled_chain_forms_one_connected_component():
    order = np.random.default_rng(0).permutation(500)
    assert find_component_roots(501, order[:-1], order[1:]).tolist() == [0] * 500 + [
        500
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
