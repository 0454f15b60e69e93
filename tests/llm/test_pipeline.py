"""End-to-end pipeline tests on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from forkcast.llm.tokenizer import Encoder
from forkcast.operators.literals import literal_rows
from forkcast.operators.materialize import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_texts,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, losing_executors, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our weekly letter."
QUESTION = generate_text("question", 30)


def make_corpus(spark, texts):
    records = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    return with_conflicting_columns(
        literal_rows(spark, records, SCHEMA), "n_removed_lines"
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = literal_rows(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_every_stage_and_keeps_clean_documents(spark, folder):
    clean_texts = {n: generate_text(n, 200) for n in range(6)}
    texts = [(n, f"{text}\n{FOOTER}") for n, text in clean_texts.items()]
    texts += [texts[2], (10, replace_words(clean_texts[1], 100))]
    texts += [(11, f"{generate_text(11)} {QUESTION}"), (12, "spam " * 99)]
    make_corpus(spark, [*texts, *enumerate(EDGE_CASE_TEXTS, 20)]).write.parquet(
        f"{folder}/documents.parquet"
    )

    clean_texts[0] += f"\n{FOOTER}"
    token_counts = (
        Encoder()
        .encode(as_texts(list(clean_texts.values())))
        .value_lengths()
        .to_pylist()
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert_rows_equal(
        packed_df.select("doc_id", "doc_tokens"),
        [(n, token_counts[n] + 1) for n in clean_texts],
    )


def test_boilerplate_removal_preserves_schema_and_drops_only_emptied_documents(
    spark, folder
):
    texts = [
        (1, f"a\n{FOOTER}"),
        (2, f"é\n{FOOTER}"),
        (3, f" \n{FOOTER}"),
        (4, None),
        (None, ""),
    ]
    corpus_df = make_corpus(spark, texts)
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate(spark, corpus_df, folder)
    )
    assert cleaned_df.dtypes == corpus_df.dtypes and preserves_conflicting_columns(
        cleaned_df
    )
    expected = [(*texts[0], len(texts[0][1])), (2, "é", 1), (4, None, 0), (None, "", 0)]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_deduplicates_near_duplicate_pairs_and_removes_quoted_passages(spark, folder):
    a, b, c, d, e, quoted, notice = (generate_text(seed, 100) for seed in "abcdeqn")
    texts = {
        1: [notice],
        2: [a, b],
        3: [a, replace_words(b, 50)],
        4: [c, d],
        5: [c, replace_words(d, 50), notice],
        6: [e, quoted],
        7: [generate_text(7), quoted, notice],
    }
    corpus_df = make_corpus(
        spark, [(n, "\n".join(lines)) for n, lines in [*texts.items(), (8, texts[3])]]
    )
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate(spark, corpus_df, folder), as_table=True
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, folder)
    expected = [(n, "\n".join(texts[n])) for n in (1, 2, 4, 6)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [*expected, (7, generate_text(7))]
    )


def test_empty_input_returns_no_rows(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


@pytest.mark.exhaustive
def test_result_is_unchanged_by_repeated_executor_loss(spark, corpus_dir):
    expected = rows(corpus_pipeline.run(spark, corpus_dir))
    with losing_executors(spark, every_seconds=1):
        assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), expected)
