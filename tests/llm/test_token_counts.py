"""Test token counts from the shared trie against independent segmentation of each full text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from forkcast.llm import queries
from forkcast.llm.token_counts import (
    UnigramModel,
    count_tokens,
    load_piece_log_probabilities,
    token_totals,
)
from tests.llm.corpus import (
    as_texts,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TINY_MODEL = UnigramModel({" ": -1.0, "a": -1.0, "b": -2.0, "ab": -3.0, " abc": -1.0})


def viterbi(log_probs, text):
    """Return the cost and token count of the best segmentation."""
    unknown_byte_cost = 10 - min(log_probs.values())
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        n_bytes = len(text[end - 1].encode())
        candidates = [
            (best[-1][0] + n_bytes * unknown_byte_cost, best[-1][1] + n_bytes)
        ]
        for start, (cost, n_tokens) in enumerate(best):
            if text[start:end] in log_probs:
                candidates.append((cost - log_probs[text[start:end]], n_tokens + 1))
        best.append(min(candidates))
    return best[-1]


@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("ab éè🙂", max_size=25), min_size=1),
)
@settings(deadline=None, derandomize=True, max_examples=200)
def test_shared_prefix_segmentation_matches_viterbi(log_probs, texts):
    counts = UnigramModel(log_probs).count(as_texts(texts)).to_pylist()
    actual = [(-row["log_probability"], row["n_tokens"]) for row in counts]
    assert actual == [viterbi(log_probs, text) for text in texts]


def test_pretokens_near_trie_depth_limit_match_viterbi():
    log_probs = {"a": -3, "b": -3, "ab": -4, "ba": -5, "ababa": -7}
    texts = [("ab" * 200)[:length] for length in (255, 256, 257, 400)]
    counts = (
        UnigramModel(log_probs).count(as_texts(texts)).field("n_tokens").to_pylist()
    )
    assert counts == [viterbi(log_probs, text)[1] for text in texts]


def test_corpus_counts_match_unigram_tokenizer(spark, corpus_dir, corpus_texts):
    pieces = list(load_piece_log_probabilities().items())
    fallback = [
        (name, -30.0) for name in ("<unk>", *(f"<0x{n:02X}>" for n in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(fallback + pieces, unk_id=0, byte_fallback=True)
    )
    expected = [
        (doc_id, len(tokenizer.encode(f" {text}")) if text else 0)
        for doc_id, text in corpus_texts.items()
    ]
    counts_df = queries.document_token_counts(spark, corpus_dir)
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_handles_ties_long_texts_and_edge_cases(spark):
    expected = [
        (1, "ab", 2),
        (1, "ab", 2),
        (None, "abc", 1),
        (2, None, 0),
        (3, "", 0),
        (4, "é", 3),
    ]
    expected.append((5, "abc " * 300_000, 300_001))
    corpus_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in expected]), "n_tokens"
    )
    counts_df = count_tokens(corpus_df, TINY_MODEL)
    assert preserves_conflicting_columns(counts_df)
    assert_rows_equal(counts_df.select("doc_id", "text", "n_tokens"), expected)
    assert_rows_equal(token_totals(counts_df), [(7, 300_009)])


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_has_zero_tokens(spark, texts):
    counts_df = count_tokens(documents(spark, enumerate(texts)), TINY_MODEL)
    assert_rows_equal(token_totals(counts_df), [(len(texts), 0)])
