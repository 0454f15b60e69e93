"""Test template removal on synthetic boilerplate and against a pure-Python reference."""

import re
import unicodedata
from collections import Counter, defaultdict
from math import ceil, log, prod
from unittest.mock import patch

import pytest

from forkcast.llm import line_templates, queries
from forkcast.llm.line_templates import (
    TemplateSettings,
    find_recurring_templates,
    remove_template_lines,
)
from forkcast.operators.materialize import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan

FOOTER = "All rights reserved."


def masked(tokens):
    return tuple("<*>" if re.search("[0-9]", t) else t for t in tokens)


def reference_normalize_token(token):
    word = ""
    for character in token.lower():
        if not (word[-1:].isalnum() and unicodedata.category(character)[0] == "P"):
            word += character
    return word


def reference_remove_templates(texts):
    """Yield the expected ``(doc_id, text, n_removed_lines)`` rows for the default settings."""
    lines, support, occurrences = [], Counter(), defaultdict(list)
    for text in dict.fromkeys(text for _, text in sorted(texts.items()) if text):
        doc_lines = [
            tuple(re.findall("[^ \t]+", line.rstrip("\r"))) for line in text.split("\n")
        ]
        lines += [
            (text, line_no, t)
            for line_no, t in enumerate(doc_lines)
            if "".join(t).strip()
        ]
        variants = set(map(masked, doc_lines))
        support.update(
            (len(t), t[:3], *field) for t in variants for field in enumerate(t)
        )
    for text, line_no, raw_tokens in lines:
        tokens = masked(raw_tokens)
        counts = [
            support[len(tokens), tokens[:3], *field] for field in enumerate(tokens)
        ]
        cluster_size = sorted(counts, reverse=True)[ceil(len(tokens) * 70 / 100) - 1]
        template = tuple(
            t if n >= max(3, cluster_size / 2) else "<*>"
            for t, n in zip(tokens, counts)
        )
        if cluster_size < 3 or set(template) == {"<*>"}:
            template = raw_tokens
        occurrences[template].append((text, line_no))
    length_counts = Counter(len(tokens) for _, _, tokens in lines)
    word_counts = Counter(
        reference_normalize_token(t)
        for _, _, tokens in lines
        if len(tokens) >= 3
        for t in tokens
    )

    def is_recurring(template, n_docs):
        if n_docs < 3 or (
            len(template) >= 3 and len(template) - masked(template).count("<*>") >= 2
        ):
            return n_docs >= 3
        word_probs = [
            word_counts[reference_normalize_token(t)] / word_counts.total()
            for t in template
            if t != "<*>"
        ]
        mean = 2 * length_counts[len(template)] * prod(word_probs)
        return mean == 0 or (
            n_docs > mean and n_docs * log(n_docs / mean) - n_docs + mean >= log(1000)
        )

    removed = {
        loc
        for t, locations in occurrences.items()
        if is_recurring(t, len(dict(locations)))
        for loc in locations[1:]
    }
    passages = defaultdict(list)
    for text, line_no, tokens in lines:
        if len(tokens) > 50:
            passages[tokens].append((text, line_no))
    removed |= {
        loc
        for locations in passages.values()
        if len(dict(locations)) >= 2
        for loc in locations[1:]
    }
    for doc_id, text in texts.items():
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (text, line_no) not in removed
        ]
        yield doc_id, text and "\n".join(retained_lines), len(doc_lines) - len(
            retained_lines
        )


def make_byline(n):
    return f"This was posted by {generate_text(n, 1)} on 2031-01-{n:02} in the news section"


@pytest.fixture(scope="module")
def articles():
    return [
        (n, f"{make_byline(n)}\n{generate_text(n)}\n\nOk then\n{FOOTER}")
        for n in range(1, 41)
    ]


def test_boilerplate_removal_matches_reference_implementation(
    spark, corpus_dir, corpus_texts
):
    cleaned = queries.documents_without_boilerplate(spark, corpus_dir)
    expected = list(reference_remove_templates(corpus_texts))
    assert 100 < sum(n > 0 for _, _, n in expected) < 700
    assert_rows_equal(cleaned, expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(cleaned))


def test_variable_fields_become_wildcards(spark, articles):
    expected = [
        ("This was posted by <*> on <*> in the news section", 40, 1),
        (FOOTER, 40, 1),
    ]
    assert_rows_equal(
        find_recurring_templates(documents(spark, articles)),
        [*expected, ("Ok then", 40, 1)],
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_only_template_lines(spark, articles, keep_first, either_scale):
    expected = [(n, f"{generate_text(n)}\n", 3) for n, _ in articles]
    if keep_first:
        expected[0] = (*articles[0], 0)
    assert_rows_equal(
        remove_template_lines(documents(spark, articles), keep_first=keep_first),
        expected,
    )


def test_removes_short_lines_and_single_word_templates(spark):
    boilerplate = "Advertisement\nRead more\nPage {0}\n{0} of 99\n©2031"
    corpus = [
        (n, f"{generate_text(n)}\n\n\u00a0\n{n}\n{boilerplate.format(n)}")
        for n in range(8)
    ]
    expected = [
        (*corpus[0], 0),
        *((n, f"{generate_text(n)}\n\n\u00a0\n{n}", 5) for n in range(1, 8)),
    ]
    assert_rows_equal(remove_template_lines(documents(spark, corpus)), expected)


def test_ignores_short_lines_likely_to_recur_by_chance(spark, either_scale):
    endings = ["The.", "Sponsored."] * 5 + [generate_text(n, 1) for n in range(30)]
    texts = [
        f"{generate_text(n)}{' the' * 8}\n{ending}" for n, ending in enumerate(endings)
    ]
    texts += ["sponsored and sponsored again"] * 300
    templates = find_recurring_templates(documents(spark, list(enumerate(texts))))
    assert_rows_equal(templates, [("Sponsored.", 5, 1)])


def test_detects_templates_when_all_lines_are_short(spark):
    corpus = [(n, f"{generate_text(n, 2)}\nMenu") for n in range(5)]
    assert_rows_equal(
        find_recurring_templates(documents(spark, corpus)), [("Menu", 5, 0)]
    )


def test_deduplicates_lines_over_fifty_words_across_distinct_texts(spark):
    passage = generate_text("passage", 51)
    at_threshold = generate_text("shorter", 50)
    unshared = generate_text("own")
    first, second = (f"{generate_text(n)}\n{passage}\n{at_threshold}" for n in range(2))
    unchanged = [
        (1, first),
        (4, first),
        (5, f"{unshared}\n{unshared}"),
        (6, f"{unshared}\n{unshared}"),
    ]
    cleaned = remove_template_lines(
        documents(spark, [*unchanged, (2, second), (3, second)])
    )
    deduplicated = [(n, f"{generate_text(1)}\n{at_threshold}", 1) for n in (2, 3)]
    assert_rows_equal(cleaned, [*deduplicated, *((*row, 0) for row in unchanged)])


def test_preserves_duplicate_documents_and_lines_sharing_only_a_prefix(spark):
    texts = [generate_text("copied")] * 10 + [
        f"Once upon a {generate_text(n, 9)}" for n in range(10)
    ]
    texts += [f"{n} {n + 1} {n + 2}\n{generate_text(n)}" for n in range(10)] + [
        "only in here\n" * 10
    ]
    corpus = list(enumerate(texts))
    assert_rows_equal(
        remove_template_lines(documents(spark, corpus)), [(*row, 0) for row in corpus]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(n, 5) for n in range(20_000))
    cases = [
        (None, f"nameless\n{FOOTER}", "nameless", 1),
        (50, f"{FOOTER}\nfirst\n{FOOTER}", f"{FOOTER}\nfirst", 1),
        *[(51, FOOTER, "", 1)] * 2,
        (52, "  All\trights   reserved. \r\n  spaced\t\r\n", "  spaced\t\r\n", 1),
        (53, long_text + f"\n{FOOTER}" * 5000, long_text, 5000),
        *((n, text, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    corpus = documents(spark, [(doc_id, before) for doc_id, before, _, _ in cases])
    cleaned = remove_template_lines(
        with_conflicting_columns(corpus, "n_removed_lines", "line")
    )
    assert preserves_conflicting_columns(cleaned)
    expected = [(doc_id, after, n_removed) for doc_id, _, after, n_removed in cases]
    assert_rows_equal(cleaned.select("doc_id", "text", "n_removed_lines"), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_template_lines(documents(spark, [])).isEmpty()


def test_aggregates_word_counts_before_join(spark):
    texts = [(n, f"{'the cat ' * (10 + n)}\nThe.") for n in range(10)]
    with patch.object(
        line_templates, "lookup_join", wraps=line_templates.lookup_join
    ) as join_spy:
        assert find_recurring_templates(documents(spark, texts)).isEmpty()
    word_join_inputs = [
        call.args[:2] for call in join_spy.call_args_list if call.args[2] == ["word"]
    ]
    assert max(side.count() for sides in word_join_inputs for side in sides) == 1


def test_single_pass_counts_all_lines_and_skips_most_non_target_words(spark):
    texts = [" ".join(f"The, w{n}x{m}" for m in range(20)) for n in range(100)] + [
        "The.",
        "",
    ]
    duplicates = [("the copied text", 2)] * 2
    lines = spark.createDataFrame(
        [(t, None) for t in texts] + duplicates, "line string, copies long"
    )
    target_words = materialize(
        spark.createDataFrame([("the",), ("absent",)], "word string")
    )
    length_counts, word_counts = line_templates._count_lengths_and_words(
        lines, target_words, TemplateSettings()
    )
    assert_rows_equal(length_counts, [(40, 100), (1, 2), (3, 1)])
    count_by_word = dict(word_counts.collect())
    assert count_by_word["the"] == 2001 and len(count_by_word) < 100
