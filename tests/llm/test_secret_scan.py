"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkcast.llm import queries
from forkcast.llm.secret_scan import SecretScanner, scan_secrets, window_entropies
from tests.llm.corpus import (
    as_texts,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

RANDOM_KEY = "q7Zp2LxV9mKd4TfB8sWn3HcY"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token Api_KEY ſecret = ' é abc AKIA".split(),
    ": ",
    " ",
    "Q7" * 4,
    "0f" * 6,
]


def match_known_patterns(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(text, scanner=None):
    spans = (scanner or SecretScanner()).scan_all(as_texts([text]))[0].as_py()
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@given(st.text("abc012", max_size=60), st.integers(1, 20))
@settings(deadline=None, derandomize=True)
def test_incremental_entropy_matches_per_window_recomputation(text, width):
    windows = [Counter(text[n : n + width]) for n in range(len(text) - width + 1)]
    expected = [
        -sum(c / width * log2(c / width) for c in counts.values()) for counts in windows
    ]
    assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-9)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, derandomize=True, max_examples=400)
def test_known_patterns_are_always_reported(text):
    assert [
        span for span in scan_spans(text) if span[0] != "entropy"
    ] == match_known_patterns(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.digits + "ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_nearly_all_random_keys(alphabet):
    rng, scanner = random.Random(0), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    assert sum(bool(scanner.scan(f"use {key} here")) for key in keys) >= 495


def test_reports_only_high_entropy_substring():
    ((kind, start, end),) = scan_spans("é " + "A" * 100 + RANDOM_KEY + "A" * 100)
    assert kind == "entropy" and 92 < start <= 102 and 126 <= end < 136


@pytest.mark.parametrize(
    "harmless",
    [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-jump/why_big_fonts_vex",
        "blog/2031/07/why-big-fjords-vex-quick-nymphs",
        "9f1c07be-52d4-4a68-b3e0-7c91d5f28a46",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert scan_spans(harmless, SecretScanner(allow_list=())) and not scan_spans(
        harmless
    )


def test_allow_list_never_suppresses_known_patterns():
    assert scan_spans("AKIA" + "EXAMPLE" * 3) == [("access", 0, 25)]


def test_scans_edge_case_rows_and_end_of_long_text(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        (1, None),
        (2, ""),
        *[(None, RANDOM_KEY)] * 2,
        (3, f"{long_text} {RANDOM_KEY}"),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, texts), "secrets")
    )
    assert (
        preserves_conflicting_columns(scanned_df)
        and scan_secrets(documents(spark, [])).isEmpty()
    )
    expected = [(1, []), (2, []), (None, [0]), (None, [0]), (3, [len(long_text) + 1])]
    assert_rows_equal(scanned_df.select("doc_id", "secrets.start"), expected)


def test_report_lists_spans_and_digest_per_document(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in corpus_texts.items():
        spans = match_known_patterns(text or "")
        kind_counts = Counter(kind for kind, _, _ in spans)
        pattern_spans_str, all_spans_str = (
            ",".join("{}:{}:{}".format(*span) for span in span_list)
            for span_list in (spans, scan_spans(text))
        )
        digest = hashlib.sha256(pattern_spans_str.encode()).hexdigest()
        counts = (kind_counts[kind] for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *counts, digest, all_spans_str))
    assert_rows_equal(queries.document_secrets(spark, corpus_dir), expected)
