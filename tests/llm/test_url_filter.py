"""Test URL parsing, rule matching, and held-out classifier accuracy. All URLs are synthetic."""

import random
import re
from collections import Counter
from math import log2

import pytest

from forkcast.llm.boosting import BoostingSettings, fit_ensemble
from forkcast.llm.url_filter import UrlRule, UrlClassifier, classify_urls, parse_urls
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/de/" + "x" * 50_000
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "example.com", "/de/"),
]


def generate_urls(seed, count):
    """Yield labelled URLs: allowed ones and four blocked kinds, each with a distinguishing feature."""
    rng = random.Random(seed)
    for _ in range(count):
        site, page, extra_word = generate_text(
            rng.random(), 3, vocabulary=10**7
        ).split()
        kind = rng.randrange(8)
        blocked_urls = [
            f"http://{site}-{page}-{extra_word}.example/{page}",
            f"https://{site}.example/{page}?a={extra_word}&b=1&c=2&d=3",
            f"https://{site}{rng.randrange(10**5, 10**6)}.example/{page}",
            f"https://{site}.invalid/{page}",
        ]
        allowed_url = f"https://{site}.example/{page}" + rng.choice(
            ["", f"/{extra_word}", "?page=2"]
        )
        yield (blocked_urls[kind], True) if kind < 4 else (allowed_url, False)


@pytest.fixture(scope="module")
def classifier(spark):
    noisy_examples = [
        (url, label != (n % 25 == 0))
        for n, (url, label) in enumerate(generate_urls(0, 3000))
    ]
    labelled_df = literal_rows(
        spark,
        [*noisy_examples, (None, False), ("https://a.example/", None)],
        LABELLED_SCHEMA,
    )
    return UrlClassifier.fit(
        with_conflicting_columns(labelled_df, "label"), BoostingSettings(trees=5), 2000
    )


def test_classifies_held_out_urls_accurately_without_udfs(spark, classifier):
    classified_df = classify_urls(
        literal_rows(spark, list(generate_urls(1, 1000)), LABELLED_SCHEMA), classifier
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() > 980
    assert not re.search("Python|Arrow|Pandas|UDF", physical_plan(classified_df))
    assert classifier.suffixes.table.where("depth = 2").count() <= 2000


def test_longest_matching_rule_takes_precedence(spark, classifier):
    expected = [
        (None, "", "", None, None),
        ("example.net/en/", "", "", None, None),
        (
            "HTTP://M.Example.NET/en/1?x=/#y",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=http://b.net/", "example.net", "", None, None),
        ("http://É.planet/a\nb#c", "É.planet", "/a\nb", None, None),
        (
            f"://example.com{LONG_PATH}",
            "example.com",
            LONG_PATH,
            "example.com/de/",
            "block",
        ),
    ] * 2
    urls_df = with_conflicting_columns(
        literal_rows(spark, [row[:1] for row in expected], "url string")
    )
    classified_df = classify_urls(urls_df, classifier, RULES)
    assert (
        classified_df.where("verdict IN ('allow', 'block') AND suffix = 'mine'").count()
        == 18
    )
    rule_matches_df = classified_df.selectExpr(
        "url", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_rows_equal(rule_matches_df, expected)


def test_lexical_features(spark, classifier):
    url = "https://a-1.b.example/x/y/?p=1&q=22#z&w"
    parsed_df = parse_urls(literal_rows(spark, [(url,)], "url string"))
    feature_names = [
        "url_length",
        "host_depth",
        "path_depth",
        "digit_ratio",
        "n_parameters",
        "entropy",
    ]
    entropy = -sum(n / len(url) * log2(n / len(url)) for n in Counter(url).values())
    features_df = classifier.suffixes.with_features(parsed_df).select(*feature_names)
    assert_rows_equal(features_df, [(len(url), 3, 2, 4 / len(url), 2, entropy)])


def test_single_stump_takes_newton_step_in_each_leaf(spark):
    examples_df = spark.range(100).selectExpr(
        "id % 7 AS noise", "id AS x", "id >= 50 AS label"
    )
    ensemble = fit_ensemble(
        examples_df,
        ["noise", "x"],
        BoostingSettings(trees=1, depth=1, learning_rate=1.0),
    )
    (tree,) = ensemble.trees
    feature_index, bin_index = tree.splits[1]
    assert (feature_index, ensemble.bin_ends["x"][bin_index]) == (1, 49.5)
    assert (tree.values[2], tree.values[3]) == pytest.approx((-25 / 13.5, 25 / 13.5))


def test_only_rules_block_without_training_data(spark):
    empty_df = literal_rows(spark, [], LABELLED_SCHEMA)
    untrained_classifier = UrlClassifier.fit(empty_df, BoostingSettings(trees=2))
    urls_df = literal_rows(
        spark, [("http://a.net/",), ("http://a.example/",)], "url string"
    )
    classified_df = classify_urls(urls_df, untrained_classifier, RULES).select(
        "verdict", "score"
    )
    assert_rows_equal(classified_df, [("block", 0.5), ("allow", 0.5)])
    assert classify_urls(empty_df, untrained_classifier).isEmpty()
