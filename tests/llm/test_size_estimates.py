"""Test that optimizer size estimates stay bounded across the many joins of a similarity search."""

import re

from forkcast.llm.chosen_path import SimilarityJoinSettings
from forkcast.llm.near_duplicates import cluster_near_duplicates
from tests.llm.corpus import documents, replace_words, generate_text
from tests.support import assert_rows_equal


def test_size_estimates_do_not_compound_across_joins(spark, capsys):
    corpus = [
        (n, replace_words(generate_text(n // 4, 200), 10 * (n % 4))) for n in range(40)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus), SimilarityJoinSettings(bucket_limit=2)
    )
    assert_rows_equal(clusters_df, [(n, n - n % 4, 3, 4) for n, _ in corpus])

    clusters_df.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert max(int(exponent or 0) for exponent in exponents) < 200
