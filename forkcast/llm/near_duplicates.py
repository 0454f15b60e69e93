"""Match documents by word shingle overlap, and group them into near-duplicate clusters.

Exact duplicates are first collapsed into one weighted set. A Chosen Path search then assigns the
sets to candidate groups, within which matches are verified exactly. There are no false positives, and
the false negative rate is bounded by :class:`~forkcast.llm.chosen_path.SimilarityJoinSettings`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from forkcast.llm.chosen_path import SimilarityJoinSettings, find_candidate_edges
from forkcast.llm.exact_links import find_exact_edges
from forkcast.llm.rows import content_hash, document_key, unwrap_columns, wrap_columns
from forkcast.llm.shingles import shingle_set, minhash_signature
from forkcast.operators.graph import find_connected_components
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.operators.ranking import first_per_group


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows with a self-join on the Jaccard similarity of shingle sets.

    Each input row produces one output row. The threshold is inclusive. Duplicate rows are matched
    like any others. A text with no words, including a null or empty one, matches nothing. A null
    ``doc_id`` is the cluster id only if the cluster has no other id. Other columns are ignored.

    Returns:
        ``doc_id``, ``class_id`` (the lowest id in the connected component), ``n_links`` (the
        number of other rows that match directly) and ``class_size``.
    """
    signatures = _compute_signatures(documents, settings)
    doc_keys = signatures.select("key.doc_id", "key.digest")
    return lookup_join(
        doc_keys, _classes(documents, signatures, settings), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(representative.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, with its columns unchanged.

    The row with the lowest ``doc_id`` is kept, and a content hash breaks ties.
    Filtering takes one pass. Only rows that share both id and text need a second.
    """
    signatures = _compute_signatures(documents, settings)
    clusters = _classes(documents, signatures, settings).select(
        "digest", "representative"
    )
    duplicate_keys = signatures.groupBy("key").count().filter("count > 1")
    ties = duplicate_keys.selectExpr(
        "key.digest", "key AS representative", "true AS tied"
    )
    representatives = materialize(clusters.join(ties, clusters.columns, "left"))

    keyed = wrap_columns(documents, key=document_key(), tie=content_hash(documents))
    with_digest = keyed.withColumn("digest", col("key.digest"))
    joined = lookup_join(
        with_digest,
        representatives,
        ["digest"],
        "left",
        keys_from=signatures.select("key.digest"),
    )
    deduplicated = unwrap_columns(
        joined.filter(
            "representative IS NULL OR (key = representative AND tied IS NULL)"
        )
    )
    tied_keys = materialize(
        representatives.filter("tied").selectExpr("representative AS key")
    )
    if not get_table_size(tied_keys).rows:
        return deduplicated
    tied_rows = lookup_join(keyed, tied_keys, ["key"], "semi", keys_from=signatures)
    return deduplicated.union(
        unwrap_columns(first_per_group(tied_rows, ["key"], ["tie"]))
    )


def _compute_signatures(
    documents: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    signature = minhash_signature(col("text"), settings.shingle_words).alias(
        "signature"
    )
    return materialize(
        documents.select(document_key().alias("key"), signature), as_table=True
    )


def _classes(
    documents: DataFrame, signatures: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return ``(digest, n_links, representative, class_size)`` for exact and near duplicates."""
    sets = materialize(
        signatures.filter("length(signature) > 0")
        .groupBy("key.digest")
        .agg(
            *map(
                expr,
                ["min(key) key", "count(*) copies", "any_value(signature) signature"],
            )
        )
        .withColumn("set_id", monotonically_increasing_id()),
        as_table=True,
    )
    groups = find_connected_components(
        find_candidate_edges(sets.select("set_id", "signature"), settings)
    )
    set_metadata = sets.select("set_id", "key", "copies")
    members = _get_candidate_members(
        documents, signatures, set_metadata, groups, settings
    )
    edges = materialize(find_exact_edges(members, settings), as_table=True)

    components = find_connected_components(
        edges.selectExpr("set_id AS a", "linked_to AS b")
    )
    degrees = edges.groupBy("set_id").agg(F.sum("n_links").alias("partners"))
    matched_sets = degrees.join(components.toDF("set_id", "root"), "set_id")
    duplicates = materialize(
        lookup_join(set_metadata, matched_sets, ["set_id"], "left")
        .selectExpr(
            "key",
            "copies",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    clusters = duplicates.groupBy("root").agg(
        F.min("key").alias("representative"), F.sum("copies").alias("class_size")
    )
    clustered = lookup_join(duplicates, clusters, ["root"])
    return clustered.select("key.digest", "n_links", "representative", "class_size")


def _get_candidate_members(
    documents: DataFrame,
    signatures: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Return each candidate group's sets with their shingles. The most duplicated is the pivot."""
    members = materialize(lookup_join(sets, groups.toDF("set_id", "group"), ["set_id"]))
    pivots = members.groupBy("group").agg(
        expr("min_by(set_id, (-copies, key)) AS pivot")
    )
    texts = documents.select(document_key().alias("key"), "text")
    member_texts = lookup_join(
        texts, lookup_join(members, pivots, ["group"]), ["key"], keys_from=signatures
    )
    shingles = shingle_set(col("text"), settings.shingle_words).alias("shingles")
    return member_texts.dropDuplicates(["set_id"]).select(
        "set_id", "group", "pivot", "copies", shingles
    )
