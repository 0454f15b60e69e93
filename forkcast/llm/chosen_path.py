"""Generate candidate groups for a set similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each run
starts with all sets in one bucket. A bucket samples ``1 / threshold`` signature positions on
average and assigns each set to one child bucket per position, keyed by its token at that position.
A pair at the threshold therefore shares one child in expectation, while less similar pairs are
eventually separated. Small buckets are compared by brute force, and runs are repeated until the
target recall is reached.

Edges are emitted only as spanning trees, so the edge count is linear in the bucket size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from forkcast.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES
from forkcast.llm.words import Texts
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize

# Counting bucket sizes requires a shuffle, so split this many levels between counts.
_LEVELS_PER_PASS = 2
_EXPECTED_DEPTH = 6
# A large bucket is dense if its sampled mean similarity reaches this fraction of the threshold.
_DENSITY_PROBES = 8
_DENSE_BUCKET_FRACTION = 0.75
# Fraction of the false-negative budget allocated to signature comparison.
_SIGNATURE_MISS_FRACTION = 0.01


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Configuration for a set similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for a pair to match.
        shingle_words: Number of words per shingle.
        recall: Minimum probability of finding a pair exactly at the threshold, even if all its
            buckets are split to the maximum depth reached. More similar pairs have higher recall.
        bucket_limit: Maximum bucket size to compare by brute force instead of splitting further.
        block_shingles: Approximate number of shingles per block in the exact comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 250
    block_shingles: int = 2**18

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

    def min_agreement(self) -> int:
        """Return the minimum number of matching signature positions for a candidate pair."""
        max_miss_rate = (1 - self.recall) * _SIGNATURE_MISS_FRACTION
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), max_miss_rate, "right"
            )
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Compute the candidate recall for pairs at the threshold after runs of these depths."""
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        min_branches, p_extra = divmod(1 / self.threshold, 1)
        p_miss = [np.zeros_like(match_rate)]
        for _ in range(max(depths, default=0)):
            p_branch_miss = 1 - match_rate + match_rate * p_miss[-1]
            p_miss.append(
                p_branch_miss**min_branches * (1 - p_extra + p_extra * p_branch_miss)
            )
        p_found = 1 - np.prod([p_miss[depth] for depth in depths], axis=0)
        return float(
            (self._agreement_chances() * p_found)[self.min_agreement() :].sum()
        )

    def further_runs(self, depths: Sequence[int]) -> int:
        """Count the extra runs needed for the target recall, assuming the maximum depth so far."""
        depth = max(depths, default=_EXPECTED_DEPTH)
        return next(
            n
            for n in count()
            if self.recall_after([*depths, *[depth] * n]) >= self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def find_candidate_edges(
    sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return edges ``(a, b)`` whose components group similar ``(set_id, signature)`` rows."""
    depths, passes = [], []
    while num_runs := settings.further_runs(depths):
        root = expr(
            f"explode(sequence({len(depths)}L, {len(depths) + num_runs - 1}L)) AS path"
        )
        new_passes = list(
            _split_buckets(sets, sets.select("set_id", "signature", root), settings)
        )
        depths += [len(new_passes) * _LEVELS_PER_PASS] * num_runs
        passes += new_passes
    small, dense = (reduce(DataFrame.union, dfs) for dfs in zip(*passes))
    return (
        _compare_small_buckets(sets, small, settings)
        .union(dense)
        .filter("a <> b")
        .distinct()
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small in-memory graph with the lowest ID in its connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _split_buckets(
    sets: DataFrame, frontier: DataFrame, settings: SimilarityJoinSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split buckets until none remain, yielding each pass's small buckets and dense-bucket edges.

    Splitting does not shrink a bucket of near-duplicates, so each dense bucket is emitted as a
    single candidate group.
    """
    while True:
        children = _expand_frontier(frontier, settings.threshold)
        sizes = children.groupBy("path").count().filter("count > 1")
        # Materialize as a table to reset the planner's size estimate, whose number of digits
        # would otherwise multiply with every pass.
        members = materialize(lookup_join(children, sizes, ["path"]), as_table=True)
        small_buckets = members.filter(f"count <= {settings.bucket_limit}")
        large_buckets = members.filter(f"count > {settings.bucket_limit}")
        density_flags = materialize(
            _estimate_density(sets, large_buckets, settings.threshold)
        )
        flagged = lookup_join(large_buckets, density_flags, ["path"])
        yield small_buckets, flagged.filter("dense").selectExpr(
            "set_id AS a", "anchor AS b"
        )
        if not density_flags.filter("NOT dense").count():
            return
        paths = (
            flagged.filter("NOT dense")
            .groupBy("set_id")
            .agg(expr("collect_list(path) paths"))
        )
        frontier = lookup_join(sets, paths, ["set_id"])
        frontier = frontier.select(
            "set_id", "signature", explode("paths").alias("path")
        )


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    """Return ``(set_id, path)`` after one splitting pass. Each bucket's path seeds its sampling."""
    num_branches = f"int({1 / threshold}D + pmod(xxhash64(path), {2**20}) / {2**20})"
    token = _signature_token_sql(
        "signature", f"pmod(xxhash64(path, branch), {SIGNATURE_TOKENS})"
    )
    for _ in range(_LEVELS_PER_PASS):
        frontier = frontier.withColumn(
            "branch", expr(f"explode(sequence(1, {num_branches}))")
        )
        frontier = frontier.withColumn("path", expr(f"xxhash64(path, branch, {token})"))
    return frontier.select("set_id", "path")


def _estimate_density(
    sets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Estimate each bucket's density from a sample and return ``(path, anchor, dense)``.

    Misclassifying a bucket increases runtime but does not lose any matches.
    """
    sort_keys = (
        xxhash64("set_id", "path", lit(probe)) for probe in range(_DENSITY_PROBES)
    )
    samples = (min_by("set_id", sort_key) for sort_key in sort_keys)
    probes = (
        members.groupBy("path")
        .agg(
            F.min("set_id").alias("anchor"),
            array_distinct(array(*samples)).alias("drawn"),
        )
        .select(explode("drawn").alias("set_id"), "path", "anchor")
    )
    grouped = lookup_join(sets, probes, ["set_id"]).groupBy("path", "anchor")
    tokens_match = f"{_signature_token_sql('own', 'at')} = {_signature_token_sql('drawn[pmod(i + 1, size(drawn))]', 'at')}"
    positions = f"sequence(0, {SIGNATURE_TOKENS - 1})"
    matches = f"transform(drawn, (own, i) -> filter({positions}, at -> {tokens_match}))"
    min_matches = (
        f"size(drawn) * {_DENSE_BUCKET_FRACTION * threshold * SIGNATURE_TOKENS}"
    )
    return grouped.agg(collect_list("signature").alias("drawn")).selectExpr(
        "path", "anchor", f"size(flatten({matches})) >= {min_matches} AS dense"
    )


def _compare_small_buckets(
    sets: DataFrame, members: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Deduplicate identical buckets and return spanning-tree edges for the candidates in each."""
    buckets = members.groupBy("path").agg(
        expr("sort_array(collect_list(set_id)) AS ids")
    )
    deduped = buckets.select("ids").distinct()
    exploded = deduped.select(
        explode("ids").alias("set_id"), xxhash64("ids").alias("bucket")
    )
    grouped = lookup_join(sets, exploded, ["set_id"]).groupBy("bucket")
    min_agreement = settings.min_agreement()

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = batch["sets"].flatten().flatten()
            tokens = (
                Texts.of(signatures).data.view(np.uint32).reshape(-1, SIGNATURE_TOKENS)
            )
            roots, start = [], 0
            for size in batch["sets"].value_lengths().to_pylist():
                bucket_tokens = tokens[start : start + size]
                agreement = (bucket_tokens[:, None] == bucket_tokens).sum(
                    axis=2, dtype=np.uint8
                )
                roots.append(
                    start
                    + find_component_roots(
                        size, *np.nonzero(agreement >= min_agreement)
                    )
                )
                start += size
            yield pa.record_batch([ids, ids.take(np.concatenate(roots))], ["a", "b"])

    bucket_sets = grouped.agg(expr("collect_list((set_id, signature)) AS sets")).select(
        "sets"
    )
    return bucket_sets.mapInArrow(compare_signatures, "a long, b long")


def _signature_token_sql(signature: str, position: str) -> str:
    return f"substring({signature}, int({position}) * {TOKEN_BYTES} + 1, {TOKEN_BYTES})"
