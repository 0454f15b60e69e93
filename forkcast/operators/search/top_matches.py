"""Top-k search: route queries to cells, score the candidates in each cell, and merge the results.

Each query first probes its most promising cell. The k-th score found there becomes a threshold
that prunes every cell with a lower upper bound, and later passes probe a growing number of the
remaining cells. A task processes one cell, or one page of bounds, and one batch of queries. Cells
are large so that each query is shuffled to only a few. Routing is skipped if there is only one.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    row_number,
)
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forkcast.functions.metrics import ranking_order
from forkcast.operators.arrays import chunk_batches, one_batch
from forkcast.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from forkcast.operators.literals import constant_array
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.search.cells import Cells
from forkcast.operators.search.kernel import choose_cells, scan_cell
from forkcast.operators.search.scoring import Scoring
from forkcast.session import run_concurrently

# Growth factor for the number of cells a query may probe in each successive pass.
_EXPANSION_FACTOR = 32
_QUERIES_PER_CELL_ROW = 8
# Cells are replicated per batch, so create only enough batches to keep all cores busy.
_BATCHES_PER_CORE = 2
_MIN_BATCH_SLOTS = 1024
_MAX_BATCH_SLOTS = 65_536
_MAX_DIRECT_COPIES = 16
# A query that requests more matches than this occupies multiple slots in its batch.
_MATCHES_PER_SLOT = 64


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    id_cols: tuple[str, str],
    scoring: Scoring,
    k: int | str,
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    tolerance: float = 0.0,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` candidates per query, ordered by score (to six decimals), then by id.

    Args:
        queries: One row per query, with its id and the vector columns used by ``scoring``.
        candidates: One row per candidate, with its id and the same vector columns.
        id_cols: Names of the query id column and the candidate id column.
        scoring: Scoring definition for a query-candidate pair.
        k: Number of matches per query, as an integer or the name of a column in ``queries``.
        exclude: Query-candidate id pairs to exclude from the results. May contain duplicates.
        exclude_self: Whether to exclude the candidate that has the same id as the query.
        tolerance: Also prune cells that could improve a result by at most this amount. Returned
            scores stay exact and are at most this far below the lowest score in the exact top-k.
        scope: Columns, present in all inputs, on which a query and its candidates must match.

    Returns:
        A DataFrame with the scope columns, the query id, a 1-based ``rank``, the candidate id,
        ``score``, and the value of each scoring term as ``<column>_score``.
    """
    spark, (query_id, candidate_id) = queries.sparkSession, id_cols
    query_expr = f"{query_id} AS query"
    candidate_expr = f"{candidate_id} AS candidate"
    query_vectors = project(
        queries, *scope, query_expr, *scoring.columns, f"int({k}) AS k"
    )
    candidate_vectors = project(candidates, *scope, candidate_expr, *scoring.columns)
    query_vectors, cells = run_concurrently(
        spark,
        partial(materialize, query_vectors),
        lambda: Cells.of(materialize(candidate_vectors), scope, scoring.columns),
    )

    def build_exclusions() -> DataFrame | None:
        if exclude is None:
            return None
        pairs = exclude.selectExpr(*scope, query_expr, candidate_expr)
        pairs_with_cell = lookup_join(
            pairs, cells.members, [*scope, "candidate"], take=["cell"]
        )
        by_cell = pairs_with_cell.groupBy(*scope, "query", "cell")
        return materialize(by_cell.agg(collect_set("candidate").alias("excluded")))

    def build_directory() -> DataFrame | None:
        return materialize(cells.directory()) if cells.count > 1 else None

    def count_slots() -> int:
        if isinstance(k, int):
            return get_table_size(query_vectors).rows * math.ceil(
                min(k, cells.rows) / _MATCHES_PER_SLOT
            )
        return (
            query_vectors.where("k > 0").selectExpr(_batch_slots_sql(cells)).first()[0]
            or 0
        )

    directory, exclusions, max_slots = run_concurrently(
        spark, build_directory, build_exclusions, count_slots
    )
    search = CellSearch(scoring, cells, directory, exclusions, exclude_self, max_slots)
    matches = search.run(query_vectors.where("k > 0"), tolerance)
    return matches.drop("k").withColumnsRenamed(
        {"query": query_id, "candidate": candidate_id}
    )


def _batch_slots_sql(cells: Cells) -> str:
    """Build the SQL aggregate for the number of batch slots that queries need in one cell."""
    return f"sum(ceil(least(k, {cells.rows}) / {_MATCHES_PER_SLOT}))"


@dataclass(frozen=True)
class CellSearch:
    """Top-k search over cells. ``directory`` is only required to route among multiple cells."""

    scoring: Scoring
    cells: Cells
    directory: DataFrame | None
    exclusions: DataFrame | None
    exclude_self: bool
    most_places: int

    @property
    def _query(self) -> list[str]:
        return [*self.cells.scope, "query"]

    @property
    def _id_type(self) -> str:
        return self.cells.members.schema["candidate"].dataType.simpleString()

    def run(self, queries: DataFrame, tolerance: float) -> DataFrame:
        """Return the top-k per query. Routing identifies each cell by its minimum candidate id."""
        queries = self.without_bars(queries)
        if self.directory is None:
            return self.scan(queries.withColumn("cell", expr("0L")), tolerance)
        pending, pages = self._spread(self._on_pages(queries), self.directory, "page")
        chosen_type = DataType.fromDDL(
            f"array<struct<cell long, candidate {self._id_type}>>"
        )
        matches, num_probes = None, 1
        while True:
            routing_kernel = partial(
                choose_cells, scoring=self.scoring, width=num_probes
            )
            fields = [*pending.schema, StructField("chosen", chosen_type)]
            routed = self._meet(pending, pages, "page", routing_kernel, fields)
            routed = materialize(routed.where("size(chosen) > 0"))
            if matches is not None and not get_table_size(routed).rows:
                return matches
            probes = routed.withColumn("cell", explode("chosen.cell")).drop(
                "chosen", "excluded"
            )
            new_matches = self.scan(probes, tolerance)
            if num_probes >= min(self.cells.count, self.cells.page_cells):
                return self._merge(matches, new_matches)
            matches = materialize(self._merge(matches, new_matches))
            kth_matches = broadcast_if_small(matches).where("rank = k")
            thresholds = kth_matches.selectExpr(
                *self._query, f"score + {tolerance}D AS bar", "candidate AS bar_id"
            )
            pending = (
                routed.where(f"size(chosen) = {num_probes}")
                .withColumn("excluded", concat("excluded", "chosen.candidate"))
                .drop("chosen", "bar", "bar_id")
                .join(thresholds, self._query, "left")
            )
            num_probes *= _EXPANSION_FACTOR

    def _on_pages(self, queries: DataFrame) -> DataFrame:
        """Explode each query to one row per directory page in its scope, with no cells excluded."""
        scope = self.cells.scope
        first_page = 0
        last_page = max(self.cells.count - 1, 0) // self.cells.page_cells
        if scope:
            page_ranges = self.directory.groupBy(*scope).agg(
                expr("array(min(page), max(page)) AS ends")
            )
            queries = lookup_join(queries, page_ranges, scope)
            first_page = "ends[0]"
            last_page = "ends[1]"
        return queries.selectExpr(
            "*",
            f"explode(sequence(bigint({first_page}), {last_page})) AS page",
            f"CAST(array() AS array<{self._id_type}>) AS excluded",
        )

    def without_bars(self, queries: DataFrame) -> DataFrame:
        """Initialize the pruning threshold columns, ``bar`` and ``bar_id``, to null."""
        return queries.selectExpr(
            "*", "double(NULL) bar", f"CAST(NULL AS {self._id_type}) bar_id"
        )

    def scan(
        self, probes: DataFrame, tolerance: float = 0.0, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return each probe's top matches in its ``cell``, passing through ``carry`` columns."""
        probes = probes.withColumn("bar", col("bar") - tolerance)
        probes, replicas = self._spread(probes, self.cells.members, "cell")
        if self.exclusions is None:
            probes = probes.withColumn(
                "excluded", array().cast(f"array<{self._id_type}>")
            )
        else:
            exclusions = broadcast_if_small(self.exclusions)
            probes = probes.join(exclusions, [*self._query, "cell"], "left")
        if self.exclude_self:
            excluded_with_self = expr(
                "array_append(coalesce(excluded, array()), query)"
            )
            probes = probes.withColumn("excluded", excluded_with_self)
        terms_ddl = ", ".join(f"{name}_score double" for name in self.scoring.columns)
        match_schema = StructType.fromDDL(
            f"rank int, candidate {self._id_type}, score double, {terms_ddl}"
        )
        fields = [
            *(probes.schema[name] for name in (*self._query, "k", *carry)),
            *match_schema,
        ]
        scan_kernel = partial(scan_cell, scoring=self.scoring, tolerance=tolerance)
        return self._meet(probes, replicas, "cell", scan_kernel, fields)

    def _merge(self, matches: DataFrame | None, new_matches: DataFrame) -> DataFrame:
        """Merge up to ``k`` matches from each newly probed cell into each query's running top-k."""
        if matches is None and self.cells.count <= self.cells.page_cells:
            return new_matches
        combined = new_matches if matches is None else matches.union(new_matches)
        window = Window.partitionBy(*self._query).orderBy(
            *ranking_order("score", "candidate")
        )
        return combined.withColumn("rank", row_number().over(window)).where("rank <= k")

    def _spread(
        self, probes: DataFrame, rows: DataFrame, group_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each cell's or page's probes with a ``batch`` id and replicate its rows per batch.

        Collects one batch count per probed cell or page to the driver, unless all queries fit in
        one batch and ``rows`` is too small for pruning the unprobed ones to be worthwhile.
        """
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        target_slots = max(
            self.most_places // (_BATCHES_PER_CORE * num_cores) + 1, _MIN_BATCH_SLOTS
        )
        batch_slots = min(
            target_slots, _QUERIES_PER_CELL_ROW * self.cells.rows, _MAX_BATCH_SLOTS
        )
        if self.most_places < batch_slots and fits_broadcast(rows):
            return probes.withColumn("batch", expr("0L")), rows.withColumn(
                "batch", expr("0L")
            )
        count_sql = (
            f"least({_batch_slots_sql(self.cells)} DIV {batch_slots} + 1, count(*))"
        )
        batch_counts = dict(probes.groupBy(group_col).agg(expr(count_sql)).collect())
        dense_counts = [
            batch_counts.get(group_id)
            for group_id in range(max(batch_counts, default=0) + 1)
        ]
        num_batches_sql = f"get({constant_array(dense_counts)}, int({group_col}))"
        if max(batch_counts.values(), default=0) > _MAX_DIRECT_COPIES:
            # Repartition so that a single task does not write every replica of a hot cell.
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            rows = rows.repartition(num_partitions, "candidate")
        return (
            probes.withColumn(
                "batch", expr(f"pmod(xxhash64(query), {num_batches_sql})")
            ),
            rows.withColumn(
                "batch", expr(f"explode(sequence(0L, {num_batches_sql} - 1))")
            ),
        )

    def _meet(
        self,
        probes: DataFrame,
        replicas: DataFrame,
        group_col: str,
        kernel: Callable[[pa.RecordBatch, pa.RecordBatch], dict],
        fields: Sequence[StructField],
    ) -> DataFrame:
        """Cogroup each batch of probes with its cell or page replica and apply the kernel."""
        schema = StructType(list(fields)).toNullable()
        columns = replicas.columns
        sort_keys = [
            (name, "ascending") for name in ("at", "candidate") if name in columns
        ]

        def apply_kernel(queries: pa.Table, rows: pa.Table) -> pa.Table:
            arrow_schema = to_arrow_schema(schema)
            results = []
            if len(rows) and len(queries):
                rows = one_batch(rows.rename_columns(columns).sort_by(sort_keys))
                unchunked = [one_batch(queries)]
                batches = (
                    unchunked
                    if group_col == "cell"
                    else chunk_batches(unchunked, len(rows))
                )
                results = [
                    pa.record_batch(kernel(batch, rows), arrow_schema)
                    for batch in batches
                ]
            return pa.Table.from_batches(results, arrow_schema)

        keys = [*self.cells.scope, group_col, "batch"]
        # Both sides may share lineage, so prefix one side's columns to avoid ambiguous references.
        replica_groups = replicas.toDF(*(f"own_{c}" for c in columns)).groupBy(
            *(f"own_{c}" for c in keys)
        )
        return (
            probes.groupBy(*keys)
            .cogroup(replica_groups)
            .applyInArrow(apply_kernel, schema)
        )
