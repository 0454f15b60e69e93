"""Partition candidates into cells of similar vectors and compute a bounding box per cell."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log, sqrt, struct, zip_with
from pyspark.sql.types import MapType

from forkcast.functions.vectors import dense_dot, sum_arrays
from forkcast.operators.materialize import project, get_table_size
from forkcast.operators.ranking import position_rows
from forkcast.settings import SEARCH_CELL_ROWS

_MAX_CELL_BYTES = 96 * 2**20
_MAX_PAGE_CELLS = 1024
_SORT_KEY_LABELS = 4
# Relative width of a norm bin. Dense vectors in the same bin are grouped by direction instead.
_NORM_BIN_WIDTH = 0.02


@dataclass(frozen=True)
class Cells:
    """Candidates partitioned into cells of at most ``rows`` rows. No cell spans multiple scopes.

    Attributes:
        members: The scope, ``candidate``, the vector columns, the row index ``at`` and ``cell``.
        scope: Columns that partition the candidates into independent searches.
        columns: The vector columns.
        rows: The maximum number of candidates per cell.
    """

    members: DataFrame
    scope: Sequence[str]
    columns: Sequence[str]
    rows: int

    @classmethod
    def of(
        cls, candidates: DataFrame, scope: Sequence[str], columns: Sequence[str]
    ) -> "Cells":
        """Split materialized candidates into cells, keeping duplicate vectors adjacent by ID."""
        max_rows = get_max_cell_rows(candidates)
        sort_keys = {
            f"{column}_place": _build_locality_key(candidates, column)
            for column in columns
        }
        sorted_df = position_rows(
            candidates.withColumns(sort_keys), [*scope, *sort_keys, "candidate"], "at"
        )
        members_df = project(
            sorted_df, *candidates.columns, "at", f"at DIV {max_rows} AS cell"
        )
        return cls(members_df, scope, columns, max_rows)

    @property
    def count(self) -> int:
        """The number of cells."""
        return math.ceil(get_table_size(self.members).rows / self.rows)

    @property
    def page_cells(self) -> int:
        """The number of cells per directory page."""
        return min(self.rows, _MAX_PAGE_CELLS)

    def directory(self) -> DataFrame:
        """Return each cell's ``page``, minimum ``candidate`` and bounds for every vector column.

        The bounds are the bounding box corners ``<column>_low`` and ``<column>_high``, and the
        maximum norm ``<column>_norm``.
        """
        cell_keys = [*self.scope, "cell"]
        max_norms = (
            F.max(_norm(self.members, name)).alias(f"{name}_norm")
            for name in self.columns
        )
        directory_df = self.members.groupBy(*cell_keys).agg(
            F.min("candidate").alias("candidate"),
            F.count("*").alias("n_members"),
            *max_norms,
        )
        for column in self.columns:
            is_sparse = _is_sparse(self.members, column)
            explode_expr = (
                f"{'explode' if is_sparse else 'posexplode'}({column}) AS (key, value)"
            )
            ranges_df = (
                self.members.selectExpr(*cell_keys, explode_expr)
                .groupBy(*cell_keys, "key")
                .agg(
                    *map(
                        expr,
                        ["min(value) AS low", "max(value) AS high", "count(*) AS n"],
                    )
                )
                .groupBy(*cell_keys)
                .agg(expr("sort_array(collect_list((key, low, high, n))) AS ranges"))
            )
            directory_df = directory_df.join(ranges_df, cell_keys, "left")
            for side, sql_fn in (("low", "least"), ("high", "greatest")):
                # A missing label is an implicit zero, so the range must include it.
                bound_expr = f"transform(ranges, r -> IF(r.n < n_members, {sql_fn}(r.{side}, 0), r.{side}))"
                vector_expr = (
                    f"map_from_arrays(ranges.key, {bound_expr})"
                    if is_sparse
                    else bound_expr
                )
                directory_df = directory_df.withColumn(
                    f"{column}_{side}", expr(vector_expr)
                )
            directory_df = directory_df.drop("ranges")
        return directory_df.withColumn(
            "page", expr(f"cell DIV {self.page_cells}")
        ).drop("n_members")


def get_max_cell_rows(candidates: DataFrame) -> int:
    """Return the largest cell size, in rows, that one task may hold.

    Larger cells are preferred because a query is shuffled once for each cell that it probes.
    """
    size = get_table_size(candidates)
    rows_within_budget = max(
        _MAX_CELL_BYTES * size.rows // max(size.bytes, _MAX_CELL_BYTES), 1
    )
    return min(rows_within_budget, SEARCH_CELL_ROWS.get(candidates.sparkSession))


def _build_locality_key(candidates: DataFrame, column: str) -> Column:
    """Build a sort key that places similar vectors close together.

    Sparse vectors sort by the labels of their largest absolute values. Dense vectors sort by norm,
    then by whether each coordinate is below the mean, like the leaves of a k-d tree.
    """
    if _is_sparse(candidates, column):
        entries = f"map_entries({column})"
        weighted_labels = f"transform({entries}, e -> (-abs(e.value), xxhash64(e.key, e.value < 0) label))"
        top_labels = (
            f"slice(sort_array({weighted_labels}).label, 1, {_SORT_KEY_LABELS})"
        )
        return expr(f"({top_labels}, xxhash64({entries}))")
    vector_sum = sum_arrays(candidates, [], column).first()[column]
    mean = lit([value / get_table_size(candidates).rows for value in vector_sum]).cast(
        "array<double>"
    )
    norm_bin = F.round(log(_norm(candidates, column)) / _NORM_BIN_WIDTH)
    return struct(
        norm_bin, zip_with(column, mean, lambda value, avg: value < avg), column
    )


def _norm(df: DataFrame, column: str) -> Column:
    values = f"map_values({column})" if _is_sparse(df, column) else column
    return sqrt(dense_dot(values, values))


def _is_sparse(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, MapType)
