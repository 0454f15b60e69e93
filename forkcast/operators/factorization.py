"""Skew-tolerant matrix factorisation with alternating least squares (ALS)."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, sqrt
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forkcast.functions.vectors import dense_dot, sum_arrays
from forkcast.operators.arrays import dense_matrix, flatten_list_column, matrix_column
from forkcast.operators.cached_fits import CachedRatings
from forkcast.operators.joins import SALT_COLUMN, HeavyKeys, lookup_join
from forkcast.operators.materialize import materialize, project, get_table_size
from forkcast.operators.ranking import number_rows
from forkcast.operators.ridge import solve_ridge, batch_ratings_by_count
from forkcast.session import run_concurrently
from forkcast.settings import BLOCK_RATINGS, SHUFFLED_RATINGS, SLICE_ROWS, AlsSettings

_SIDES = ("user", "item")
# Each iteration shuffles a vector to every block that needs it, so only add blocks to save memory.
_PREFERRED_BLOCK_COUNT = 6
# Each cached block reads all vectors in its part. Above this limit, a shuffle moves far less data.
_MAX_CACHED_BLOCKS = 16
_ITERATIONS_PER_CHECKPOINT = 5
# Tolerances relative to a vector's own norm and to the mean norm. A vector has converged once its
# change in one iteration is within the sum of the two.
_CONVERGENCE_TOLERANCES = (0.02, 0.001)


class RatingMatrix:
    """Entries ``(user, item, rating)`` with zero-based integer ids, prepared for repeated fits.

    Ids with too many ratings for one task are salted into slices. When :meth:`iterates_in_cache`
    is true, MLlib only provides the initial factors and the iterations need no shuffle.

    Otherwise, MLlib runs all but the last iteration, treating each slice as a separate id. The last
    iteration sums the slices' normal equations and solves once per id, and is repeated until
    convergence. The factors therefore minimise the same objective regardless of salting.

    With implicit feedback, a slice would treat the ratings in its id's other slices as zero
    preference. Slices are therefore summed in every iteration, which matches an unsalted fit.

    If every entry's user and item ids are equal modulo ``num_parts``, the matrix splits into
    independent parts. Each part gets its own blocks and exchanges factors only among them.

    Attributes:
        size: The number of entries.
    """

    def __init__(self, entries: DataFrame, num_parts: int = 1):
        entries = materialize(
            project(entries, "int(user)", "int(item)", "float(rating)")
        )
        self.size = get_table_size(entries).rows
        self._spark = entries.sparkSession
        self._uncut = entries
        self._parts = num_parts
        self._blocks = block_count(self.size, num_parts, BLOCK_RATINGS.get(self._spark))
        self._cut_sides = {}
        for side in _SIDES:
            may_be_skewed = self.size > SLICE_ROWS.get(self._spark)
            if may_be_skewed and (heavy_keys := HeavyKeys(entries, [side])):
                self._cut_sides[side] = heavy_keys

    @cached_property
    def entries(self) -> DataFrame:
        """The entries with added ``user_slice`` and ``item_slice`` columns.

        Each holds the original id, or a unique negative id for each slice of a salted id.
        """
        slice_exprs = (f"{side} AS {side}_slice" for side in _SIDES)
        entries = project(self._uncut, *self._uncut.columns, *slice_exprs)
        for side, heavy_keys in self._cut_sides.items():
            entries = _assign_slice_ids(heavy_keys.scatter(entries), side)
        return entries

    def iterates_in_cache(self, settings: AlsSettings) -> bool:
        """Return whether to use the cached, shuffle-free solver.

        It requires explicit feedback, a large enough matrix and few blocks per part.
        """
        return (
            settings.confidence is None
            and settings.iterations > 0
            and self.size > SHUFFLED_RATINGS.get(self._spark)
            and max(self._sizes.values())
            <= _MAX_CACHED_BLOCKS * BLOCK_RATINGS.get(self._spark)
        )

    def factorize(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        """Return user and item ``(id, factors)`` for all ids with at least one rating."""
        if not self.size:
            empty_factors = self.entries.selectExpr(
                "user AS id", "array(rating) AS factors"
            )
            return empty_factors, empty_factors
        if self.iterates_in_cache(settings):
            return self._factorize_in_cache(settings)
        if self._cut_sides and settings.confidence is not None:
            return self._iterate_from_the_start(settings)
        slice_factors = _fit_mllib_user_factors(
            self.entries, settings, self._blocks, settings.iterations - 1
        )
        user_factors, item_factors = self._iterate(
            slice_factors, "user_slice", settings
        )
        for _ in range(settings.iterations if self._cut_sides else 0):
            previous_item_factors = item_factors
            user_factors, item_factors = self._iterate(user_factors, "user", settings)
            if _has_converged(previous_item_factors, item_factors):
                break
        return user_factors, item_factors

    def predict_in_cache(
        self, pairs: DataFrame, param_grid: Sequence[AlsSettings]
    ) -> list[DataFrame]:
        """Fit each configuration and add a ``prediction`` column to ``pairs``.

        Pairs whose ``user`` or ``item`` has no ratings are filtered out, and both id columns are
        dropped. Only explicit feedback is supported. Ratings and pairs are partitioned once and
        reused across the grid.
        """
        pairs = materialize(pairs, as_table=True)
        pair_counts = self._count_by_part(pairs)
        initialize = cache(partial(starting_vectors, self._uncut, blocks=self._blocks))
        initial_factors = {
            settings: initialize(replace(settings, reg=0.0, iterations=0))
            for settings in param_grid
        }

        def predict_part(
            ratings: CachedRatings, part: int
        ) -> dict[AlsSettings, DataFrame]:
            num_partitions = pair_counts.get(part, 0) // SLICE_ROWS.get(self._spark) + 1
            part_factors = {
                s: self._of_part(df, "id", part) for s, df in initial_factors.items()
            }
            part_pairs = self._of_part(pairs, "user", part).repartition(num_partitions)
            return ratings.predict(part_pairs, part_factors)

        by_part = self._with_each_part(predict_part)
        return [
            reduce(DataFrame.union, (scored[s] for scored in by_part))
            for s in param_grid
        ]

    def _factorize_in_cache(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        initial_factors = starting_vectors(self._uncut, settings, self._blocks)
        by_part = self._with_each_part(
            lambda ratings, part: ratings.factorize(
                settings, self._of_part(initial_factors, "id", part)
            )
        )
        return tuple(reduce(DataFrame.union, side) for side in zip(*by_part))

    def _with_each_part[Result](
        self, func: Callable[[CachedRatings, int], Result]
    ) -> list[Result]:
        """Apply ``func`` to each non-empty part, with enough concurrency for one block per core."""
        cores = self._spark.sparkContext.defaultParallelism
        max_block_size = BLOCK_RATINGS.get(self._spark)
        block_counts = {
            part: math.ceil(
                max(
                    size / max_block_size,
                    min(cores * size / self.size, _MAX_CACHED_BLOCKS),
                )
            )
            for part, size in self._sizes.items()
        }

        def run_part(part: int) -> Result:
            entries = self._of_part(self._uncut, "user", part)
            return func(
                CachedRatings(entries, self._cut_sides, block_counts[part]), part
            )

        largest_first = sorted(self._sizes, key=lambda part: (-self._sizes[part], part))
        concurrency = math.ceil(cores * len(block_counts) / sum(block_counts.values()))
        return run_concurrently(
            self._spark,
            *(partial(run_part, p) for p in largest_first),
            at_once=concurrency,
        )

    @cached_property
    def _sizes(self) -> dict[int, int]:
        return self._count_by_part(self._uncut) if self._parts > 1 else {0: self.size}

    def _count_by_part(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(col("user") % self._parts).count().collect())

    def _of_part(self, df: DataFrame, key: str, part: int) -> DataFrame:
        return df.where(f"{key} % {self._parts} = {part}")

    def _iterate_from_the_start(
        self, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Run all iterations with the custom solver, using MLlib only for initial user factors."""
        user_factors = starting_vectors(self.entries, settings, self._blocks)
        for _ in range(settings.iterations):
            user_factors, item_factors = self._iterate(user_factors, "user", settings)
        return user_factors, item_factors

    def _iterate(
        self, user_factors: DataFrame, join_key: str, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        item_factors = self._solve("item", user_factors, join_key, settings)
        return self._solve("user", item_factors, "item", settings), item_factors

    def _solve(
        self, side: str, fixed_factors: DataFrame, join_key: str, settings: AlsSettings
    ) -> DataFrame:
        """Run one ALS half-step, solving for ``side`` with the other side's factors fixed."""
        is_implicit = settings.confidence is not None
        solver = _NormalEquationSolver(
            settings, _gram_matrix(fixed_factors) if is_implicit else 0.0
        )
        factor_lookup = project(fixed_factors, f"id AS {join_key}", "factors")
        ratings = lookup_join(self.entries, factor_lookup, [join_key]).repartition(
            f"{side}_slice"
        )
        ratings = ratings.sortWithinPartitions(
            f"{side}_slice", join_key, "rating"
        ).selectExpr(f"{side}_slice AS slice", f"{side} AS id", "rating", "factors")
        reduced = materialize(solver.reduce_slices(ratings))
        if side not in self._cut_sides:
            return project(reduced, "id", "factors")
        salted_factors = solver.solve_sums(sum_arrays(reduced, ["id"], "equations"))
        return materialize(
            reduced.where("equations IS NULL").drop("equations").union(salted_factors)
        )


@dataclass(frozen=True)
class _NormalEquationSolver:
    """Builds and solves normal equations ``[A | b]``, which are additive across rating subsets.

    ``background`` is the Gram matrix that implicit feedback adds to every ``A`` to account for
    unobserved pairs.
    """

    settings: AlsSettings
    background: np.ndarray | float

    def reduce_slices(self, ratings: DataFrame) -> DataFrame:
        """Return ``factors`` per unsalted id and partial ``equations`` per salted slice.

        Rows must be partitioned and sorted by slice.
        """
        schema = StructType.fromDDL(
            "id int, factors array<float>, equations array<double>"
        )

        def build_row(slice_id: int, entity_id: int, total: np.ndarray) -> dict:
            if slice_id < 0:
                return {"id": entity_id, "equations": total.ravel()}
            return {"id": entity_id, "factors": self._vector(total)}

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_schema = to_arrow_schema(schema)
            current_key = None
            total = 0
            for batch in batches:
                if (can_batch_solve := self._is_plain(batch)).any():
                    ids, vectors = self._solve_together(batch.filter(can_batch_solve))
                    yield pa.record_batch(
                        [ids, vectors, pa.nulls(len(ids))], arrow_schema
                    )
                output_rows = []
                for key, equations in self._runs(batch.filter(~can_batch_solve)):
                    if current_key not in (None, key):
                        output_rows.append(build_row(*current_key, total))
                        total = 0
                    current_key, total = key, total + equations
                if output_rows:
                    yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
            if current_key is not None:
                yield pa.RecordBatch.from_pylist(
                    [build_row(*current_key, total)], arrow_schema
                )

        return ratings.mapInArrow(reduce_partition, schema)

    def solve_sums(self, summed_equations: DataFrame) -> DataFrame:
        """Solve each id's summed ``equations`` and return ``(id, factors)``."""

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = np.stack(
                    [self._vector(row) for row in dense_matrix(batch["equations"])]
                )
                yield pa.record_batch(
                    {"id": batch["id"], "factors": matrix_column(vectors)}
                )

        return summed_equations.mapInArrow(solve, "id int, factors array<float>")

    def _is_plain(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of explicit ratings whose id cannot appear in another slice or batch."""
        slice_ids = batch["slice"].to_numpy()
        is_complete = (
            (slice_ids >= 0)
            & (slice_ids != slice_ids[0])
            & (slice_ids != slice_ids[-1])
        )
        return is_complete & (self.settings.confidence is None)

    def _solve_together(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Batch-solve the rows selected by :meth:`_is_plain`, returning ids and their factors."""
        ids, inverse = np.unique(batch["id"].to_numpy(), return_inverse=True)
        fixed = dense_matrix(batch["factors"])
        ratings = batch["rating"].to_numpy()
        vectors = np.empty((len(ids), self.settings.factors), np.float32)
        rating_batches = batch_ratings_by_count(
            inverse, np.arange(len(batch)), ratings, self.settings.factors
        )
        for target_idx, fixed_idx, batch_ratings in rating_batches:
            vectors[target_idx] = solve_ridge(
                fixed, fixed_idx, batch_ratings, self.settings.reg
            )
        return ids, matrix_column(vectors)

    def _runs(self, batch: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray]]:
        """Yield the ``(slice, id)`` key and normal equations for each slice's rows in a batch."""
        penalty = self.settings.reg * np.eye(
            self.settings.factors, self.settings.factors + 1
        )
        slice_ids, ids, ratings = (
            batch[name].to_numpy() for name in ("slice", "id", "rating")
        )
        fixed = dense_matrix(batch["factors"])
        if self.settings.confidence is None:
            weighted = np.column_stack([fixed, ratings])
        else:
            confidence = self.settings.confidence * ratings[:, None]
            weighted = np.column_stack([confidence * fixed, 1 + confidence])
        boundaries = [
            0,
            *np.flatnonzero(slice_ids[1:] != slice_ids[:-1]) + 1,
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            products = fixed[start:end].T @ weighted[start:end]
            yield (slice_ids[start], ids[start]), products + (end - start) * penalty

    def _vector(self, equations: np.ndarray) -> np.ndarray:
        equations = equations.reshape(self.settings.factors, -1)
        return np.linalg.solve(
            equations[:, :-1] + self.background, equations[:, -1]
        ).astype("f4")


def solve_vectors(observations: DataFrame, reg: float) -> DataFrame:
    """Fit one vector per row against the other side's fixed factors, as in an ALS half-step.

    ``observations`` holds a short array ``rated`` of ``(factors, rating)``, which is replaced by
    ``factors``. Solves the dual form, which has one equation per rating rather than per factor.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, rated = flatten_list_column(batch["rated"])
            fixed = dense_matrix(rated.field("factors"))
            ratings = rated.field("rating").to_numpy()
            counts = np.bincount(row_idx)
            vectors = np.empty((len(batch), fixed.shape[1]), np.float32)
            for count in np.unique(counts):
                design = fixed[counts[row_idx] == count].reshape(
                    -1, count, fixed.shape[1]
                )
                targets = ratings[counts[row_idx] == count].reshape(-1, count, 1)
                weights = np.linalg.solve(
                    design @ design.mT + reg * count * np.eye(count), targets
                )
                vectors[counts == count] = (design * weights).sum(axis=1)
            yield batch.drop_columns("rated").append_column(
                "factors", matrix_column(vectors)
            )

    factors_field = StructField("factors", ArrayType(FloatType()))
    schema = StructType([*observations.drop("rated").schema, factors_field])
    return observations.mapInArrow(solve, schema)


def block_count(num_ratings: int, num_parts: int, max_block_size: int) -> int:
    """Choose a low block count, since all blocks in a part exchange factors in each iteration.

    MLlib assigns ids to blocks by modulo, so a multiple of ``num_parts`` keeps the parts separate.
    """
    min_blocks = math.ceil(num_ratings / max_block_size)
    target_blocks = max(math.ceil(math.sqrt(num_ratings / 12_000)), min_blocks)
    if target_blocks <= _PREFERRED_BLOCK_COUNT:
        return target_blocks
    return num_parts * math.ceil(max(_PREFERRED_BLOCK_COUNT, min_blocks) / num_parts)


def starting_vectors(
    entries: DataFrame, settings: AlsSettings, blocks: int
) -> DataFrame:
    """Return MLlib's random initial ``(id, factors)`` for the users in ``entries``."""
    diagonal = entries.selectExpr("user user_slice", "user item_slice", "1 rating")
    return _fit_mllib_user_factors(diagonal.distinct(), settings, blocks, iterations=0)


def _fit_mllib_user_factors(
    entries: DataFrame, settings: AlsSettings, blocks: int, iterations: int
) -> DataFrame:
    als = ALS(
        userCol="user_slice",
        itemCol="item_slice",
        rank=settings.factors,
        regParam=settings.reg,
        maxIter=iterations,
        seed=settings.seed,
        implicitPrefs=settings.confidence is not None,
        alpha=settings.confidence or 1.0,
        numUserBlocks=settings.blocks or blocks,
        numItemBlocks=settings.blocks or blocks,
        checkpointInterval=_ITERATIONS_PER_CHECKPOINT,
    )
    return materialize(als.fit(entries).userFactors.toDF("id", "factors"))


def _assign_slice_ids(salted_entries: DataFrame, side: str) -> DataFrame:
    """Assign a unique negative id to each slice of a salted id."""
    # Rename the salt column to avoid a collision, as the joins below do their own salting.
    entries = materialize(salted_entries.withColumnRenamed(SALT_COLUMN, "part"))
    salted_ids = entries.where("part > 0").select(side).distinct()
    slices = lookup_join(
        entries.select(side, "part").distinct(), salted_ids, [side], "semi"
    )
    slice_numbers = number_rows(slices, [side, "part"], "number", start=1)
    joined = lookup_join(entries, slice_numbers, [side, "part"], "left")
    with_slice_ids = joined.withColumn(f"{side}_slice", coalesce(-col("number"), side))
    return materialize(with_slice_ids.drop("part", "number"))


def _gram_matrix(vectors: DataFrame) -> np.ndarray:
    outer = "flatten(transform(factors, x -> transform(factors, y -> double(x) * y))) AS products"
    sums = sum_arrays(vectors.selectExpr(outer), [], "products").first().products
    return np.reshape(sums, (math.isqrt(len(sums)), -1))


def _has_converged(previous: DataFrame, current: DataFrame) -> bool:
    norm_tol, mean_norm_tol = _CONVERGENCE_TOLERANCES
    delta = "zip_with(factors, earlier, (new, old) -> new - old)"
    delta_norm, norm = (
        sqrt(dense_dot(vector, vector)) for vector in (delta, "factors")
    )
    joined = current.join(previous.toDF("id", "earlier"), "id")
    return joined.agg(
        F.max(delta_norm - norm_tol * norm) <= mean_norm_tol * avg(norm)
    ).first()[0]
