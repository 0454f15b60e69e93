"""Alternating least squares (ALS) with shuffle-free iterations.

Ratings are partitioned into blocks once by user and once by item, then cached. In each half-step,
a block's task streams the other side's factor chunks from the executor caches, retains the vectors
it needs, and caches its own result. Because every task reads every chunk, this approach is best
suited to matrices with few blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when
from pyspark.sql.types import DoubleType, Row, StructField, StructType

from forkcast.operators.arrays import (
    chunk_batches,
    dense_matrix,
    matrix_column,
    one_batch,
)
from forkcast.operators.joins import SALT_COLUMN, HeavyKeys
from forkcast.operators.materialize import materialize
from forkcast.operators.ridge import (
    solve_ridge,
    build_normal_equations,
    split_rating_batch,
    batch_ratings_by_count,
)
from forkcast.settings import AlsSettings

_OTHER_SIDE = {"item": "user", "user": "item"}
_ITERATIONS_PER_CHECKPOINT = 4


class CachedRatings:
    """Explicit ratings ``(user, item, rating)`` partitioned into ``count`` blocks per side.

    Heavy keys are salted across blocks. Their partial normal equations are summed in every
    iteration, so the resulting factors match those of an unsalted fit.
    """

    def __init__(
        self, entries: DataFrame, heavy_keys: Mapping[str, HeavyKeys], count: int
    ):
        self._spark = entries.sparkSession
        self._blocks = {
            s: _build_rating_blocks(entries, s, heavy_keys.get(s), count)
            for s in _OTHER_SIDE
        }

    def factorize(self, settings: AlsSettings, start: DataFrame) -> list[DataFrame]:
        """Fit user and item ``(id, factors)``, using ``start`` as the initial user factors."""
        schema = "id int, factors array<float>"
        with _cached(*self._blocks.values()), self._fitted(settings, start) as sides:
            return [
                materialize(_batches_to_dataframe(self._spark, side.batches(), schema))
                for side in sides
            ]

    def predict(
        self, pairs: DataFrame, initial_factors: Mapping[AlsSettings, DataFrame]
    ) -> dict[AlsSettings, DataFrame]:
        """Fit each configuration and add a ``prediction`` column to ``pairs``.

        Pairs whose ``user`` or ``item`` has no ratings are filtered out, and both id columns are
        dropped. Each task holds one partition of ``pairs`` in memory.
        """
        schema = StructType([*pairs.schema, StructField("prediction", DoubleType())])
        pair_tables, predictions = _tables(pairs), {}
        with _cached(pair_tables, *self._blocks.values()):
            for settings, start in initial_factors.items():
                with self._fitted(settings, start) as sides:
                    batches = _meet(
                        pair_tables,
                        sides,
                        partial(_predict_batches, factors=settings.factors),
                    )
                    scored = _batches_to_dataframe(
                        self._spark, batches, schema.toNullable()
                    )
                    predictions[settings] = materialize(
                        scored.drop("user", "item"), as_table=True
                    )
        return predictions

    @contextmanager
    def _fitted(
        self, settings: AlsSettings, start: DataFrame
    ) -> Iterator[list["_Vectors"]]:
        """Run ALS and yield the user and item factors, cached until the context exits.

        All factors since the last checkpoint stay cached. Otherwise, losing a partition would
        recompute its ancestors once for every lineage path that leads to them.
        """
        with ExitStack() as cache_stack:
            initial_chunks = _tables(start).map(_initial_factor_chunk)
            cache_stack.enter_context(_cached(initial_chunks))
            latest_factors = {"user": _Vectors.compute("user", initial_chunks)}
            for iteration in range(1, settings.iterations + 1):
                for side, other_side in _OTHER_SIDE.items():
                    solve = partial(_RatingBlock.solve, settings=settings)
                    chunks = _meet(
                        self._blocks[side], [latest_factors[other_side]], solve
                    )
                    should_checkpoint = (
                        side == "item" and iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    )
                    with cache_stack.pop_all() if should_checkpoint else ExitStack():
                        cache_stack.enter_context(_cached(chunks))
                        if should_checkpoint:
                            chunks.checkpoint()
                        latest_factors[side] = _Vectors.compute(side, chunks)
            yield [latest_factors["user"], latest_factors["item"]]


@dataclass(frozen=True)
class _FactorChunk:
    """A subset of one side's factors, plus partial normal equations ``[A | b]`` for salted ids."""

    side: str
    ids: np.ndarray
    vectors: np.ndarray
    equations: dict[int, np.ndarray] = field(default_factory=dict)

    def batches(self) -> Iterator[pa.RecordBatch]:
        return chunk_batches(
            [pa.record_batch({"id": self.ids, "factors": matrix_column(self.vectors)})]
        )


@dataclass(frozen=True)
class _Vectors:
    """All factor vectors for one side.

    Attributes:
        pieces: One cached chunk per block.
        cut: One driver-side chunk for each of the few salted ids.
    """

    pieces: RDD
    cut: list[_FactorChunk]

    @classmethod
    def compute(cls, side: str, pieces: RDD) -> "_Vectors":
        """Populate the cache and solve for salted ids, collecting only their equations."""
        totals, salted_chunks = {}, []
        for salted_id, equations in pieces.flatMap(
            lambda chunk: chunk.equations.items()
        ).collect():
            totals[salted_id] = totals.get(salted_id, 0) + equations
        for salted_id, total in totals.items():
            vector = np.linalg.solve(total[:, :-1], total[:, -1])
            salted_chunks.append(
                _FactorChunk(
                    side,
                    np.array([salted_id], np.int32),
                    np.array([vector], np.float32),
                )
            )
        return cls(pieces, salted_chunks)

    def batches(self) -> RDD:
        salted = self.pieces.context.parallelize(self.cut, 1)
        return self.pieces.flatMap(_FactorChunk.batches).union(
            salted.flatMap(_FactorChunk.batches)
        )


class _RatingBlock:
    """One partition of ratings, indexed once and reused across iterations.

    The block holds only a subset of the ratings for the salted ids in ``cut``.
    """

    def __init__(self, rows: pa.Table, side: str, cut: list[int]):
        self._side, other_side = side, _OTHER_SIDE[side]
        rows = rows.sort_by([(other_side, "ascending"), ("rating", "ascending")])
        ids = rows[side].to_numpy()
        ratings = rows["rating"].to_numpy()
        self._needed, fixed_idx = _unique_with_inverse(rows[other_side].to_numpy())
        is_unsalted = ~np.isin(ids, cut)
        self._ids, target_idx = _unique_with_inverse(ids[is_unsalted])
        self._stacks = list(
            batch_ratings_by_count(
                target_idx, fixed_idx[is_unsalted], ratings[is_unsalted], factors=1
            )
        )
        self._slices = {
            salted_id: (
                fixed_idx[None, ids == salted_id],
                ratings[None, ids == salted_id, None],
            )
            for salted_id in np.unique(ids[~is_unsalted]).tolist()
        }

    def solve(
        self, pieces: Iterable[_FactorChunk], settings: AlsSettings
    ) -> Iterator[_FactorChunk]:
        """Compute this block's factor chunk from all factor chunks of the other side."""
        fixed = _FactorLookup(self._needed, settings.factors)
        for chunk in pieces:
            fixed.take_from(chunk)
        vectors = np.empty((len(self._ids), settings.factors), np.float32)
        for batch in self._stacks:
            for target_idx, fixed_idx, ratings in split_rating_batch(
                batch, settings.factors
            ):
                vectors[target_idx] = solve_ridge(
                    fixed.vectors, fixed_idx, ratings, settings.reg
                )
        equations = {
            salted_id: np.concatenate(
                build_normal_equations(fixed.vectors, *rating_slice, settings.reg),
                axis=2,
            )[0]
            for salted_id, rating_slice in self._slices.items()
        }
        yield _FactorChunk(self._side, self._ids, vectors, equations)


class _FactorLookup:
    """Factor vectors for an ascending array of ids, populated from a stream of chunks."""

    def __init__(self, ids: np.ndarray, factors: int):
        self._ids = ids
        self.vectors = np.empty((len(ids), factors), np.float32)
        self.is_found = np.zeros(len(ids), bool)

    def take_from(self, chunk: _FactorChunk) -> None:
        positions = np.searchsorted(self._ids, chunk.ids)
        matched_idx = np.flatnonzero(
            self._ids.take(positions, mode="clip") == chunk.ids
        )
        self.vectors[positions[matched_idx]] = chunk.vectors.take(matched_idx, axis=0)
        self.is_found[positions[matched_idx]] = True


def _build_rating_blocks(
    entries: DataFrame, side: str, heavy_keys: HeavyKeys | None, count: int
) -> RDD:
    """Partition ratings by ``side`` into an RDD with one block per non-empty partition."""
    partition_key = F.hash(side).cast("long")
    salted_ids = []
    if heavy_keys:
        entries = heavy_keys.scatter(entries)
        salted_ids = [
            row[0]
            for row in entries.filter(f"{SALT_COLUMN} > 0")
            .select(side)
            .distinct()
            .collect()
        ]
        partition_key += when(col(side).isin(salted_ids), col(SALT_COLUMN)).otherwise(0)
    partitioned = entries.repartitionById(count, pmod(partition_key, count).cast("int"))
    return _tables(partitioned.drop(SALT_COLUMN)).map(
        partial(_RatingBlock, side=side, cut=salted_ids)
    )


def _meet(blocks: RDD, sides: list[_Vectors], func: Callable[..., Iterator]) -> RDD:
    """Apply ``func`` to each partition's single element and a stream of all chunks in ``sides``."""
    salted_chunks = [chunk for side in sides for chunk in side.cut]

    def process_partition(pairs: Iterator[tuple]) -> Iterator:
        for block, first in pairs:
            yield from func(
                block, chain([first], (chunk for _, chunk in pairs), salted_chunks)
            )

    chunks = blocks.context.union([side.pieces for side in sides])
    return blocks.cartesian(chunks.coalesce(1)).mapPartitions(process_partition)


def _initial_factor_chunk(rows: pa.Table) -> _FactorChunk:
    batch = one_batch(rows)
    return _FactorChunk(
        "user",
        batch["id"].to_numpy(),
        dense_matrix(batch["factors"]).astype(np.float32),
    )


def _predict_batches(
    pairs: pa.Table, pieces: Iterable[_FactorChunk], factors: int
) -> Iterator[pa.RecordBatch]:
    (user_ids, user_idx), (item_ids, item_idx) = (
        _unique_with_inverse(pairs[s].to_numpy()) for s in ("user", "item")
    )
    users = _FactorLookup(user_ids, factors)
    items = _FactorLookup(item_ids, factors)
    for chunk in pieces:
        (users if chunk.side == "user" else items).take_from(chunk)
    indexed = pairs.append_column("_user", pa.array(user_idx)).append_column(
        "_item", pa.array(item_idx)
    )
    for batch in chunk_batches(indexed.to_batches(), factors):
        u = batch["_user"].to_numpy()
        i = batch["_item"].to_numpy()
        is_known = users.is_found[u] & items.is_found[i]
        scores = np.vecdot(
            users.vectors[u[is_known]], items.vectors[i[is_known]], dtype=np.float64
        )
        known_pairs = batch.select(pairs.column_names).filter(is_known)
        yield known_pairs.append_column("prediction", pa.array(scores))


def _unique_with_inverse(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each input id's index into them."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    return unique_ids, inverse.astype(np.int32)


@contextmanager
def _cached(*datasets: RDD) -> Iterator[None]:
    with ExitStack() as cleanup:
        for dataset in datasets:
            cleanup.callback(dataset.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        yield


def _tables(df: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD with one Arrow table per non-empty partition."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"batch": [_serialize_batch(batch)]})
            for batch in batches
            if len(batch)
        )

    def build_table(rows: Iterator[Row]) -> list[pa.Table]:
        batches = [_deserialize_batch(row.batch) for row in rows]
        return [pa.Table.from_batches(batches)] if batches else []

    return df.mapInArrow(serialize, "batch binary").rdd.mapPartitions(build_table)


def _batches_to_dataframe(
    spark: SparkSession, batches: RDD, schema: StructType | str
) -> DataFrame:
    """Convert an RDD of Arrow record batches to a DataFrame."""

    def deserialize(serialized: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _deserialize_batch(batch.as_py())
            for rows in serialized
            for batch in rows["batch"]
        )

    rows = batches.filter(len).map(lambda batch: (_serialize_batch(batch),))
    return spark.createDataFrame(rows, "batch binary").mapInArrow(deserialize, schema)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()
