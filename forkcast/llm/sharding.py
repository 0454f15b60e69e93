"""Assign rows to balanced shards, with little reassignment when rows or shards are added.

Implements consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018). A key
maps to the next virtual node clockwise on the ring, skipping nodes whose shard is full. Keys are
inserted in ring order, so the assignment depends only on the number of keys on each arc, and only
those counts are collected to the driver.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned, xxhash64

from forkcast.llm.rows import content_hash, range_join, unwrap_columns, wrap_columns
from forkcast.operators.ranking import position_rows

_RING_BITS = 62


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of shards and their virtual nodes.

    Attributes:
        shards: Number of shards.
        virtual_nodes: Number of virtual nodes per shard. Higher values reduce key overflow.
        slack: Fraction by which a shard may exceed the mean load. At 0, row counts differ by at
            most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node, and a slack of 0 or more."
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """``(position, shard)`` in ring order. A shard's positions do not depend on the others."""
        return sorted(
            (_node_position(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def arcs(self) -> list[tuple[int, int, int]]:
        """Return ``(start, end, index)`` for the arc before each node and after the last one."""
        bounds = [0, *(position for position, _ in self.nodes), 2**_RING_BITS]
        return [
            (start, end, arc)
            for arc, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    def capacities(self, n_keys: int) -> list[int]:
        """Return the capacity of each shard, given the total number of keys."""
        base_capacity, remainder = divmod(
            n_keys + ceil(n_keys * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def fill(
        self, keys_per_arc: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Assign keys in ring order, yielding ``(start_rank, end_rank, shard, first_slot)``."""
        capacities = self.capacities(sum(keys_per_arc.values()))
        loads, rank = [0] * self.shards, 0
        for node, n_remaining in sorted(keys_per_arc.items()):
            while n_remaining:
                _, shard = self.nodes[node % len(self.nodes)]
                if n_assigned := min(n_remaining, capacities[shard] - loads[shard]):
                    yield rank, rank + n_assigned, shard, loads[shard]
                    loads[shard] += n_assigned
                    rank += n_assigned
                    n_remaining -= n_assigned
                node += 1


def ring_position(key: Column | str) -> Column:
    """Hash a key to its position on the ring."""
    return shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)


def assign_shards(df: DataFrame, key: Column | str, ring: HashRing) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Input columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    Null is a valid key. Rows that share a key, including duplicate rows, each take a slot and
    overflow independently, so the load bound always holds. Empty input produces empty output.
    """
    keyed = wrap_columns(df, position=ring_position(key), tie=content_hash(df))
    ranked = position_rows(keyed, ["position", "tie"], "rank")
    with_arcs = range_join(
        ranked.select("position"), "position", ring.arcs(), "arc int"
    )
    rank_ranges = list(ring.fill(dict(with_arcs.groupBy("arc").count().collect())))
    with_shards = range_join(ranked, "rank", rank_ranges, "shard int, first_slot long")
    with_slots = with_shards.withColumn("slot", expr("first_slot + rank - range_start"))
    return unwrap_columns(with_slots, "shard", "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new directory as ``shard=S/part=P`` Parquet files, sorted by slot.

    Each task writes whole files rather than whole shards, so shards can be arbitrarily large. An
    existing ``part`` column is replaced.
    """
    parts = sharded.withColumn("part", expr(f"slot div {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _node_position(shard: int, node: int) -> int:
    digest = blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest) >> (64 - _RING_BITS)
