"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a 64-bit hash ring, and a document maps to the first node
clockwise from the hash of its id. Once a shard reaches capacity, its overflow continues clockwise
to the next node of a shard with free capacity. Adding a shard therefore reassigns roughly that
shard's share of the documents, plus some of the overflow.
"""

import hashlib
import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import nested_literal, integer_divide, unwrap, wrap
from starmart.llm.shuffles import number_hot_rows, settle, with_position

VIRTUAL_NODES = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each document a zero-based `shard` and a consecutive, zero-based `slot` within it.

    Shard size is capped at `1 + slack` times the mean, rounded up. With no slack, sizes differ by at
    most one; more slack reduces overflow. Each pass either assigns all pending documents or fills a
    shard, and only the overflow (a few percent of the rows) enters the next pass.

    Assignment depends only on ids, so duplicate texts are distributed like any other rows and text
    may be null. Every row gets its own slot, even with a null or duplicate id. Slot order among rows
    that share an id is unspecified, and rows with a hot id are distributed across the whole ring.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    df = number_hot_rows(wrap(docs, F.col("doc_id").cast("long").alias("key")), "key")
    # Rank each shard's candidates by a second hash, so overflow priority is independent of the ring layout.
    pending = df.withColumns(
        {
            "point": F.xxhash64("key", "serial"),
            "rank": F.xxhash64("key", "serial", F.lit(1)),
        }
    )
    n_pending = df.count()
    capacities = _capacities(n_pending, n_shards, slack)
    loads = [0] * n_shards
    assigned_dfs = []
    within_capacity = F.col("slot") < F.get(
        nested_literal(capacities, "array<long>"), F.col("shard")
    )

    while n_pending or not assigned_dfs:
        open_shards = [
            shard for shard in range(n_shards) if loads[shard] < capacities[shard]
        ]
        candidates = pending.withColumn(
            "shard",
            _lookup_shard(F.col("point"), build_hash_ring(open_shards, virtual_nodes)),
        )
        slot = F.get(nested_literal(loads, "array<long>"), F.col("shard")) + F.col(
            "position"
        )
        candidates = settle(
            with_position(candidates, "shard", ["rank", "key"])
            .withColumn("slot", slot)
            .drop("position")
        )
        for shard, n_candidates in candidates.groupBy("shard").count().collect():
            n_assigned = min(n_candidates, capacities[shard] - loads[shard])
            loads[shard] += n_assigned
            n_pending -= n_assigned
        assigned_dfs.append(candidates.where(within_capacity))
        pending = candidates.where(~within_capacity).drop("shard", "slot")
    return unwrap(reduce(DataFrame.unionByName, assigned_dfs), "shard", "slot")


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N/run=M` and sorted by slot.

    Each run holds `rows_per_file` consecutive slots, so many tasks can write one shard in parallel.
    """
    df = sharded_docs.withColumn(
        "run", integer_divide(F.col("slot"), rows_per_file)
    ).repartition("shard", "run")
    df.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(path)


def build_hash_ring(
    shards: Iterable[int], virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted (hash, shard) pairs. A shard's hashes are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big", signed=True
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in shards
        for node in range(virtual_nodes)
    )


def _capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _lookup_shard(key_hash: Column, ring: list[tuple[int, int]]) -> Column:
    """Binary search for the shard of the first node at or after `key_hash`, wrapping around the ring."""
    node_hashes = nested_literal([node_hash for node_hash, _ in ring], "array<long>")
    node_shards = nested_literal([shard for _, shard in ring + ring[:1]], "array<int>")
    strides = nested_literal(
        [1 << power for power in reversed(range(len(ring).bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(node_hashes, index + stride - 1) < key_hash, index + stride
        ).otherwise(index)

    return F.get(node_shards, F.aggregate(strides, F.lit(0), advance))
