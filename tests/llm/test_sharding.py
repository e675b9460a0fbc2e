"""Test sharding by bounded-load consistent hashing against a sequential reference implementation."""

import bisect
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.helpers import collect_rows
from tests.llm.corpus import with_clashing_columns, make_skewed_docs


@pytest.fixture
def docs(spark):
    return spark.range(3_001).select(
        F.col("id").alias("doc_id"), F.lit("all the same").alias("text")
    )


def reference_shard_assignments(
    docs, capacities: list[int], virtual_nodes: int
) -> list[tuple[int, int, int]]:
    ring = build_hash_ring(range(len(capacities)), virtual_nodes)
    assigned = defaultdict(list)
    pending = sorted(
        docs.select(
            F.xxhash64("doc_id", F.lit(1)), "doc_id", F.xxhash64("doc_id")
        ).collect()
    )
    while pending:
        full_shards, overflow = {
            shard
            for shard, limit in enumerate(capacities)
            if len(assigned[shard]) == limit
        }, []
        for rank, doc_id, doc_hash in pending:
            start = bisect.bisect_left(ring, (doc_hash,))
            shard = next(
                shard
                for _, shard in ring[start:] + ring[:start]
                if shard not in full_shards
            )
            if len(assigned[shard]) < capacities[shard]:
                assigned[shard].append(doc_id)
            else:
                overflow.append((rank, doc_id, doc_hash))
        pending = overflow
    return sorted(
        (doc_id, shard, slot)
        for shard, ids in assigned.items()
        for slot, doc_id in enumerate(ids)
    )


def test_overflow_moves_clockwise_until_shards_are_balanced(docs, many_slices):
    assigned = assign_shards(docs, 5, virtual_nodes=4)
    assert collect_rows(
        assigned, "doc_id", "shard", "slot"
    ) == reference_shard_assignments(docs, [601, 600, 600, 600, 600], 4)


def test_adding_a_shard_causes_near_minimal_reassignment(docs):
    before, after = (
        dict(assign_shards(docs, n, slack=0.05).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert max(Counter(after.values()).values()) <= 351
    assert (
        sum(before[doc_id] != after[doc_id] for doc_id in before)
        < 1.3 * len(before) / 9
    )


def test_shards_are_written_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=1_000)
    files = sorted(tmp_path.glob("shards/shard=0/run=*/*.parquet"))
    assert len(files) == 2
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(1_501))


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (None, "long " * 200_000), (None, "")]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "shard", "rank"
    )
    assert collect_rows(assign_shards(docs, 8), "shard", "slot", "rank") == [
        (shard, 0, "theirs") for shard in range(5)
    ]
    assert assign_shards(docs.limit(0), 8).select("shard", "slot").collect() == []


def test_skewed_doc_ids_are_spread_across_shards(spark):
    assigned = assign_shards(make_skewed_docs(spark, 6_000), 4)
    assert collect_rows(assigned, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(1_500)
    ]
    assert max(Counter(collect_rows(assigned, "doc_id", "shard")).values()) < 600
