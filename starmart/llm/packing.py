"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the window are split, into full windows plus a remainder. The chunks are
hash-partitioned into pools of bounded size. Each pool is a representative sample of chunk lengths,
so packing pools independently costs about one partially filled sequence per pool.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import text_or_empty
from starmart.llm.tokenizer import TokenizerFile
from starmart.llm.workers import (
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
    slice_batches,
)

WINDOW = 2048
POOL_BYTES = 8 << 20

# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 64
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = WINDOW,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most `window` tokens.

    Each document is tokenised and terminated with `end_id`; `doc_tokens` is the resulting token count.
    A chunk holds `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers, and is
    placed at `offset` in its `sequence_id`. Offsets are contiguous, but sequence ids may have gaps.
    Each task packs the chunks of about `pool_bytes` of text at a time.

    Null or empty text encodes to just `end_id`. Every row is packed, including duplicates and rows
    with a null id, and other columns are ignored. Ties on length are broken by id and start, so the
    result does not depend on input partitioning.
    """
    if window < 1 or pool_bytes < 1:
        raise ValueError("window and pool_bytes must be positive")
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    n_pools = total_bytes // pool_bytes + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in slice_batches(batches, "text"):
            yield _split_into_windows(
                batch["doc_id"], encoder.encode(batch["text"]), end_id, window
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
        ]
        chunks = pool.drop_columns("pool").sort_by(sort_keys)
        local_ids, offsets = best_fit(chunks["length"].to_pylist(), window)
        sequence_ids = np.array(local_ids, np.int64) * n_pools + pool["pool"][0].as_py()
        return chunks.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    # Include the content in the hash so that null or duplicate ids do not skew a single pool.
    chunk_hash = F.xxhash64("doc_id", "start", "ids")
    pooled = texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA).withColumn(
        "pool", F.pmod(chunk_hash, F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def build_sequences(chunks: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Concatenate the chunks from `pack` into sequences, with `ids` padded to `window`, `n_tokens` before
    padding, and the chunk start offsets in `boundaries` for the attention mask."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(
        token_ids,
        window * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
    )


def best_fit(lengths: Sequence[int], window: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest sequence that fits it. Return the sequence ids and offsets."""
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
        sequence_ids.append(sequence_id)
        offsets.append(window - capacity)
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the maximum in use in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the sequence with the smallest capacity >= `length`. Return its id and capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _split_into_windows(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, window: int
) -> pa.RecordBatch:
    text_tokens = pc.list_value_length(encoded).to_numpy()
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(text_tokens), end_id
    ).astype(_TOKEN_ID_DTYPE, copy=False)
    n_chunks = text_tokens // window + 1
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_chunks)
    start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
    doc_tokens = text_tokens[doc_idx] + 1
    length = np.minimum(doc_tokens - start, window)
    byte_offsets = (lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    chunks = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens,
            "ids": chunks,
        }
    )
