"""Token counting with a digest-keyed cache, so each distinct text is encoded only once across runs.

The cache is an append-only directory of Parquet files with `digest` and `n_tokens` columns,
partitioned by tokenizer version. Duplicate entries from retries or concurrent runs are harmless
because they hold the same count.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import text_or_empty
from starmart.llm.shuffles import number_hot_rows, salted_join, settle
from starmart.llm.tokenizer import TokenizerFile
from starmart.llm.workers import prepare_workers, slice_batches
from starmart.sources.folders import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"
_DIGESTS_SCHEMA = "doc_id long, row_key string, n_bytes long, digest binary"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, and whether the count `was_cached` before this run.

    The cache key is the SHA-256 of the text after the tokenizer's own normalization, the only kind
    that cannot change a count. One text is encoded per uncached digest, and its count is appended
    to the cache in `cache_dir`, which must be accessible from all executors.

    Null text is treated as empty. Duplicate rows and rows with a null id each produce their own
    output row. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    cache = Folder(spark, f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}")
    cache.create()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = tokenizer.encoder().normalise
        for batch in slice_batches(batches, "text"):
            digests = [
                hashlib.sha256(normalise(text).encode()).digest()
                for text in batch["text"].to_pylist()
            ]
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield batch.drop_columns("text").append_column(
                "n_bytes", n_bytes
            ).append_column("digest", pa.array(digests))

    def compute_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in slice_batches(batches, "text"):
            n_tokens = pc.list_value_length(encoder.encode(batch["text"]))
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    texts = number_hot_rows(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        "doc_id",
    )
    texts = texts.withColumn(
        "row_key", F.concat_ws(":", "doc_id", "serial", F.xxhash64("text"))
    ).drop("serial")
    digests = settle(texts.mapInArrow(compute_digests, _DIGESTS_SCHEMA))

    # Fetch text by one representative row key per digest, so duplicate texts do not skew the join.
    unique_digests = digests.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    cache_misses = settle(
        unique_digests.join(
            spark.read.schema(_CACHE_SCHEMA).parquet(cache.path), "digest", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        uncached_texts = (
            texts.join(cache_misses, "row_key")
            .dropDuplicates(["row_key"])
            .select("digest", "text")
        )
        uncached_texts.mapInArrow(compute_token_counts, _CACHE_SCHEMA).write.mode(
            "append"
        ).parquet(cache.path)

    cached = (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache.path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = cached.join(cache_misses, "digest", "left").select(
        "digest", "n_tokens", F.isnull("row_key").alias("was_cached")
    )
    doc_counts = salted_join(digests, counts, ["digest"], spread_by="row_key")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")
