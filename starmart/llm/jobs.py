"""Jobs that run each operator with production settings on a full table from a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    range_join,
    secret_scan,
    sharding,
    spans,
    token_counts,
)
from starmart.llm.columns import text_or_empty
from starmart.llm.pii_candidates import CHECKED_KINDS, KINDS
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.tokenizer import TokenizerFile
from starmart.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_SHARDS = 8
# Fraction of documents selected by the mixing schedule. The largest sources are downsampled to reach it.
MIX_SHARE = 0.8
# Sources in the training mix are weighted by size, capped at this fraction of the corpus.
MAX_SOURCE_SHARE = 0.2


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def pii_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the location of PII in each document, without including the values.

    The counts and `base_sha256` cover only `is_certain` spans, so they are stable across model changes.
    """
    annotated = pii.find_pii(
        read_table(spark, source_dir), pii.fit(generate_synthetic_examples(spark))
    )
    certain_spans = F.filter("pii", lambda span: span["is_certain"])
    return annotated.select(
        "doc_id",
        *_summarize_spans(certain_spans, CHECKED_KINDS),
        spans.format_spans(F.col("pii"), KINDS).alias("spans"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails a base rule, and whether it passes all prose rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.assess_quality(read_table(spark, source_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def secrets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the location of credentials in each document. The counts and `base_sha256` cover only the base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    kinds = [rule.kind for rule in secret_scan.RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(base_kinds))
    annotated = secret_scan.find_secrets(
        read_table(spark, source_dir).select("doc_id", "text")
    )
    return annotated.select(
        "doc_id",
        *_summarize_spans(base_spans, base_kinds),
        spans.format_spans(F.col("secrets"), kinds).alias("spans"),
    )


def mixing_schedule(
    spark: SparkSession, source_dir: str, fraction: float = MIX_SHARE
) -> DataFrame:
    """Return each document's slot and `selected` flag for the most balanced mix of `fraction` of the corpus."""
    docs = read_table(spark, source_dir).select("doc_id", "source")
    quotas = mixing.balance_sources(docs, fraction)
    is_selected = F.coalesce(F.col("slot") < quotas.total, F.lit(False))
    return mixing.interleave(docs, quotas).withColumn("selected", is_selected)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token `ids` and their checksum."""
    pieces = packing.pack(
        docs, TokenizerFile.read(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packed_pieces(read_table(spark, source_dir), tokenizer_dir).drop("ids")


def shard_manifest(
    spark: SparkSession, source_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, checksum and size in bytes, including a separator.

    `law` names the balancing rule: shard row counts differ by at most one. A row's shard therefore
    depends on the other rows, so `grown_shard`, its assignment after adding a shard, is left null.
    """
    text = text_or_empty()
    entries = read_table(spark, source_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    assigned = sharding.assign_shards(
        entries.withColumn("law", F.lit("rows")), n_shards
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return jaccard.link_documents(read_table(spark, source_dir))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return range_join.link_embeddings(read_table(spark, source_dir, "embeddings"))


def token_report(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Report byte and token counts and flag documents over the context limit. `cache_dir` defaults to a new cache."""
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, source_dir),
        tokenizer,
        cache_dir or create_scratch_folder(spark),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _summarize_spans(detected_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return columns for the span count of each kind and the SHA-256 of the formatted spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(detected_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(spans.format_spans(detected_spans, kinds), 256).alias("base_sha256"),
    ]
