"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output and the source directory.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jaccard, jobs, mixing, quality, secret_scan
from starmart.llm.shuffles import settle
from starmart.session import build_session
from starmart.sources.scratch import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.keep_passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mix that the target weights allow, downsampling only sources above their target."""
    quotas = mixing.cap_sources(docs, jobs.MAX_SOURCE_SHARE)
    return mixing.take_mix(docs, quotas, n_slots=quotas.total)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory.

    A stage's scratch files are deleted once the next stage finishes, so at most two stages' files exist at a time.
    """
    docs = jobs.read_table(spark, sf_dir)
    cleanup_previous = lambda: None
    for _, stage in STAGES:
        with scratch_scope() as cleanup:
            docs = settle(stage(spark, docs, sf_dir))
        cleanup_previous()
        cleanup_previous = cleanup
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source_dir).write.parquet(
        arguments.output_dir
    )
