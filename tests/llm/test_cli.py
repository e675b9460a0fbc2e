"""Parquet-to-Parquet tests for the corpus CLI. All texts, addresses, credentials and chat turns are synthetic."""

import os
import random
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from starmart.llm.cli import main
from tests.helpers import collect_rows
from tests.llm.corpus import documents, generate_prose


@pytest.fixture
def run(spark, tmp_path):
    def run_step(step: str, df, *options: str):
        input_dir, output_dir = (str(tmp_path / uuid4().hex) for _ in range(2))
        df.coalesce(1).write.parquet(input_dir)
        main([step, input_dir, output_dir, *options], spark)
        return spark.read.parquet(output_dir)

    return run_step


def test_chained_steps_filter_and_redact_documents(spark, run):
    article = " ".join(generate_prose(random.Random(1), 80))
    docs = documents(
        spark,
        [f"{article} write to ann@example.org with password=hunter22", "too short"],
    )
    cleaned = run("redact-secrets", run("redact-pii", run("filter-quality", docs)))
    assert collect_rows(cleaned) == [(0, f"{article} write to [EMAIL] with [REDACTED]")]


def test_mixes_sources_by_weight_and_shards_evenly(spark, run):
    docs = spark.range(90).selectExpr(
        "id AS doc_id", "elt(int(id % 3 + 1), 'web', 'books', 'spam') AS source"
    )
    mixed = run(
        "mix", docs, "--weight", "web=2/3", "--weight", "books=1/3", "--slots", "30"
    )
    shards = run("shard", mixed, "--shards", "2")
    assert collect_rows(shards.groupBy("source").count()) == [
        ("books", 10),
        ("web", 20),
    ]
    assert collect_rows(shards.groupBy("shard").count()) == [(0, 15), (1, 15)]


def test_counts_and_packs_tokens(spark, run, tmp_path):
    docs = documents(spark, ["a b c", "d"])
    tokenizer_arg = f"--tokenizer={os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counts = run("count-tokens", docs, tokenizer_arg, f"--cache={tmp_path}/cache")
    assert collect_rows(counts, "doc_id", "n_tokens") == [(0, 3), (1, 1)]
    (sequence,) = run("pack", docs, tokenizer_arg, "--end-id=1", "--window=8").collect()
    assert (sequence.n_tokens, sequence.boundaries, len(sequence.ids)) == (
        6,
        [0, 4],
        32,
    )


def test_format_chats_emits_one_example_per_reply(spark, run):
    turns = [(1, i, role, "hello") for i, role in enumerate(["user", "assistant"] * 2)]
    examples = run(
        "format-chats",
        spark.createDataFrame(
            turns, "conv_id long, turn int, role string, text string"
        ),
    )
    assert collect_rows(examples, "n_turns") == [(2,), (4,)]


def test_does_not_overwrite_existing_output(spark, tmp_path):
    path = str(tmp_path / "docs")
    documents(spark, ["kept"]).write.parquet(path)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["filter-quality", path, path], spark)
    assert collect_rows(spark.read.parquet(path)) == [(0, "kept")]
