"""Run one corpus operator from Parquet to Parquet: `python -m starmart.llm STEP INPUT OUTPUT`.

OUTPUT must be new. The steps that return documents can be chained in any order.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (
    chat,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    range_join,
    secret_scan,
    sharding,
    token_counts,
)
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.tokenizer import TokenizerFile
from starmart.session import build_session

Step = Callable[[DataFrame, Namespace], None]


def filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    rules = quality.BASE_RULES if options.any_genre else quality.PROSE_RULES
    quality.keep_passing(docs, rules).write.parquet(options.output)


def redact_pii(docs: DataFrame, options: Namespace) -> None:
    """Replace personal data by placeholders."""
    spark = docs.sparkSession
    examples = (
        spark.read.parquet(options.annotated)
        if options.annotated
        else generate_synthetic_examples(spark)
    )
    pii.redact_pii(docs, pii.fit(examples)).write.parquet(options.output)


def redact_secrets(docs: DataFrame, options: Namespace) -> None:
    """Replace credentials by a placeholder."""
    secret_scan.redact_secrets(docs).write.parquet(options.output)


def dedupe(docs: DataFrame, options: Namespace) -> None:
    """Keep the first document of each group of exact and near copies."""
    jaccard.drop_near_duplicates(docs, options.width, options.threshold).write.parquet(
        options.output
    )


def link_embeddings(embeddings: DataFrame, options: Namespace) -> None:
    """List each embedding's group of near copies within its label."""
    range_join.link_embeddings(embeddings, options.threshold).write.parquet(
        options.output
    )


def format_chats(turns: DataFrame, options: Namespace) -> None:
    """Turn each assistant reply into a training example with its loss mask."""
    chat.expand_replies(turns).write.parquet(options.output)


def mix(docs: DataFrame, options: Namespace) -> None:
    """Interleave the sources by weight, and keep the first slots."""
    weights = dict(options.weight) | {mixing.OTHERS: options.others}
    mixing.take_mix(
        docs, weights, options.slots, options.block_size, seed=options.seed
    ).write.parquet(options.output)


def pack(docs: DataFrame, options: Namespace) -> None:
    """Tokenise the documents and pack them into padded sequences."""
    pieces = packing.pack(docs, options.tokenizer, options.end_id, options.window)
    packing.build_sequences(pieces, options.pad_id, options.window).write.parquet(
        options.output
    )


def shard(docs: DataFrame, options: Namespace) -> None:
    """Deal the documents into balanced shards, one subfolder each."""
    sharding.write_shards(
        sharding.assign_shards(docs, options.shards, options.slack), options.output
    )


def count_tokens(docs: DataFrame, options: Namespace) -> None:
    """Count each document's tokens, encoding only the texts that the cache lacks."""
    token_counts.count_tokens(docs, options.tokenizer, options.cache).write.parquet(
        options.output
    )


def tokenizer_file(path: str) -> TokenizerFile:
    return TokenizerFile.read(Path(path).name, str(Path(path).parent))


def source_weight(assignment: str) -> tuple[str, Fraction]:
    source, weight = assignment.rsplit("=", 1)
    return source, Fraction(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    steps = parser.add_subparsers(metavar="STEP", required=True)

    def add(step: Step) -> Callable[..., object]:
        own = steps.add_parser(
            step.__name__.replace("_", "-"), help=step.__doc__, description=step.__doc__
        )
        own.add_argument("input", help="a Parquet file or folder")
        own.add_argument("output", help="a new folder")
        own.set_defaults(step=step)
        return own.add_argument

    tokenizer = {
        "type": tokenizer_file,
        "required": True,
        "help": "a .json or .model file on this machine",
    }
    option = add(filter_quality)
    option(
        "--any-genre", action="store_true", help="leave out the rules that expect prose"
    )
    option = add(redact_pii)
    option(
        "--annotated",
        help="Parquet rows of text and pii spans to learn from, in place of invented ones",
    )
    add(redact_secrets)
    option = add(dedupe)
    option("--width", type=int, default=5, help="words in a shingle")
    option(
        "--threshold",
        type=float,
        default=0.75,
        help="the least Jaccard similarity of near copies",
    )
    option = add(link_embeddings)
    option(
        "--threshold", type=float, default=0.98, help="the least cosine of near copies"
    )
    add(format_chats)
    option = add(mix)
    option(
        "--weight",
        type=source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    option(
        "--others",
        type=Fraction,
        default=0,
        help="the weight that all unnamed sources share",
    )
    option("--slots", type=int, required=True, help="how many blocks to take")
    option("--block-size", type=int, default=1, help="documents in a block")
    option("--seed", type=int, default=0)
    option = add(pack)
    option("--tokenizer", **tokenizer)
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--pad-id", type=int, default=0)
    option("--window", type=int, default=packing.WINDOW, help="ids in a sequence")
    option = add(shard)
    option("--shards", type=int, required=True)
    option(
        "--slack",
        type=float,
        default=0.0,
        help="the share by which a shard may exceed the mean",
    )
    option = add(count_tokens)
    option("--tokenizer", **tokenizer)
    option(
        "--cache",
        required=True,
        help="a folder that all executors reach, kept from run to run",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    options.step(
        (spark or build_session("starmart-corpus")).read.parquet(options.input), options
    )
