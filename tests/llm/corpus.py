"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One\ttwo  THREE",
    "no break em\x1cseparator\x85next",
    "﻿Äpfel İstanbul ΟΔΟΣ é 😀 漢字 \x00 end",
    "same text, twice",
    "same text, twice",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_skewed_docs(
    spark: SparkSession, n_rows: int, text: str = "the same"
) -> DataFrame:
    """Create duplicates of one text with skewed ids: a third null, a third equal to 1 and a third unique."""
    doc_id = F.expr("CASE id % 3 WHEN 1 THEN 1 WHEN 2 THEN id END")
    return spark.range(n_rows).select(doc_id.alias("doc_id"), F.lit(text).alias("text"))


def max_partition_size(df: DataFrame) -> int:
    return (
        df.select(F.spark_partition_id().alias("part"), "*")
        .toPandas()
        .part.value_counts()
        .max()
    )


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, some that collide with operators' internal columns, and one that needs quoting."""
    clashing_names = (
        "row",
        "key",
        "id",
        "position",
        "slice",
        "salt",
        "digest",
        "size",
        "odd.name",
    )
    return docs.withColumns(
        {name: F.lit("theirs") for name in (*clashing_names, *names)}
    )


def generate_prose(rng: random.Random, n_words: int) -> list[str]:
    """Generate random prose-like words, with a stop word in every fourth position and no repeated phrases."""
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if i % 4 == 0
            else "".join(rng.choices("bcdfglmnaeiou", k=6))
        )
        for i in range(n_words)
    ]


def reference_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label along edges until convergence."""
    labels = {node: node for node in ids}
    while active_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in active_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
