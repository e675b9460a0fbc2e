"""Test the shared wide transformations: per-group row numbering, salted joins and connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, local_roots
from starmart.llm.shuffles import (
    number_hot_rows,
    join_one_to_one,
    salted_join,
    with_position,
)
from tests.helpers import get_final_plan, collect_rows
from tests.llm.corpus import max_partition_size, reference_components, make_skewed_docs


def skewed_df(spark):
    """Return a DataFrame in which about half of the rows have key 0."""
    return spark.range(40_000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 499).alias("key")
    )


def test_with_position_matches_row_number_without_partition_skew(spark, many_slices):
    df = skewed_df(spark).withColumn("draw", F.xxhash64("id"))
    actual = with_position(df, "key", ["draw"])
    expected = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy("draw")) - 1
    )
    assert collect_rows(actual, "id", "position") == collect_rows(
        expected, "id", "position"
    )
    assert max_partition_size(actual) < 10_000


def test_salted_join_matches_unsalted_join_without_partition_skew(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = skewed_df(spark)
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    joined = salted_join(df, lookup_df, ["key"], spread_by="id", how="left")
    assert collect_rows(joined) == collect_rows(df.join(lookup_df, "key", "left"))
    assert max_partition_size(joined) < 10_000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "id long, root long"))
    assert collect_rows(actual) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert local_roots(src, dst, 30).tolist() == list(
        reference_components(range(30), edges).values()
    )


def test_one_to_one_join_matches_each_row_once_with_single_shuffle(spark):
    df = spark.range(60, numPartitions=3).selectExpr("nullif(id % 4, 0) AS key", "id")
    joined = join_one_to_one(df, df.selectExpr("key", "id AS other"), ["key"])
    assert (
        collect_rows(joined, "id")
        == collect_rows(joined, "other")
        == [(i,) for i in range(60)]
    )
    assert (
        joined.where("id % 4 != other % 4").isEmpty()
        and get_final_plan(joined).count("Exchange") == 1
    )


def test_only_hot_key_rows_are_numbered(spark):
    numbered = number_hot_rows(make_skewed_docs(spark, 3_000), "doc_id")
    assert (
        len(set(collect_rows(numbered.where("serial IS NOT NULL"), "serial"))) == 2_000
    )
    assert collect_rows(numbered.where("serial IS NULL"), "doc_id") == [
        (doc_id,) for doc_id in range(2, 3_000, 3)
    ]
