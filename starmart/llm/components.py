"""Connected components, computed by iterative joins on an edge DataFrame or in memory within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shuffles import salted_join, settle


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`id`, `root`) edges, return each `id` with its `component_id`, the smallest id in its component.

    The smallest id of each component is omitted. In each iteration, a node picks its smallest neighbour
    as its parent, shortcuts to its grandparent, and moves its other edges to the parents of their
    endpoints. The edge count never grows. A path of length n takes O(log n) iterations, or
    O(log^2 n) in the worst case (Liu and Tarjan, 2019).
    """
    edges = _store_edges(input_edges, F.col("id"), F.col("root"))
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("neighbour").alias("parent"))
        neighbour_parents = parents.select(
            F.col("id").alias("neighbour"), F.col("parent").alias("beyond")
        )
        joined = salted_join(
            edges, neighbour_parents, ["neighbour"], spread_by="id", how="left"
        )
        joined = salted_join(joined, parents, ["id"], spread_by="neighbour")
        new_src = F.when(F.col("neighbour") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        edges = _store_edges(joined, new_src, F.coalesce("beyond", "neighbour"))
    return edges.withColumnRenamed("neighbour", "component_id")


def local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to `n_nodes - 1`, given undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _store_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize distinct edges from the larger `id` to the smaller `neighbour`, dropping self-loops."""
    edges = df.select(
        F.greatest(src, dst).alias("id"), F.least(src, dst).alias("neighbour")
    )
    return settle(edges.where("id != neighbour").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "id")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n_links")
    )
    return degrees.where("points = 1 AND n_links > 1").isEmpty()
