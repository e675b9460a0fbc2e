"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer doubling: each iteration replaces a node's ancestor with that ancestor's
ancestor, so a chain of length n takes about log2(n) iterations. Each node stays a single row, and
the transitive closure is never built. Each iteration is materialized, which keeps query plans short
and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, union_all
from starmart.sources.scratch import materialize

# Intermediate totals in a cycle exceed the true totals before they are discarded.
_WIDE_INTEGER = "decimal(38, 0)"


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's `root_id` and `depth`. A root's parent is null or missing from `nodes`.

    Both are null for nodes in or below a cycle, which are flagged by `reaches_loop`.
    """
    unresolved = materialize(
        _parent_edges(nodes, node_col, parent_col).selectExpr(
            "*", "1L AS depth", "false AS rooted"
        )
    )
    resolved_dfs = []
    unresolved_count = unresolved.count()
    while True:
        ancestors = union_all([unresolved, *resolved_dfs]).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "rooted").alias("above"),
        )
        next_pointers = materialize(
            lookup(unresolved, ancestors, ["ancestor"]).selectExpr(
                "node",
                "coalesce(above.ancestor, ancestor) AS ancestor",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.rooted, true) AS rooted",
            )
        )
        resolved_dfs.append(next_pointers.where("rooted"))
        unresolved = next_pointers.where("NOT rooted")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each iteration resolves the shallowest node that has a root, so no progress implies cycles.
        if unresolved_count in (0, previous_count):
            break

    paths = union_all([unresolved, *resolved_dfs]).withColumnRenamed("node", node_col)
    has_root = F.coalesce("rooted", F.lit(True))
    return lookup(nodes.select(node_col), paths, [node_col]).select(
        node_col,
        F.when(has_root, F.coalesce("ancestor", node_col)).alias("root_id"),
        F.when(has_root, F.coalesce("depth", F.lit(0)).cast("int")).alias("depth"),
        (~has_root).alias("reaches_loop"),
    )


def descendant_totals(
    nodes: DataFrame, node_col: str, parent_col: str, weights: DataFrame
) -> DataFrame:
    """Return `children` and `descendants` counts and `total` descendant weight for each non-leaf node.

    `weights` assigns an integer `weight` to a subset of the nodes. For a node in a cycle, all other
    nodes in or below that cycle count as descendants.
    """
    weighted_edges = lookup(
        _parent_edges(nodes, node_col, parent_col),
        weights.withColumnRenamed(node_col, "node"),
        ["node"],
    )
    measures = {"size": F.lit(1), "total": F.coalesce("weight", F.lit(0))}
    edges = materialize(
        weighted_edges.select(
            "node",
            "ancestor",
            *(value.cast(_WIDE_INTEGER).alias(name) for name, value in measures.items())
        )
    )

    # After k iterations, a row points 2 ** k levels up and sums the 2 ** k levels from its node down.
    # Across all iterations, the rows pointing to a node therefore cover each descendant exactly once.
    iterations = [edges.withColumn("lowest", F.col("node"))]
    ancestor_count = None
    while True:
        iterations.append(materialize(_pointer_jump(iterations[-1])))
        previous_count = ancestor_count
        ancestor_count, relabeled_count = (
            iterations[-1]
            .agg(F.count_distinct("ancestor"), F.count_if("lowered"))
            .first()
        )
        # Once the set of ancestors stops shrinking, it contains exactly the nodes in cycles.
        if ancestor_count == 0 or (
            ancestor_count == previous_count and relabeled_count == 0
        ):
            break

    cyclic_totals = _cycle_totals(iterations[-1], edges)
    acyclic_totals = lookup(
        _roll_up_to_ancestors(union_all(iterations[:-1])),
        cyclic_totals,
        ["node"],
        "left_anti",
    )
    child_counts = (
        edges.where("node != ancestor").groupBy(F.col("ancestor").alias("node")).count()
    )
    return lookup(
        child_counts, union_all([acyclic_totals, cyclic_totals]), ["node"], "inner"
    ).select(
        F.col("node").alias(node_col),
        F.col("count").alias("children"),
        F.col("size").cast("long").alias("descendants"),
        F.col("total").cast("long").alias("total"),
    )


def _parent_edges(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return a (`node`, `ancestor`) edge for each node whose parent exists."""
    edges = nodes.select(
        F.col(node_col).alias("node"), F.col(parent_col).alias("ancestor")
    )
    return lookup(
        edges,
        nodes.select(F.col(node_col).alias("ancestor")),
        ["ancestor"],
        "left_semi",
    )


def _roll_up_to_ancestors(pointers: DataFrame) -> DataFrame:
    """Sum `size` and `total` by ancestor, which is returned as `node`."""
    return pointers.groupBy(F.col("ancestor").alias("node")).agg(
        F.sum("size").alias("size"), F.sum("total").alias("total")
    )


def _pointer_jump(pointers: DataFrame) -> DataFrame:
    """Double each node's ancestor distance and aggregation depth, dropping nodes with no such ancestor.

    `lowest` is the minimum node ID on the path so far. At convergence it identifies a cycle member's cycle.
    """
    ancestors = pointers.select(
        F.col("node").alias("ancestor"), F.struct("ancestor", "lowest").alias("above")
    )
    subtotals = _roll_up_to_ancestors(pointers).select(
        "node", F.struct("size", "total").alias("below")
    )
    return lookup(
        lookup(pointers, ancestors, ["ancestor"], "inner"), subtotals, ["node"]
    ).selectExpr(
        "node",
        "above.ancestor AS ancestor",
        "size + coalesce(below.size, 0) AS size",
        "total + coalesce(below.total, 0) AS total",
        "least(lowest, above.lowest) AS lowest",
        "above.lowest < lowest AS lowered",
    )


def _cycle_totals(final_pointers: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node in a cycle, return the `size` and `total` of all other nodes in or below that cycle."""
    pointers = lookup(
        final_pointers.select("node", "ancestor", "lowest"),
        edges.drop("ancestor"),
        ["node"],
    )
    subtotals = _roll_up_to_ancestors(pointers).select(
        "node", F.struct("size", "total").alias("share")
    )
    cycle_members = materialize(lookup(pointers, subtotals, ["node"], "inner"))
    totals_by_cycle = cycle_members.groupBy("lowest").agg(
        F.sum("share.size").alias("loop_size"), F.sum("share.total").alias("loop_total")
    )
    return lookup(cycle_members, totals_by_cycle, ["lowest"]).selectExpr(
        "node", "loop_size - size AS size", "loop_total - total AS total"
    )
