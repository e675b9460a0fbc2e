"""Per-cell verification of similarity join candidates, without materialising the candidate pairs.

A join assigns each item to a home cell and replicates it to the other cells that may contain a
match. Each cell, whatever its size, is split into blocks of bounded weight, and a task compares two
blocks at a time. It emits each item's match count and a spanning forest of the match graph, which
takes at most one row per item regardless of how many pairs match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import local_roots
from starmart.llm.shuffles import salted_join

# Takes the items of two blocks and each block's slice, and returns a Boolean matrix of pairwise matches.
Compare = Callable[[pa.Table, slice, slice], np.ndarray]


def link_cells(
    members: DataFrame,
    items: DataFrame,
    compare: Compare,
    block_weight: int,
    skip_home_pairs: Column | None = None,
) -> DataFrame:
    """Compare each cell's home members with each other and with the items replicated to that cell.

    `members` has `cell`, `id`, `is_home` and a positive `weight`. `items` has one row per `id`,
    with the number of `copies` it represents and any columns that `compare` reads. In cells where
    `skip_home_pairs` is true, home members are compared only with replicas.

    Returns one row per item and block pair in which it has matches: its `cell` and `id`, the `root` of
    its local connected component, and `n_links`, the total `copies` of the items it matches in that pair.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    is_home = F.col("is_home")
    n_home = F.col("n_home")
    n_guest = F.col("n_guest")
    block_counts = members.groupBy("cell").agg(
        count_blocks(is_home).alias("n_home"), count_blocks(~is_home).alias("n_guest")
    )
    id_hash = F.xxhash64("id", F.lit("block"))
    first_partner = (
        F.lit(0)
        if skip_home_pairs is None
        else F.when(is_home & skip_home_pairs, n_home).otherwise(0)
    )
    block_assignments = salted_join(
        members, block_counts, ["cell"], spread_by="id"
    ).select(
        "cell",
        "id",
        F.when(is_home, F.pmod(id_hash, n_home))
        .otherwise(n_home + F.pmod(id_hash, n_guest))
        .alias("block"),
        first_partner.alias("first_partner"),
        (F.when(is_home, n_home + n_guest).otherwise(n_home) - 1).alias("last_partner"),
    )
    block_pair_items = (
        block_assignments.where("first_partner <= last_partner")
        .join(items, "id")
        .withColumn("partner", F.explode(F.sequence("first_partner", "last_partner")))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .select("cell", "left", "right", "block", *items.columns)
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        return _link_blocks(table, compare)

    schema = f"cell {members.schema['cell'].dataType.simpleString()}, id long, root long, n_links long"
    return block_pair_items.groupBy("cell", "left", "right").applyInArrow(
        compare_blocks, schema
    )


def _link_blocks(table: pa.Table, compare: Compare) -> pa.Table:
    table = table.sort_by([("block", "ascending"), ("id", "ascending")])
    is_same_block = table["left"][0] == table["right"][0]
    n_left = np.count_nonzero(table["block"].to_numpy() == table["left"][0].as_py())
    left = slice(0, n_left)
    right = slice(0 if is_same_block else n_left, len(table))

    matches = compare(table, left, right)
    src, dst = np.nonzero(np.triu(matches, 1) if is_same_block else matches)
    dst = dst + right.start
    copies = table["copies"].to_numpy().astype(np.int64)
    n_links = np.zeros(len(table), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = table["id"].take(local_roots(src, dst, len(table)))
    return pa.table(
        {"cell": table["cell"], "id": table["id"], "root": roots, "n_links": n_links}
    ).filter(n_links > 0)
