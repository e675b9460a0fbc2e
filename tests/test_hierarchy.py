from collections import defaultdict
from random import Random

import pytest

from starmart.operators.hierarchy import descendant_totals, find_roots
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a child-to-parent mapping with randomized node IDs.

    Covers a deep chain, a high-fan-out node, a missing parent, and cycles of length 1, 2, 16 and 37,
    some with subtrees attached.
    """
    edges = (
        {n: n - 1 for n in range(1, 130)}
        | {0: None, 130: 999}
        | dict.fromkeys(range(131, 230), 64)
    )
    for start_id, cycle_length in (230, 1), (231, 2), (233, 16), (249, 37):
        edges |= {
            start_id + n: start_id + (n + 1) % cycle_length for n in range(cycle_length)
        }
    rng = Random(8)
    edges |= {n: rng.randrange(231, n) for n in range(286, 320)}
    id_map = {None: None, 999: 999} | dict(
        zip(edges, rng.sample(range(len(edges)), len(edges)), strict=True)
    )
    return {id_map[node]: id_map[parent] for node, parent in edges.items()}


@pytest.fixture(scope="module")
def nodes(spark, parents):
    return spark.createDataFrame(parents.items(), "id long, parent long")


def get_ancestors(parents, node) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path[1:]


def test_find_roots_matches_brute_force_traversal(nodes, parents):
    expected = []
    for node in parents:
        path = [node, *get_ancestors(parents, node)]
        has_cycle = parents[path[-1]] in parents
        expected.append(
            (node, None, None, True)
            if has_cycle
            else (node, path[-1], len(path) - 1, False)
        )
    assert_rows_equal(find_roots(nodes, "id", "parent"), expected)


def test_descendant_totals_match_brute_force_traversal(spark, nodes, parents):
    weights = {node: (node - 100) * 10**14 for node in parents if node % 3}
    descendants_by_node = defaultdict(list)
    for node in parents:
        for ancestor in get_ancestors(parents, node):
            descendants_by_node[ancestor].append(node)
    expected = [
        (
            node,
            sum(parents[n] == node for n in descendants),
            len(descendants),
            sum(weights.get(n, 0) for n in descendants),
        )
        for node, descendants in descendants_by_node.items()
    ]
    weights_df = spark.createDataFrame(weights.items(), "id long, weight long")
    assert_rows_equal(descendant_totals(nodes, "id", "parent", weights_df), expected)
