"""Test the embedding range join against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm import range_join
from starmart.llm.range_join import link_embeddings
from tests.helpers import collect_rows
from tests.llm.corpus import reference_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def every_pair(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows), strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    edges = ids[np.argwhere(np.triu(adjacency, 1))].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (node, degrees[node], root, node == root)
        for node, root in reference_components(ids.tolist(), edges).items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.995), (5, 0.98), (64, 0.98)]
)
def test_degrees_and_components_match_brute_force(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    background = rng.normal(size=(900, dimensions))
    cluster = background[0] + rng.normal(size=(400, dimensions)) * 0.14
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, background[:50] * 3, np.tile(cluster[0], (100, 1))]
        )
    )
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors.tolist())]
    linked = link_embeddings(
        spark.createDataFrame(rows, SCHEMA), threshold, block_vectors=100
    )
    assert collect_rows(linked) == every_pair(rows, threshold)


def test_only_vectors_near_cell_boundaries_are_replicated(spark, monkeypatch):
    cell_members = []
    link_cells = range_join.link_cells

    def link_cells_spy(members, *args):
        cell_members.extend(members.collect())
        return link_cells(members, *args)

    monkeypatch.setattr(range_join, "link_cells", link_cells_spy)
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(
            np.random.default_rng(1).normal(size=(4_000, 3)).tolist()
        )
    ]
    link_embeddings(spark.createDataFrame(rows, SCHEMA), 0.9999)
    assert len({member.cell for member in cell_members}) > 5
    assert 4_000 < len(cell_members) < 4_400


def test_handles_edge_case_rows_and_clashing_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10 + 2 * i + copy, vector, 0)
        for i, vector in enumerate(invalid_vectors)
        for copy in range(2)
    ]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e298], 0),
        (3, [1e-300, 0.0], 0),
    ]
    rows += [(None, [1.0, 0.0], 0)]
    rows += [
        (4, [1.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 0),
    ]
    embeddings = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "vector", "space"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, *range(10, 22))]
    assert collect_rows(link_embeddings(embeddings)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]
    assert link_embeddings(embeddings.limit(0)).collect() == []
