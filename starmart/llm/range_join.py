"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the *radius*.
Pivots sampled from each label partition its vectors into Voronoi cells. By the triangle inequality, a
vector can have a match in another cell only if it is within the radius of the boundary between the two,
so it is replicated there only in that case. The cells are joined independently.

Pruning efficiency depends on the data. Vectors spread uniformly in high dimensions lie near most
boundaries, and any exact method must then perform a fixed fraction of all comparisons within a label.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.cells import link_cells
from starmart.llm.components import connected_components
from starmart.llm.shuffles import salted_join, settle
from starmart.llm.workers import prepare_workers

MAX_PIVOTS = 1024
BLOCK_VECTORS = 1024

# Approximate number of vectors that a task assigns to cells per replica of their pivots.
_ROUTED_TOGETHER = 2048
# Cosine-derived distances can be off by sqrt(rounding error), so boundaries are widened by more than that.
_TOLERANCE = 1e-6


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    max_pivots: int = MAX_PIVOTS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (smallest reachable id) and `kept` (true for that id).

    Two rows are linked if they share a `label` and their `embedding`s have a double-precision cosine
    similarity of at least `threshold`. A label with n distinct vectors gets about sqrt(n) / 4 pivots,
    capped at `max_pivots`. Each task compares two blocks of about `block_vectors` vectors, regardless
    of cell size. Neither setting affects the result.

    A row has no links if its label is null or its vector is null, empty, all zeros or has a null or
    non-finite component. Vectors of different lengths are never linked. Rows with a null id are
    dropped, and rows sharing an id are deduplicated using a content digest as the tie-breaker. Other
    columns are ignored.
    """
    if not -1 <= threshold <= 1 or max_pivots < 1 or block_vectors < 1:
        raise ValueError(
            "threshold must lie between -1 and 1, and max_pivots and block_vectors be positive"
        )
    prepare_workers(embeddings.sparkSession)
    rows = settle(_deduplicate_by_id(embeddings))
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    distinct = by_digest.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    points = settle(rows.join(distinct.drop("digest"), "id"))

    cell_members = settle(
        _partition_by_pivot(points, math.sqrt(2 - 2 * threshold), max_pivots)
    )
    vectors = points.select("id", "copies", "vector")
    links = settle(
        link_cells(
            cell_members, vectors, partial(_compare, threshold=threshold), block_vectors
        )
    )

    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    digest_results = (
        points.join(degrees, "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return salted_join(
        rows, digest_results, ["digest"], spread_by="id", how="left"
    ).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its `vector`, its blocking key `space`, and a `digest` of both (null if invalid)."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    rows = embeddings.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"),
        F.to_json(F.struct("label", F.size(vector).alias("length"))).alias("space"),
        vector.alias("vector"),
        F.when(
            is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", vector)), 256))
        ).alias("digest"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.asc_nulls_last("digest"))
    )
    return rows.withColumn("number", row_number).where("number = 1").drop("number")


def _partition_by_pivot(points: DataFrame, radius: float, max_pivots: int) -> DataFrame:
    """Assign each point to its nearest pivot's cell and replicate boundary points to neighbouring cells."""
    space_stats = points.groupBy("space").agg(
        F.count("*").alias("n_points"), F.min("id").alias("first_id")
    )
    space_stats = space_stats.withColumn(
        "n_chunks", F.ceil(F.col("n_points") / _ROUTED_TOGETHER)
    )
    with_stats = salted_join(
        points.select("id", "space", "vector"), space_stats, ["space"], spread_by="id"
    )

    n_pivots = F.least(F.sqrt("n_points") / 4, F.lit(max_pivots))
    is_sampled = F.pmod(F.xxhash64("id", F.lit("pivot")), F.col("n_points")) < n_pivots
    sampled = with_stats.where(is_sampled | (F.col("id") == F.col("first_id")))
    row_number = F.row_number().over(Window.partitionBy("space").orderBy("id"))
    pivots = sampled.withColumn("number", row_number).where(
        F.col("number") <= max_pivots
    )
    pivots = settle(pivots.select("space", "n_chunks", "id", "vector"))

    chunk_id = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    chunks = with_stats.select(
        "space",
        F.pmod(F.xxhash64("id"), F.col("n_chunks")).alias("chunk"),
        "id",
        "vector",
    )
    replicated_pivots = pivots.select("space", chunk_id.alias("chunk"), "id", "vector")

    def assign_chunk(chunk: pa.Table, chunk_pivots: pa.Table) -> pa.Table:
        return _assign_cells(chunk, chunk_pivots.sort_by("id"), radius)

    cogrouped = chunks.groupBy("space", "chunk").cogroup(
        replicated_pivots.groupBy("space", "chunk")
    )
    return cogrouped.applyInArrow(
        assign_chunk, "id long, cell long, is_home boolean"
    ).withColumn("weight", F.lit(1))


def _assign_cells(points: pa.Table, pivots: pa.Table, radius: float) -> pa.Table:
    centres = _unit_vectors(pivots)
    distance = _distances(_unit_vectors(points).reshape(-1, centres.shape[1]), centres)
    home = distance.argmin(axis=1)[:, None]
    target = np.arange(len(centres))[None, :]
    min_distance = np.take_along_axis(distance, home, axis=1)

    # If x matches y in pivot p's cell, y is no closer to x's pivot h than to p, so d(x, p) <= d(x, h) + 2 d(x, y).
    near_boundary = distance - min_distance <= 2 * radius + _TOLERANCE
    # In Euclidean space the boundary is a hyperplane, and the distance to it gives a tighter bound.
    near_boundary &= (
        distance**2 - min_distance**2
        <= 2 * radius * _distances(centres, centres)[home[:, 0]] + _TOLERANCE
    )
    # Replicate in only one direction between two cells, so each pair is found once. Parity balances the load.
    can_replicate = (home < target) == ((home + target) % 2 == 1)
    point_idx, cell_idx = np.nonzero((home == target) | (near_boundary & can_replicate))
    is_home = home[point_idx, 0] == cell_idx
    return pa.table(
        {
            "id": points["id"].take(point_idx),
            "cell": pivots["id"].take(cell_idx),
            "is_home": is_home,
        }
    )


def _compare(rows: pa.Table, left: slice, right: slice, threshold: float) -> np.ndarray:
    vectors = _unit_vectors(rows)
    return vectors[left] @ vectors[right].T >= threshold


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    """L2-normalise the vectors, first scaling by the largest absolute component to avoid overflow and underflow."""
    if not len(rows):
        return np.empty((0, 0))
    vectors = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(unit_vectors: np.ndarray, other_unit_vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ other_unit_vectors.T), 0))
