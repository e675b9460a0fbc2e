"""An exact Jaccard self-join on word shingles, by partitioning the universe (Deng et al., VLDB 2015).

Two similar sets differ in at most H shingles. Shingles are hashed into segments, and an inverted index
stores each set's subset in every segment, along with its one-deletion variants. An exact lookup of a
subset proves at least one difference from every set it does not return; also probing the one-deletion
neighbourhoods proves two. By the pigeonhole principle, any lookups that prove H + 1 differences
find all similar sets, so each set uses those with the shortest posting lists.

1. Drop exact duplicates. A set with more than H unique subsets cannot match any other set, which
   prunes most of a corpus before any neighbourhood is indexed.
2. Index the remaining sets and select their lookups by cost. Prune sets whose lookups return nothing.
3. Verify candidates against their text. To avoid enumerating every pair in a large near-duplicate
   cluster, sets that share postings are grouped into one cell, and lookups return cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.cells import link_cells
from starmart.llm.columns import text_or_empty, wrap
from starmart.llm.components import connected_components
from starmart.llm.shingles import (
    Segments,
    ShingleSets,
    Subsets,
    UniversePartition,
    primary_band,
)
from starmart.llm.shuffles import salted_join, settle
from starmart.llm.workers import lengths_to_offsets, prepare_workers, slice_batches

BLOCK_BYTES = 1 << 20

# Minimum size counted for each text, which bounds the number of texts per block.
_MIN_TEXT_BYTES = 1024
# Small enough for the working arrays to stay in the CPU cache.
_SLICE_BYTES = 1 << 19
_ENTRIES_PER_GROUP = 20_000

_HOLDER = ["id", "size", "band", "spare"]
_ENTRIES = "id long, size long, band long, spare long, segment long, n_steps long, signature long, is_whole boolean"
_POSTINGS = (
    "id long, size long, list long, is_whole boolean, first_holder long, "
    "n_steps long, finds_equal boolean, finds_near boolean"
)


def link_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with its set size, `n_shingles`, and `component_id`, the smallest id in its cluster.

    A document's shingle set contains its distinct n-grams of `width` words, with A-Z lowercased; a
    shorter document forms a single shingle. Two documents are linked if the Jaccard similarity of their
    sets is at least `threshold`. A task verifies two blocks of about `block_bytes` of text at a time.

    A null text, or one without words, has an empty set and matches nothing. Rows with a null id are
    dropped. Rows with the same id are treated as one document, using the text with the smallest
    SHA-256. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    prepare_workers(docs.sparkSession)
    shingler = _Shingler(
        width, UniversePartition(Fraction(threshold).limit_denominator(10_000))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    ).dropna()

    profiles = settle(_profile(texts, shingler))
    canonical_ids = (
        profiles.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"))
    )
    candidates = _with_texts(
        settle(
            _find_candidates(
                texts, profiles.join(canonical_ids, "id", "left_semi"), shingler
            )
        ),
        texts,
    )
    postings = settle(_shared_postings(candidates, shingler))
    edges = _verify(postings, candidates, shingler, block_bytes)

    components = canonical_ids.join(connected_components(edges), "id", "left")
    components = components.select(
        "digest", F.coalesce("component_id", "id").alias("component_id")
    )
    return salted_join(
        profiles, components, ["digest"], spread_by="id", how="left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per `link_documents` component, the one with the smallest id, preserving the input schema."""
    canonical_ids = (
        link_documents(docs, width, threshold, block_bytes)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    wrapped = wrap(
        docs, F.col("doc_id").cast("long"), _digest(text_or_empty()).alias("digest")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    return (
        wrapped.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("number", row_number)
        .where("number = 1")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Shingler:
    """Arrow batch operations that shingle the document text."""

    width: int
    partition: UniversePartition

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            sizes = ShingleSets(batch["text"], self.width).sizes
            placements = self.partition.place(sizes)
            bands = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(placements.owner, minlength=len(batch))),
                pa.StructArray.from_arrays(
                    [placements.band, placements.reach], ["band", "reach"]
                ),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": batch["digest"],
                    "size": sizes,
                    "bands": bands,
                }
            )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            segments = Segments(ShingleSets(batch["text"], self.width), self.partition)
            placements = segments.placements
            subsets = segments.whole()
            owners = pa.record_batch(
                {"id": batch["id"].take(placements.owner), "band": placements.band}
            )
            yield owners.take(subsets.placement).append_column(
                "signature", pa.array(subsets.signature)
            )

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's index entries, including a band-wide fallback whose signature is the band number.

        The fallback is probed only by very small sets whose hashed segments cannot prove enough differences.
        """
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            sets = ShingleSets(batch["text"], self.width)
            segments = Segments(sets, self.partition)
            (owner_idx, band, _), skip_budget = segments.placements, segments.spare()
            owners = pa.record_batch(
                [batch["id"].take(owner_idx), sets.sizes[owner_idx], band, skip_budget],
                _HOLDER,
            )
            fallback = Subsets(
                np.arange(len(band)),
                np.full_like(band, -1),
                np.where(skip_budget < 0, 1, 0),
                band,
            )
            for subsets, is_whole in (
                (segments.whole(), True),
                (segments.one_deleted(), False),
                (fallback, True),
            ):
                placement, *subset_columns = subsets
                columns = [
                    *owners.take(placement).columns,
                    *subset_columns,
                    pa.repeat(is_whole, len(placement)),
                ]
                yield pa.record_batch(
                    columns, [*_HOLDER, *Subsets._fields[1:], "is_whole"]
                )

    def compare(self, rows: pa.Table, left: slice, right: slice) -> np.ndarray:
        sets = ShingleSets(rows["text"].combine_chunks(), self.width)
        intersection = sets.overlaps(left, right)
        union = sets.sizes[left, None] + sets.sizes[None, right] - intersection
        return (
            intersection * self.partition.threshold.denominator
            >= union * self.partition.threshold.numerator
        )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _profile(texts: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return each id's text `digest`, shingle set `size`, `bands` and row count."""
    row_profiles = texts.withColumn("digest", _digest(F.col("text"))).mapInArrow(
        shingler.measure,
        "id long, digest binary, size long, bands array<struct<band: long, reach: long>>",
    )
    first_by_digest = F.min(F.struct("digest", "size", "bands"))
    by_id = row_profiles.groupBy("id").agg(
        first_by_digest.alias("first"), F.count("*").alias("n_rows")
    )
    return by_id.select("id", "first.*", "n_rows")


def _find_candidates(
    texts: DataFrame, profiles: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Return the id and digest of profiles with too few unique subsets in some band to rule out a match.

    Ids with multiple rows are always kept, because their counts may combine different texts.
    """
    subsets = texts.mapInArrow(shingler.sign, "id long, band long, signature long")
    signature_stats = subsets.groupBy("signature").agg(
        F.count("*").alias("n_holders"),
        F.min("id").alias("id"),
        F.min("band").alias("band"),
    )
    unique_counts = (
        signature_stats.where("n_holders = 1")
        .groupBy("id", "band")
        .agg(F.count("*").alias("n_own"))
    )
    placements = profiles.select("id", "digest", "n_rows", F.inline("bands")).join(
        unique_counts, ["id", "band"], "left"
    )
    return (
        placements.where("coalesce(n_own, 0) <= reach OR n_rows > 1")
        .select("id", "digest")
        .distinct()
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    matching = texts.join(candidates, "id").where(
        _digest(F.col("text")) <= F.col("digest")
    )
    return settle(matching.dropDuplicates(["id"]).select("id", "text"))


def _shared_postings(candidates: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return the index entries that match another entry, flagged with the lookups selected for their sets.

    Near-duplicates share hundreds of signatures. Signatures with identical posting lists are merged
    into one `list`, keyed by a fingerprint of its members.
    """
    entries = candidates.mapInArrow(shingler.index, _ENTRIES)
    signature_stats = entries.groupBy("signature").agg(
        F.count("*").alias("count"),
        F.count_if("is_whole").alias("n_whole"),
        F.min("id").alias("first_holder"),
        F.bit_xor(F.xxhash64("id", "is_whole")).alias("list"),
    )
    shared_signatures = settle(signature_stats.where("n_whole > 0 AND count > 1"))
    n_groups = (
        shared_signatures.agg(F.sum("count")).first()[0] or 0
    ) // _ENTRIES_PER_GROUP + 1
    matching = salted_join(
        entries,
        shared_signatures,
        ["signature"],
        spread_by="id",
        counts=shared_signatures,
    ).drop("signature")
    return matching.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_groups))).applyInArrow(
        _select_lookups, _POSTINGS
    )


def _select_lookups(entries: pa.Table) -> pa.Table:
    """Select the cheapest sufficient lookups per set and band. `entries` must hold all shared entries of each set.

    A segment's first step finds exact matches, and its second finds subsets that differ by one shingle.
    Steps without matches are free and have no entry here, so a set uses its `spare` budget to skip the
    most expensive steps. If it can skip them all, it has no match in the band and is pruned from it.
    """
    entries = entries.sort_by(
        [(name, "ascending") for name in ("id", "band", "segment")]
    )
    columns = {name: entries[name].to_numpy() for name in entries.column_names}
    is_whole = columns["is_whole"]
    n_whole = columns["n_whole"]
    n_deleted = columns["count"] - columns["n_whole"]
    exact_matches = (columns["n_steps"] > 0) * is_whole * (n_whole - 1)
    near_matches = (columns["n_steps"] > 1) * np.where(is_whole, n_deleted, n_whole)

    is_placement_start = _is_run_start(columns["id"]) | _is_run_start(columns["band"])
    starts = np.flatnonzero(is_placement_start | _is_run_start(columns["segment"]))
    exact_cost = np.add.reduceat(exact_matches, starts)
    near_cost = np.add.reduceat(near_matches, starts)
    # A near lookup only counts together with the exact lookup. If it is cheaper, both get their
    # mean cost. The near lookup is ordered first so that it is skipped first on a tie.
    adjustment = (
        (columns["n_steps"][starts] > 1) * np.maximum(exact_cost - near_cost, 0) / 2
    )
    cost = np.column_stack([near_cost + adjustment, exact_cost - adjustment]).ravel()
    placement = np.cumsum(is_placement_start)
    step_placement = np.repeat(placement[starts], 2)
    rank = np.argsort(np.lexsort((-cost, step_placement))) - np.searchsorted(
        step_placement, step_placement
    )
    is_selected = rank.reshape(-1, 2) >= columns["spare"][starts, None]
    use_near, use_exact = np.repeat(
        is_selected, np.diff(starts, append=len(entries)), axis=0
    ).T

    finds_equal = use_exact & (exact_matches > 0)
    finds_near = use_near & (near_matches > 0)
    # Each pair is found by its larger set, in that set's primary band.
    is_primary = primary_band(columns["size"]) == columns["band"]
    flagged = pa.table(
        columns
        | {
            "finds_equal": finds_equal & is_primary,
            "finds_near": finds_near & is_primary,
        }
    )
    remaining = flagged.filter(np.isin(placement, placement[finds_equal | finds_near]))
    keys = ["id", "size", "list", "is_whole", "first_holder"]
    aggs = {"n_steps": "sum", "finds_equal": "any", "finds_near": "any"}
    return (
        remaining.group_by(keys, use_threads=False)
        .aggregate(list(aggs.items()))
        .rename_columns([*keys, *aggs])
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _verify(
    postings: DataFrame, candidates: DataFrame, shingler: _Shingler, block_bytes: int
) -> DataFrame:
    """Verify the candidates and return edges with the same connected components as all their similar pairs.

    Each set is assigned to the cell of its *hub*, the set that comes first in most of its posting lists.
    In a cell that spans several blocks, members are first compared with the hub only. Those that match
    are already connected, so they form a *core* cell whose internal comparisons are skipped.
    """
    items = candidates.withColumn("copies", F.lit(1))
    weights = candidates.select(
        "id", F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)).alias("weight")
    )
    hub_ranks = postings.groupBy("id", "first_holder").agg(
        (-F.sum("n_steps")).alias("rank")
    )
    hubs = hub_ranks.groupBy("id").agg(
        F.min(F.struct("rank", "first_holder"))["first_holder"].alias("hub")
    )
    hubs = settle(hubs.join(weights, "id"))

    hot_hubs = (
        hubs.groupBy("hub")
        .agg(F.sum("weight").alias("total"))
        .where(F.col("total") > block_bytes)
        .select("hub")
    )
    spokes = salted_join(
        hubs.where("id != hub"), hot_hubs, ["hub"], spread_by="id"
    ).withColumn("is_home", F.lit(False))
    hub_rows = hot_hubs.withColumns(
        {"id": F.col("hub"), "weight": F.lit(1), "is_home": F.lit(True)}
    )
    star_members = settle(spokes.unionByName(hub_rows).withColumnRenamed("hub", "cell"))
    core_edges = settle(
        link_cells(star_members, items, shingler.compare, block_bytes)
        .where("id != cell")
        .select("id", "cell")
    )

    cell = F.struct("hub", F.col("cell").isNotNull().alias("is_core"))
    home_cells = hubs.join(core_edges, "id", "left").select(
        "id", cell.alias("cell"), "weight", F.lit(True).alias("is_home")
    )
    members = settle(
        home_cells.unionByName(
            _replicate_to_cells(settle(postings.join(home_cells, "id")))
        )
    )
    remaining_edges = link_cells(
        members,
        items,
        shingler.compare,
        block_bytes,
        skip_home_pairs=F.col("cell.is_core"),
    )
    return core_edges.toDF("id", "root").unionByName(
        remaining_edges.select("id", "root")
    )


def _replicate_to_cells(postings: DataFrame) -> DataFrame:
    """Replicate each set to every other cell where its lookups find a set with a smaller (size, id)."""
    sort_key = F.struct("size", "id")
    is_whole = F.col("is_whole")
    cell_index = postings.groupBy("list", "is_whole", "cell").agg(
        F.min(sort_key).alias("smallest")
    )
    targets = F.array_compact(
        F.array(
            F.when(F.col("finds_equal"), is_whole),
            F.when(F.col("finds_near"), ~is_whole),
        )
    )
    lookups = postings.withColumnRenamed("cell", "home").withColumn(
        "is_whole", F.explode(targets)
    )
    matches = salted_join(lookups, cell_index, ["list", "is_whole"], spread_by="id")
    replicas = matches.where(
        (F.col("cell") != F.col("home")) & (F.col("smallest") < sort_key)
    )
    return replicas.select(
        "id", "cell", "weight", F.lit(False).alias("is_home")
    ).distinct()
