"""Mix sources to target weights with a proportionate-fair (Pfair) schedule.

Each source is shuffled and split into blocks, and one block is scheduled per slot. Block `k` of a
source with weight `w` is released at slot `floor(k / w)` and must be scheduled before its deadline,
`ceil((k + 1) / w)`. Every slot goes to the released block with the earliest deadline. After any
`t` slots, a source's block count therefore differs from `w * t` by less than one.

The schedule's period is the weights' common denominator. Spark computes only the part of the period
that the documents need and joins their blocks to it, using only built-in functions. Scheduling uses
three values per document, so the text is shuffled just once, to join it to its slot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import pfair
from starmart.llm.columns import nested_literal, integer_divide, unwrap, wrap
from starmart.llm.shuffles import (
    ROWS_PER_SALT_BUCKET,
    number_hot_rows,
    join_one_to_one,
    salted_join,
    settle,
    with_position,
)

# Key for the weight shared by all unlisted sources and documents with a null source.
OTHERS = None

# Shares are limited to 15 decimal places, the precision of a float.
_MAX_SHARE_RESOLUTION = 10**15

Weights = Mapping[str | None, float | Fraction]


@dataclass(frozen=True)
class Quotas:
    """Weights for any number of sources, stored as a `table` of `source`, document `count`, `quota` and `lane`.

    Lanes are ordered by count, then by source name. Documents with a null source count as one source.
    """

    table: DataFrame
    lanes: pfair.Lanes

    @property
    def total(self) -> int:
        """The number of slots after which every source has contributed exactly its quota."""
        return self.lanes.period


def interleave(
    docs: DataFrame,
    weights: Weights | Quotas,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's source `weight` and `block`, and that block's `release`, `deadline` and `slot`.

    `weights` are keyed by the `source` column and need not sum to 1; `weight` is the normalized value.
    A block holds `block_size` documents, or that many units of `size`, such as a token count; a document
    then belongs to the block in which it starts. Deadline ties are broken by source order in `weights`.
    An exhausted source leaves its later slots empty. Empty slots in the first period are still computed,
    so give a large source with a tiny weight a round share, or use `take_mix`.

    Every row is returned once, with nulls if its source has no weight. A null or negative size counts
    as 0. Rows with the same or a null id are adjacent in no particular order, unless the id is a
    hot key, in which case its rows are shuffled in among the others.
    """
    return unwrap(
        _schedule(docs, weights, block_size, size, seed),
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
    )


def take_mix(
    docs: DataFrame,
    weights: Weights | Quotas,
    n_slots: int,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that `interleave` assigns to the first `n_slots`, in order, preserving the input schema."""
    scheduled = _schedule(docs, weights, block_size, size, seed, n_slots)
    return (
        scheduled.where(F.col("slot") < n_slots)
        .orderBy("slot", "position")
        .select("row.*")
    )


def balance_sources(docs: DataFrame, fraction: float) -> Quotas:
    """Compute per-source document quotas for the most balanced mix of `fraction` of the corpus.

    Small sources are used in full and large ones split the remainder evenly, so no document is repeated.
    Pass the result as `weights` and its `total` as `n_slots`.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    sources, histogram = _count_sources(docs)
    budget = math.ceil(fraction * sum(size * n for size, n in histogram))
    n_sources_left = sum(n for _, n in histogram)
    bands = []
    for size, n in histogram:
        if size * n_sources_left > budget:
            base_quota, remainder = divmod(budget, n_sources_left)
            bands += [
                (base_quota + 1, remainder),
                (base_quota, n_sources_left - remainder),
            ]
            break
        bands.append((size, n))
        budget = budget - size * n
        n_sources_left = n_sources_left - n
    return _assign_quotas(sources, bands)


def even_quotas(docs: DataFrame, fraction: float) -> dict[str | None, int]:
    """Collect the quotas from `balance_sources` into a `weights` dict for inspection or manual adjustment."""
    return dict(
        balance_sources(docs, fraction)
        .table.orderBy("lane")
        .select("source", "quota")
        .collect()
    )


def cap_sources(docs: DataFrame, max_fraction: float) -> Quotas:
    """Compute quotas for the largest mix that weights sources by size, up to a cap.

    The cap is `max_fraction` of the corpus or the mean source size, whichever is larger. Sources within
    the cap are used in full, and larger ones are downsampled to it.
    """
    if not 0 < max_fraction <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    sources, histogram = _count_sources(docs)
    n_docs = sum(size * n for size, n in histogram)
    n_sources = sum(n for _, n in histogram)
    max_quota = math.ceil(
        n_docs * max(Fraction(str(max_fraction)), Fraction(1, n_sources or 1))
    )
    return _assign_quotas(sources, [(min(size, max_quota), n) for size, n in histogram])


def _count_sources(docs: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return each `source` with its `count` and `lane`, and an ascending histogram of (count, number of sources).

    `n` documents yield fewer than `sqrt(2 * n)` distinct counts, so the histogram stays small.
    """
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).count()
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = settle(
        counts.orderBy("count", F.asc_nulls_last("source")).withColumns(id_cols)
    )
    # `serial` only has gaps between partitions, so subtracting a per-partition offset numbers the sources in parallel.
    runs = ordered.groupBy("part", "count").agg(F.min("serial"), F.count("*")).collect()
    offsets, histogram, n_before = {}, {}, 0
    for partition_id, size, first_serial, n in sorted(runs):
        offsets[partition_id], histogram[size] = (
            first_serial - n_before,
            histogram.get(size, 0) + n,
        )
        n_before += n
    lane = (
        F.col("serial")
        - nested_literal(offsets, "map<string, long>")[F.col("part").cast("string")]
    )
    return ordered.select("source", "count", lane.alias("lane")), list(
        histogram.items()
    )


def _assign_quotas(sources: DataFrame, bands: Sequence[tuple[int, int]]) -> Quotas:
    """Assign quotas in lane order. `bands` holds (quota, number of sources) pairs; only the last quota may be 0."""
    bands = [(quota, n) for quota, n in bands if quota and n]
    lanes = pfair.Lanes([quota for quota, _ in bands], [n for _, n in bands])
    return Quotas(
        sources.withColumn(
            "quota", F.coalesce(lanes.share(lanes.band(F.col("lane"))), F.lit(0))
        ),
        lanes,
    )


def _to_integer_shares(weights: Sequence[float | Fraction]) -> list[int]:
    """Convert positive weights to the smallest integers with the same ratio, never rounding to 0."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        _MAX_SHARE_RESOLUTION,
    )
    return [max(1, round(weight / total * period)) for weight in exact_weights]


def _schedule(
    docs: DataFrame,
    weights: Weights | Quotas,
    block_size: int,
    size: Column | None,
    seed: int,
    n_slots: float = math.inf,
) -> DataFrame:
    """Return the wrapped rows with their blocks and slots. Slots at or beyond `n_slots` may be null."""
    if block_size < 1 or n_slots < 0:
        raise ValueError("block_size must be positive and n_slots not negative")
    keyed = wrap(
        docs,
        F.col("doc_id").cast("long").alias("key"),
        _origin(),
        (F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(0))).alias(
            "size"
        ),
    )
    shuffle_key = F.xxhash64("key", "serial", F.lit(seed))
    rows = number_hot_rows(keyed, "key").select(
        "row", shuffle_key.alias("draw"), "origin", "size"
    )
    entries = rows.drop("row")
    lane_entries, lanes = (
        _lanes_by_quota if isinstance(weights, Quotas) else _lanes_by_weight
    )(entries, weights)
    return join_one_to_one(
        rows,
        _assign_slots(lane_entries, lanes, block_size, n_slots).drop("lane", "share"),
        entries.columns,
    )


def _origin() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _lanes_by_quota(
    entries: DataFrame, quotas: Quotas
) -> tuple[DataFrame, pfair.Lanes]:
    """Add the `lane` and `share` of each entry's source. Without a positive quota they are -1 and null."""
    sources = quotas.table.select(
        _origin(), "count", "lane", F.col("quota").alias("share")
    )
    shares = sources.where("share > 0").drop("count")
    joined = salted_join(
        entries, shares, ["origin"], spread_by="draw", how="left", counts=sources
    )
    return settle(joined.fillna(-1, "lane")), quotas.lanes


def _lanes_by_weight(
    entries: DataFrame, weights: Weights
) -> tuple[DataFrame, pfair.Lanes]:
    """Add the `lane` and `share` of each entry's source. Without a positive weight they are -1 and null."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sources = [source for source, weight in weights.items() if weight > 0]
    shares = _to_integer_shares([weights[source] for source in sources])
    lane_by_source = dict.fromkeys(weights, -1) | {
        source: lane for lane, source in enumerate(sources)
    }
    default_lane = lane_by_source.pop(OTHERS, -1)
    lane = F.coalesce(
        F.try_element_at(
            nested_literal(lane_by_source, "map<string, int>"), F.col("origin.source")
        ),
        F.lit(default_lane),
    )
    bands = [(share, len(list(run))) for share, run in groupby(shares)]
    lanes = pfair.Lanes([share for share, _ in bands], [n for _, n in bands])
    lane_cols = {
        "lane": lane.cast("long"),
        "share": F.get(nested_literal(shares, "array<long>"), lane),
    }
    return entries.withColumns(lane_cols), lanes


def _assign_slots(
    entries: DataFrame, lanes: pfair.Lanes, block_size: int, n_slots: float
) -> DataFrame:
    """Sort each lane's entries by `draw`, split them into blocks, and join the blocks to the schedule."""
    share = F.col("share")
    block = integer_divide(F.col("position"), block_size)
    schedule, hot_turns = _build_turn_schedule(entries, lanes, block_size, n_slots)
    # Entries without a lane match no turn. Use `draw` as their join key to avoid skewing one task.
    turn = F.coalesce(block % share, "draw")
    blocks = with_position(entries, "lane", ["draw", "size"], F.col("size")).withColumn(
        "turn", turn
    )
    return salted_join(
        blocks,
        schedule,
        ["lane", "turn"],
        spread_by="draw",
        how="left",
        counts=hot_turns,
    ).select(
        *entries.columns,
        "position",
        F.try_divide(share, F.lit(lanes.period)).alias("weight"),
        F.when(share.isNotNull(), block).alias("block"),
        lanes.release(share, block).alias("release"),
        lanes.deadline(share, block).alias("deadline"),
        (integer_divide(block, share) * lanes.period + F.col("slot")).alias("slot"),
    )


def _build_turn_schedule(
    entries: DataFrame, lanes: pfair.Lanes, block_size: int, n_slots: float
) -> tuple[DataFrame, DataFrame]:
    """Return the `slot` of each required (`lane`, `turn`) in a period, and the hot turns with their mean row `count`."""
    share = F.col("share")
    n_turns = F.least(integer_divide(F.sum("size"), block_size) + 1, share)
    aggs = lanes.deadline(share, n_turns - 1).alias("deadline"), integer_divide(
        F.count("*"), n_turns
    ).alias("count")
    lane_stats = settle(entries.where("lane >= 0").groupBy("lane", "share").agg(*aggs))
    last_deadline = lane_stats.agg(F.max("deadline")).first()[0] or 0
    slots = pfair.schedule(entries.sparkSession, lanes, min(last_deadline, n_slots))
    schedule = settle(slots.withColumnRenamed("block", "turn"))
    return schedule, schedule.join(
        lane_stats.where(F.col("count") > ROWS_PER_SALT_BUCKET), "lane"
    )
