"""Parallel earliest-deadline-first (EDF) scheduling of blocks from weighted sources, using built-in functions.

The block assigned to a slot depends on all earlier slots, but only through the *backlog* of waiting
blocks, which holds at most one per source. The slots can therefore be partitioned into frames:

1. Schedule each frame independently, assuming an empty initial backlog.
2. Backlogged blocks fill a frame's idle slots, and any excess displaces the blocks with the latest
   deadlines (Dekel and Sahni, 1983). This rule merges two adjacent intervals, so a prefix scan
   computes the actual backlog at the start of each frame.
3. Reschedule each frame from that backlog, which gives the same result as a sequential run.

Adjacent sources of equal weight form a *band*. They share release times and deadlines, so they run
round-robin and only the number waiting needs to be tracked. A row holds one frame or a few numbers
per band, and the cost is O(slots * bands), regardless of the number of sources per band.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import nested_literal, let, integer_divide

FRAME_SLOTS = 256

# Number of intervals merged in each pass of the prefix scan.
_FAN_IN = 16
_FRAMES_PER_TASK = 4096

# The field order makes turns sort by priority: deadline first, then band.
_TURNS_TYPE = "array<struct<deadline: long, band: int, turn: long, release: long>>"
_OPEN_BLOCKS_TYPE = (
    "array<struct<deadline: long, band: int, early: long, waiting: long>>"
)


class Lanes:
    """Numbered sources (lanes), grouped into contiguous bands.

    Band `i` has `widths[i]` lanes, one by default. Each is allocated `shares[i]` of every `period`
    slots; shares must be positive. A band's turns go round-robin over its lanes, one block per turn.
    """

    def __init__(self, shares: Sequence[int], widths: Sequence[int] | None = None):
        self.shares = shares
        self.widths = widths or [1] * len(shares)
        self.period = sum(
            share * width for share, width in zip(self.shares, self.widths, strict=True)
        )

    def share(self, band: Column) -> Column:
        return F.get(nested_literal(self.shares, "array<long>"), band)

    def width(self, band: Column) -> Column:
        return F.get(nested_literal(self.widths, "array<long>"), band)

    def first_lane(self, band: Column) -> Column:
        return F.get(nested_literal([0, *accumulate(self.widths)], "array<long>"), band)

    def band(self, lane: Column) -> Column:
        """Return the lane's band. An index past the last lane maps to a band whose `share` is null."""
        return F.size(
            F.filter(
                nested_literal(list(accumulate(self.widths)), "array<long>"),
                lambda end: end <= lane,
            )
        )

    def release(self, share: Column, block: Column) -> Column:
        """Return the earliest eligible slot for a block of a lane with this share."""
        return integer_divide(_decimal_product(block, self.period), share)

    def deadline(self, share: Column, block: Column) -> Column:
        """Return the slot before which the block must be scheduled."""
        return _ceil_divide(_decimal_product(block + 1, self.period), share)

    def released_before(self, band: Column, slot: Column) -> Column:
        """Count the band's turns released before `slot`."""
        return _ceil_divide(
            _decimal_product(slot, self.share(band)), self.period
        ) * self.width(band)


def schedule(
    spark: SparkSession, lanes: Lanes, n_slots: int, frame_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Assign a `lane` and `block` to each `slot` below `n_slots`. `frame_slots` does not affect the result."""
    n_frames = (n_slots + frame_slots - 1) // frame_slots
    # Frames are compute-heavy but small in bytes, so Spark cannot size the partitions itself.
    n_tasks = max(
        min(n_frames, spark.sparkContext.defaultParallelism),
        n_frames // _FRAMES_PER_TASK + 1,
    )
    frames = spark.range(0, n_frames, 1, n_tasks).toDF("frame")
    start = F.col("frame") * frame_slots

    # Prefix scan: `past` summarises the preceding `stride` frames, and all preceding frames after the loop.
    previous = _summarize_interval(lanes, start - frame_slots, start)
    frames = frames.withColumn(
        "past", F.when(start > 0, previous).otherwise(_empty_interval_state())
    )
    stride = 1
    while stride < n_frames - 1:
        last_frame = F.least(
            F.col("frame") + (_FAN_IN - 1) * stride, F.lit(n_frames - 1)
        )
        exploded = frames.withColumn(
            "frame", F.explode(F.sequence("frame", last_frame, F.lit(stride)))
        )
        merged = F.aggregate(
            F.sort_array(F.collect_list("past")),
            _empty_interval_state(),
            _merge_interval_states,
        )
        frames = exploded.groupBy("frame").agg(merged.alias("past"))
        stride = stride * _FAN_IN

    scheduled = _simulate_slots(
        lanes, start, start + frame_slots, F.col("past.open.waiting")
    )["taken"]
    slots = frames.repartition(n_tasks, "frame").select(
        "frame", F.posexplode(scheduled).alias("place", "taken")
    )
    band = F.col("taken.band")
    turn = F.col("taken.turn")
    return slots.select(
        (start + F.col("place")).alias("slot"),
        (lanes.first_lane(band) + turn % lanes.width(band)).alias("lane"),
        integer_divide(turn, lanes.width(band)).alias("block"),
    ).where(f"slot < {n_slots}")


def _turn_struct(lanes: Lanes, band: Column, turn: Column) -> Column:
    share = lanes.share(band)
    block = integer_divide(turn, lanes.width(band))
    return _fields(
        deadline=lanes.deadline(share, block),
        band=band,
        turn=turn,
        release=lanes.release(share, block),
    )


def _simulate_slots(
    lanes: Lanes, start: Column, end: Column, backlog: Column
) -> Column:
    """Run EDF over [`start`, `end`). Return the turn `taken` per slot (null if idle) and each band's `next` turn."""

    def get_first_turn(band: Column) -> Column:
        return _turn_struct(
            lanes,
            band,
            lanes.released_before(band, start)
            - F.coalesce(F.get(backlog, band), F.lit(0)),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def advance_state(chosen: Column) -> Column:
            successor = _turn_struct(lanes, chosen["band"], chosen["turn"] + 1)
            heads = F.transform(
                state["next"],
                lambda head, i: F.when(i == chosen["band"], successor).otherwise(head),
            )
            return F.struct(
                heads.alias("next"),
                F.concat(state["taken"], F.array(chosen)).alias("taken"),
            )

        return let(
            F.array_min(F.filter(state["next"], lambda turn: turn["release"] <= slot)),
            advance_state,
        )

    first_turns = F.transform(
        nested_literal(list(range(len(lanes.shares))), "array<int>"), get_first_turn
    )
    initial_state = F.struct(
        first_turns.cast(_TURNS_TYPE).alias("next"),
        F.array().cast(_TURNS_TYPE).alias("taken"),
    )
    return F.aggregate(F.sequence(start, end - 1), initial_state, schedule_slot)


def _interval_state(end: Column, n_idle: Column, open_blocks: Column) -> Column:
    """Build the state carried forward from an interval ending at `end`: each band's last released block.

    `waiting` counts the lanes yet to schedule it; `early` counts those that did in this interval but could defer it.
    """
    return _fields(end=end, n_idle=n_idle, open=open_blocks)


def _summarize_interval(lanes: Lanes, start: Column, end: Column) -> Column:
    def build_open_block(head: Column) -> Column:
        band = head["band"]
        n_released = lanes.released_before(head["band"], end)
        deadline = _turn_struct(lanes, band, n_released - 1)["deadline"]
        n_scheduled = head["turn"] - F.greatest(
            lanes.released_before(band, start), n_released - lanes.width(band)
        )
        early = F.when(deadline > end, n_scheduled).otherwise(0)
        return _fields(
            deadline=deadline, band=band, early=early, waiting=n_released - head["turn"]
        )

    def summarize(run: Column) -> Column:
        return _interval_state(
            end,
            F.size(F.filter(run["taken"], F.isnull)),
            F.transform(run["next"], build_open_block),
        )

    return let(
        _simulate_slots(lanes, start, end, F.array().cast("array<long>")), summarize
    )


def _merge_interval_states(first: Column, second: Column) -> Column:
    """Merge two adjacent intervals. The backlog of `first` competes for the slots of `second`."""
    excess = (
        F.aggregate(first["open"]["waiting"], _long(0), lambda acc, n: acc + n)
        - second["n_idle"]
    )

    def carry_over(previous: Column, block: Column) -> Column:
        def get_open_count(field: str) -> Column:
            return F.when(
                previous["deadline"] > second["end"], previous[field]
            ).otherwise(0)

        n_competing = block["early"] + get_open_count("waiting")
        priority = _fields(deadline=block["deadline"], band=block["band"])
        return _fields(
            urgency=priority,
            rivals=n_competing,
            early=n_competing + get_open_count("early"),
            waiting=block["waiting"],
        )

    def advance_cutoff(cutoff: Column, block: Column) -> Column:
        next_cutoff = _fields(
            urgency=block["urgency"], excess=cutoff["excess"] - block["rivals"]
        )
        return F.when(cutoff["excess"] > 0, next_cutoff).otherwise(cutoff)

    def defer(block: Column, cutoff: Column) -> Column:
        """Defer all competing turns of lower priority than `cutoff`, and only the remaining excess at the cutoff."""
        priority = block["urgency"]
        n_competing = block["rivals"]
        n_deferred = F.when(priority > cutoff["urgency"], n_competing).when(
            priority == cutoff["urgency"], n_competing + cutoff["excess"]
        )
        early = block["early"] - n_deferred.otherwise(0)
        waiting = block["waiting"] + n_deferred.otherwise(0)
        return _fields(
            deadline=priority["deadline"],
            band=priority["band"],
            early=early,
            waiting=waiting,
        )

    def defer_excess(blocks: Column) -> Column:
        initial_cutoff = _fields(
            urgency=F.lit(None).cast("struct<deadline: long, band: int>"), excess=excess
        )
        final_cutoff = F.aggregate(
            F.sort_array(blocks, asc=False), initial_cutoff, advance_cutoff
        )
        return let(
            final_cutoff,
            lambda cutoff: F.transform(blocks, lambda block: defer(block, cutoff)),
        )

    open_blocks = let(
        F.zip_with(first["open"], second["open"], carry_over), defer_excess
    )
    return _interval_state(
        second["end"], first["n_idle"] + F.greatest(-excess, F.lit(0)), open_blocks
    )


def _empty_interval_state() -> Column:
    return _interval_state(_long(0), _long(0), F.array().cast(_OPEN_BLOCKS_TYPE))


def _fields(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _long(number: int) -> Column:
    return F.lit(number).cast("long")


def _decimal_product(number: Column, factor: Column | int) -> Column:
    """Multiply as decimals, since slots * shares overflows 64 bits on a billion-scale corpus."""
    return number.cast("decimal(19, 0)") * factor


def _ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    return integer_divide(dividend + divisor - 1, divisor)
