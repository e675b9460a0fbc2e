"""Skew-resistant wide transformations for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 500
MAX_HOT_KEYS = 100_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its upstream shuffle files.

    A multi-phase job then only needs enough executor disk for its largest phase, rather than all
    phases combined, and losing an executor recomputes at most one phase.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def number_hot_rows(df: DataFrame, key: str) -> DataFrame:
    """Add `serial`: a unique id for rows with a hot `key` (null can be a hot key), and null for other rows.

    Hashing both columns distributes even exact duplicate rows, and equals the hash of the key alone
    when `serial` is null. Numbered rows are materialized so the ids are stable across task retries.
    """
    hot_keys = _top_hot_keys(df.groupBy(key).count(), [key]).select(
        F.struct(key).alias("hot_key")
    )
    if hot_keys.isEmpty():
        return df.withColumn("serial", F.lit(None).cast("long"))
    flagged = df.join(F.broadcast(hot_keys), F.struct(key) == F.col("hot_key"), "left")
    serial = F.when(F.col("hot_key").isNotNull(), F.monotonically_increasing_id())
    return settle(flagged.select(*df.columns, serial.alias("serial")))


def with_position(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount: Column | None = None,
) -> DataFrame:
    """Add `position`: the count of preceding rows, or their total `amount`, within each non-null `group_col`.

    The first of `order_cols` must be a 64-bit hash. Its leading bits split each group into even slices
    that are numbered independently; only the per-slice totals are processed in a single task.
    """
    amount = F.lit(1) if amount is None else amount
    prefix_bits = (8 * shuffle_partitions(df)).bit_length()
    sliced = df.withColumn("slice", F.shiftright(order_cols[0], 64 - prefix_bits))
    totals = sliced.groupBy(group_col, "slice").agg(F.sum(amount).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(group_col).orderBy("slice"))
    slice_offsets = totals.select(
        group_col, "slice", (running_total - F.col("total")).alias("position")
    )
    window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("position") + F.sum(amount).over(window) - amount
    return (
        sliced.join(slice_offsets, [group_col, "slice"])
        .withColumn("position", position)
        .drop("slice")
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each `left` row to exactly one `right` row. Both sides must have the same row count per key.

    This lets multi-shuffle work run on a narrow `right` while the wide `left` is shuffled only once.
    Unlike a regular join, duplicate keys do not fan out and keys are compared null-safely.
    """
    right_values = F.struct(*[name for name in right.columns if name not in join_keys])
    combined = left.unionByName(
        right.select(*join_keys, right_values.alias("partner")),
        allowMissingColumns=True,
    )
    combined = combined.withColumn("is_row", F.isnull("partner")).repartition(
        *join_keys
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys, "is_row").orderBy("partner")
    )
    matched_values = F.lag("partner").over(
        Window.partitionBy(*join_keys).orderBy("number", "is_row")
    )
    paired = combined.withColumn("number", row_number).withColumn(
        "partner", matched_values
    )
    return paired.where("is_row").select(*left.columns, "partner.*")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `left` to a `right` of any size by salting hot keys. `how` is "inner" or "left".

    Left rows with a hot key are salted by a hash of `spread_by`, and matching right rows are replicated to
    each salt bucket. Only the top `MAX_HOT_KEYS` keys are broadcast, so any key past that limit holds under
    `1 / MAX_HOT_KEYS` of the rows. Pass the per-key `count` of left rows in `counts` if already computed.
    """
    join_keys = list(join_keys)
    counts = left.groupBy(*join_keys).count() if counts is None else counts
    n_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT_BUCKET),
        F.lit(4 * shuffle_partitions(left)),
    )
    hot_keys = F.broadcast(
        _top_hot_keys(counts, join_keys).select(
            F.struct(*join_keys).alias("hot_key"), n_buckets.alias("n_hands")
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("hot_key", F.struct(*join_keys))
            .join(hot_keys, "hot_key", "left")
            .fillna(1, "n_hands")
        )

    salted = with_bucket_count(left).select(
        *left.columns, F.pmod(F.xxhash64(spread_by), "n_hands").alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_hands") - 1))
    replicated = with_bucket_count(right).select(
        *right.columns, all_salts.alias("salt")
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def _top_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        counts.where(F.col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
