"""Joins that handle key skew on the left side."""

import warnings
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starmart.session import DEFAULT_SETTINGS, find_skew_join_blockers


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on `key`, preserving the column order of `df`. Use when the join key is not skewed."""
    aliases = {name: f"_lookup_{name}" for name in key}
    return _join(
        df,
        lookup_df,
        aliases,
        [(F.col(name), F.col(alias)) for name, alias in aliases.items()],
        how,
        match_nulls,
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join like `join_on` when `df` may have a hot key. Warn if session settings prevent skew join handling.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits a
    skewed key of `df` across tasks, but only if the join shares no shuffle with an upstream or downstream
    step, such as an aggregation on the same key. The keys are therefore compared as `least(k, k)` and
    `greatest(k, k)`, which preserves their values and forces separate shuffles. An inner join also
    compares the raw keys, so that a filter on the lookup key is still pushed down to the scan of `df`.
    """
    if blockers := find_skew_join_blockers(df.sparkSession):
        recommended = ", ".join(f"{name}={DEFAULT_SETTINGS[name]}" for name in blockers)
        warnings.warn(
            f"a hot key would be joined by a single task; set {recommended}",
            RuntimeWarning,
            stacklevel=2,
        )
    aliases = {name: f"_lookup_{name}" for name in key}
    key_pairs = [
        (F.least(name, name), F.greatest(alias, alias))
        for name, alias in aliases.items()
    ]
    if how == "inner":
        key_pairs += [(F.col(name), F.col(alias)) for name, alias in aliases.items()]
    return _join(df, lookup_df, aliases, key_pairs, how, match_nulls)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    num_partitions: int,
    hot_keys: DataFrame,
) -> DataFrame:
    """Run a salted left join over `num_partitions` roughly equal partitions, which downstream steps inherit.

    `hot_keys` is a small table of keys, each with its number of salt buckets in `hands`. Their lookup
    rows are replicated to every bucket. Null-key rows never match and are spread across partitions.
    """
    hot_keys = F.broadcast(hot_keys.select(key, F.col("hands").alias("_hands")))
    num_salts = F.coalesce("_hands", F.lit(1))
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
    row_salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()),
        F.nvl2(key, num_salts, F.lit(num_partitions)),
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))

    def salt_and_repartition(input_df: DataFrame, salt: Column) -> DataFrame:
        salted = join_on(input_df, hot_keys, [key]).select(
            *input_df.columns, salt.alias("_hand")
        )
        return salted.repartition(num_partitions, key, "_hand")

    return join_on(
        salt_and_repartition(df, row_salt),
        salt_and_repartition(lookup_df, all_salts),
        [key, "_hand"],
    ).drop("_hand")


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    aliases: dict[str, str],
    key_pairs: Sequence[tuple],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    condition = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, using null-safe equality.

    Use this to filter a large table before looking up a batch in it. Unlike a left join from the batch,
    this join can broadcast a small batch, so the table is scanned but not shuffled.
    """
    return lookup(df, other.select(*key).distinct(), key, "left_semi", match_nulls=True)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    date_col: str,
    start_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key that starts on or before its `date_col`.

    `versions` must have at most one row per key and start date. Rows with a null key, a null date or
    no version in effect yet are kept, with null version columns.

    Joining on the key and then filtering by date would produce a cross product of rows and versions per
    key. Instead, each distinct key and date is resolved once and the results are joined back.
    This reads `df` twice, so materialize it first if it is expensive to compute.
    """
    key_dates = df.select(*key, date_col).dropna().distinct()
    return lookup(
        df,
        join_daily_as_of(key_dates, versions, key, date_col, start_col),
        [*key, date_col],
    )


def join_daily_as_of(
    daily_df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    date_col: str,
    start_col: str,
) -> DataFrame:
    """Join like `join_as_of` in a single shuffle, for input with at most one row per key and day.

    Rows are unioned with the versions and sorted by date, so each key has at most two rows per calendar day.
    """
    if (
        daily_df.schema[date_col].dataType != DateType()
        or versions.schema[start_col].dataType != DateType()
    ):
        raise TypeError(f"{date_col} and {start_col} must be dates")
    value_cols = [name for name in versions.columns if name not in (*key, start_col)]
    valid_versions = versions.dropna(subset=[*key, start_col]).select(
        *key, F.col(start_col).alias(date_col), F.struct(*value_cols).alias("_version")
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy(F.asc_nulls_first(date_col), F.col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([valid_versions, daily_df])
        .withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(running_window)
        )
        .where(F.col("_version").isNull())
        .select(*daily_df.columns, "_in_force.*")
    )
