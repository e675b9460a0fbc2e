"""Slowly changing dimensions of types 0, 1, 2, 3, 4 and 6, built from a feed of dated observations.

Comparisons are exact and null-safe. A type 2 version is valid from `valid_from` (inclusive)
to `valid_to` (exclusive).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starmart.functions.dates import wall_clock
from starmart.functions.keys import surrogate_key
from starmart.operators.joins import join_as_of, lookup, union_all
from starmart.operators.ranking import earliest_per_key, latest_per_key, top_per_key
from starmart.operators.timeline import Timeline

# The `valid_to` of an open version in a date-based history. Timestamp-based histories use null.
OPEN_END = date(9999, 12, 31)


@dataclass(frozen=True)
class Feed:
    """Column roles for a source feed.

    A change in a `tracked` column creates a version; `untracked` columns are only carried through.
    Among observations with the same key and `time`, the one with the greatest `tie_break` is the latest.
    Without `tie_break` columns, attribute values break ties, so results never depend on row order.
    """

    key: Sequence[str]
    time: str
    tracked: Sequence[str]
    untracked: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    version_key: str = "version_key"

    @property
    def attributes(self) -> list[str]:
        return [*self.untracked, *self.tracked]

    @property
    def precedence(self) -> list[str]:
        return list(self.tie_break or self.attributes)

    @property
    def order(self) -> list[str]:
        return [self.time, *self.precedence]


class Type4(NamedTuple):
    """The current and history tables of a type 4 dimension."""

    current: DataFrame
    history: DataFrame


def type0(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's first observation, with tracked columns prefixed by `original_`."""
    return earliest_per_key(df, feed.key, feed.order).select(
        *feed.key,
        *feed.untracked,
        *(F.col(name).alias(f"original_{name}") for name in feed.tracked),
        F.col(feed.time).alias("first_seen_date"),
    )


def type1(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's latest observation, with its time as `last_updated`."""
    latest = latest_per_key(df, feed.key, feed.order)
    return latest.select(
        *feed.key, *feed.attributes, F.col(feed.time).alias("last_updated")
    )


def type2(df: DataFrame, feed: Feed) -> DataFrame:
    """Build one version per tracked change. Each version keeps the values of the observation that created it."""
    return versions_of(observations(df, feed), feed)


def type3(df: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """Return each key's latest observation, with `current_` and `prior_` values of `columns`.

    The prior value comes from the previous row, not the previous distinct value, so the two can be equal.
    """
    newest_first = [F.desc_nulls_last(name) for name in feed.order]
    window = Window.partitionBy(*feed.key).orderBy(*newest_first)
    return (
        top_per_key(df, feed.key, newest_first, count=2)
        .withColumn("_current", F.struct(*columns))
        .withColumns(
            {
                "_prior": F.lead("_current").over(window),
                "_newest": F.row_number().over(window) == 1,
            }
        )
        .where("_newest")
        .select(
            *feed.key,
            *feed.untracked,
            *_role_prefixed_columns(columns, "current", "prior"),
            F.col(feed.time).alias("last_updated"),
        )
    )


def type4(df: DataFrame, feed: Feed) -> Type4:
    """Build a table of current values and a history table of every row as received."""
    history = df.select(
        *feed.key, *feed.attributes, F.col(feed.time).alias("version_date")
    )
    return Type4(type1(df, feed), history)


def type6(df: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """Build type 2 versions with the `historical_` and `current_` values of `columns` on every row."""
    versions = type2(df, feed).withColumn("_historical", F.struct(*columns))
    if _is_daily(df, feed):
        # At most one version per day, already partitioned by key, so no extra shuffle is needed.
        window = (
            Window.partitionBy(*feed.key)
            .orderBy("valid_from")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        versions = versions.withColumn("_current", F.last("_historical").over(window))
    else:
        current_values = current_versions(versions).select(
            *feed.key, F.col("_historical").alias("_current")
        )
        versions = lookup(versions, current_values, feed.key, match_nulls=True)
    value_cols = _role_prefixed_columns(columns, "historical", "current")
    return versions.select(
        *feed.key, *value_cols, "valid_from", "valid_to", "is_current"
    )


def observations(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null time and deduplicate by key and time, keeping the highest-precedence row."""
    dated = df.where(F.col(feed.time).isNotNull())
    return latest_per_key(dated, [*feed.key, feed.time], feed.precedence)


def collapse_repeats(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's first observation and those that change a tracked value."""
    return (
        Timeline.of(observations(df, feed), feed.key, [feed.time])
        .changes_in(feed.tracked)
        .frame()
    )


def versions_of(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Build type 2 versions from rows that already have a non-null time and are unique per key and time."""
    changes = Timeline.of(df, feed.key, [feed.time]).changes_in(feed.tracked)
    open_end = F.lit(OPEN_END if _is_daily(df, feed) else None)
    return (
        changes.with_next("_next_change", F.col(feed.time))
        .frame()
        .select(
            surrogate_key(*feed.key, feed.time).alias(feed.version_key),
            *feed.key,
            *feed.attributes,
            F.col(feed.time).alias("valid_from"),
            F.coalesce("_next_change", open_end).alias("valid_to"),
            F.col("_next_change").isNull().alias("is_current"),
            *keep,
        )
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return each key's current version."""
    return history.where("is_current")


def as_of(history: DataFrame, as_of_time: date | datetime) -> DataFrame:
    """Return the versions valid at `as_of_time`. Keys first seen later are excluded."""
    as_of_lit = (
        wall_clock(as_of_time)
        if isinstance(as_of_time, datetime)
        else F.lit(as_of_time)
    )
    return history.where(
        (F.col("valid_from") <= as_of_lit)
        & (_is_open_ended() | (as_of_lit < F.col("valid_to")))
    )


def join_versions(
    fact: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join each fact row to the `columns` of the version valid on its `date_col`.

    The history may have gaps: the end of a version is treated as the start of an all-null version,
    unless an actual version starts on the same day.
    """
    starts = history.select(*key, "valid_from", F.lit(True).alias("_real"), *columns)
    ends = history.where(~_is_open_ended()).select(
        *key, F.col("valid_to").alias("valid_from")
    )
    boundaries = latest_per_key(
        union_all([starts, ends]), [*key, "valid_from"], ["_real"]
    )
    return join_as_of(fact, boundaries.drop("_real"), key, date_col, "valid_from")


def _is_open_ended() -> Column:
    return F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(OPEN_END))


def _is_daily(df: DataFrame, feed: Feed) -> bool:
    return df.schema[feed.time].dataType == DateType()


def _role_prefixed_columns(columns: Sequence[str], *roles: str) -> list[Column]:
    """Return `<role>_<column>` for each column and role, read from the struct `_<role>`."""
    return [
        F.col(f"_{role}")[name].alias(f"{role}_{name}")
        for name in columns
        for role in roles
    ]
