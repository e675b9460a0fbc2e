"""Star schema building blocks: dimensions, the date dimension and surrogate key lookups for facts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, month_start
from starmart.functions.keys import surrogate_key
from starmart.operators.joins import lookup, salted_lookup, union_all

SUNDAY, SATURDAY = 0, 6

ROWS_PER_TASK = 500_000
# Salt buckets per task. Hot keys are split into buckets much smaller than a task so they hash evenly across tasks.
HANDS_PER_TASK = 20


@dataclass(frozen=True)
class KeyLookup:
    """A lookup of a dimension's surrogate `key`, joining the fact's `column` to the `natural_key`."""

    column: str
    dimension: DataFrame
    natural_key: str
    key: str

    @property
    def keys(self) -> DataFrame:
        """The dimension's natural and surrogate keys, with the natural key aliased to the fact's join column."""
        return self.dimension.select(
            F.col(self.natural_key).alias(self.column), self.key
        )


def dimension(
    rows: DataFrame, key: str, natural_key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build a dimension with one row per input row and a surrogate `key` hashed from the natural key."""
    return rows.select(
        surrogate_key(*natural_key).alias(key), *natural_key, *attributes
    )


def build_date_spine(*date_sources: tuple[DataFrame, str]) -> DataFrame:
    """Return one row per day from the earliest to the latest date in the given columns, or no rows if there are none."""
    dates_df = union_all(
        df.select(F.col(column).alias("date_day")) for df, column in date_sources
    )
    bounds = dates_df.agg(
        F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day")
    )
    day_of_week = F.dayofweek("date_day") - 1
    return bounds.select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_day")
    ).select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        month_start("date_day").alias("month_start"),
        day_of_week.alias("day_of_week"),
        day_of_week.isin(SUNDAY, SATURDAY).alias("is_weekend"),
    )


def lookup_keys(fact: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Add each dimension's surrogate key to the fact.

    Unmatched rows are kept with a null key. Duplicate natural keys in a dimension fan out
    the matching fact rows, which a grain check is expected to catch.
    """
    for key_lookup in lookups:
        fact = lookup(fact, key_lookup.keys, [key_lookup.column])
    return fact


def lookup_keys_balanced(
    fact: DataFrame, lookups: Sequence[KeyLookup], drawn_from: DataFrame | None = None
) -> DataFrame:
    """Run `lookup_keys` with about `ROWS_PER_TASK` rows per task, regardless of fact size or key skew.

    Spark sizes tasks by compressed bytes, so a narrow fact gets millions of rows per task. A join sorts
    them in memory, and a partitioned write sorts them again with all keys added. To avoid this, a large
    fact uses salted joins for the largest dimension and any others over `ROWS_PER_TASK`. The rest are broadcast.

    The fact is counted first. If it is expensive to compute, pass its persisted source as `drawn_from`.
    """
    sizing_df = fact if drawn_from is None else drawn_from
    num_partitions = ceil(sizing_df.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return lookup_keys(fact, lookups)
    dim_counts = [key_lookup.dimension.count() for key_lookup in lookups]
    num_salt_buckets = F.ceil(F.count("*") * HANDS_PER_TASK / ROWS_PER_TASK).alias(
        "hands"
    )
    # Without this, exact duplicates that share a partition in one join would stay co-located in all later joins.
    fact = fact.withColumn("_origin", F.spark_partition_id())
    for key_lookup, dim_count in zip(lookups, dim_counts, strict=True):
        if dim_count > ROWS_PER_TASK or dim_count == max(dim_counts):
            hot_keys = (
                sizing_df.groupBy(key_lookup.column)
                .agg(num_salt_buckets)
                .where("hands > 1")
            )
            fact = salted_lookup(
                fact,
                key_lookup.keys,
                key_lookup.column,
                max(num_partitions, ceil(dim_count / ROWS_PER_TASK)),
                hot_keys,
            )
        else:
            fact = lookup(fact, F.broadcast(key_lookup.keys), [key_lookup.column])
    return fact.drop("_origin")


def join_date_roles(
    fact: DataFrame,
    days: DataFrame,
    roles: Mapping[str, str],
    attributes: Sequence[str],
) -> DataFrame:
    """Join the role-playing date dimension once per role, adding its `attributes` as `<role>_<attribute>`.

    `roles` maps each role to a date column of the fact. Dates missing from the dimension get nulls.
    """
    for role, column in roles.items():
        role_columns = [F.col(name).alias(f"{role}_{name}") for name in attributes]
        fact = lookup(
            fact, days.select(F.col("date_day").alias(column), *role_columns), [column]
        )
    return fact
