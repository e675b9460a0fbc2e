"""Table-level audits: row counts, freshness and column profiles."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import SECONDS_PER_HOUR, seconds_between, wall_clock
from starmart.functions.sums import total
from starmart.operators.joins import union_all
from starmart.operators.summaries import count_of, distinct_sketch, summarize


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count`, and its `distinct_rows` count after removing exact duplicates."""
    return union_all(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(
            F.lit(name).alias("table_name"),
            total("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        for name, df in tables.items()
    )


def freshness(
    tables: Mapping[str, DataFrame],
    loaded_at_col: str,
    now: datetime,
    warn_after: timedelta,
) -> DataFrame:
    """Return each table's latest load time and its age. `status` is 'warn' if the load is stale or missing."""
    age_seconds = seconds_between(F.max(loaded_at_col), wall_clock(now)).cast("double")
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.max(loaded_at_col).alias("max_loaded_at"),
            (age_seconds / SECONDS_PER_HOUR).alias("age_hours"),
            F.when(age_seconds <= warn_after.total_seconds(), "pass")
            .otherwise("warn")
            .alias("status"),
        )
        for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count, in one scan per table."""
    return union_all(_profile(name, df) for name, df in tables.items())


def _profile(table_name: str, df: DataFrame) -> DataFrame:
    summaries = {"row_count": count_of()}
    profiles = []
    for name in df.columns:
        summaries |= {
            f"{name}_filled": count_of(name),
            f"{name}_values": distinct_sketch(name),
        }
        profiles.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                "row_count",
                (F.col("row_count") - F.col(f"{name}_filled")).alias("null_count"),
                F.hll_sketch_estimate(f"{name}_values").alias("approx_distinct"),
            )
        )
    return summarize(df, [], summaries).select(F.inline(F.array(*profiles)))
