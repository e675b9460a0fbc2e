"""Top-N selection per key: deduplication, latest record and top-ranked group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, ranked by `order_by`. Null keys form a group.

    Spark applies the `row_number` limit in each input partition before the shuffle (a partial
    `WindowGroupLimit`), so even a hot key shuffles only `count` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") <= count)
        .drop("_position")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank last."""
    return top_per_key(df, key, [F.desc_nulls_last(name) for name in order_by])


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. Nulls rank last."""
    return top_per_key(df, key, [F.asc_nulls_last(name) for name in order_by])


def top_group_per_key(
    df: DataFrame, key: Sequence[str], group_col: str, measure: str
) -> DataFrame:
    """Return the group with the largest sum of `measure` for each key, along with that sum.

    Null sums rank last. Ties are broken by `group_col` in ascending order, nulls last.
    """
    group_totals = df.groupBy(*key, group_col).agg(F.sum(measure).alias(measure))
    return top_per_key(
        group_totals, key, [F.desc_nulls_last(measure), F.asc_nulls_last(group_col)]
    )
