"""Helpers for sum aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sums_by_category(
    category_col: str,
    value: str,
    categories: Mapping[str, str],
    absent_as_zero: bool = True,
) -> list[Column]:
    """Build one conditional sum of `value` per category, for aggregation in a single pass.

    `categories` maps each output column name to its category. A category with no values sums to 0,
    or to null when `absent_as_zero` is False.
    """
    sum_fn = total if absent_as_zero else F.sum
    return [
        sum_fn(F.when(F.col(category_col) == category, F.col(value))).alias(name)
        for name, category in categories.items()
    ]


def clip(value: Column, limit: float) -> Column:
    """Clamp the value between `-limit` and `limit`, so that a single outlier cannot dominate a sum."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
