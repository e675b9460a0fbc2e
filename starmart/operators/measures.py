"""Fact table aggregations for additive and semi-additive measures.

An additive measure, such as a cash flow, can be summed over any dimension. A semi-additive measure,
such as a price or a balance, can be summed within one period or averaged over time, but never summed
over time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, union_all


def sum_additive(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    group_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return `row_count` and the sum of each measure, grouped by fact or dimension columns.

    `dimensions` maps each join key to its table. Only tables that supply a `group_by` column are
    joined, and unmatched fact rows are grouped under null, so the totals match the fact table.
    """
    for join_key, dimension in dimensions.items():
        required_cols = [
            name
            for name in group_by
            if name in dimension.columns and name not in fact.columns
        ]
        if required_cols:
            fact = lookup(fact, dimension.select(join_key, *required_cols), [join_key])
    sums = [F.sum(name).alias(name) for name in measures]
    return fact.groupBy(*group_by).agg(F.count("*").alias("row_count"), *sums)


def average_over_time(
    fact: DataFrame, entity_cols: Sequence[str], period_col: str, measure: str
) -> DataFrame:
    """Return each entity's `observations` count, `average`, `first_period` and `last_period`.

    Only non-null values count as observations. Missing periods are not filled.
    """
    observed_period = F.when(F.col(measure).isNotNull(), F.col(period_col))
    return fact.groupBy(*entity_cols).agg(
        F.count(measure).alias("observations"),
        F.avg(measure).alias("average"),
        F.min(observed_period).alias("first_period"),
        F.max(observed_period).alias("last_period"),
    )


def sum_within_period(
    fact: DataFrame,
    entity_col: str,
    period_col: str,
    group_by: Sequence[str],
    measure: str,
) -> DataFrame:
    """Return a measure's `total` and contributing `entity_count` per period and `group_by` columns."""
    observed_entity = F.when(F.col(measure).isNotNull(), F.col(entity_col))
    return fact.groupBy(period_col, *group_by).agg(
        F.count_distinct(observed_entity).alias("entity_count"),
        F.sum(measure).alias("total"),
    )


def drill_across(
    facts: Sequence[DataFrame], grain: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate several fact tables to a common grain.

    The tables are unioned rather than joined, which avoids fan-out and needs only one shuffle.
    Columns outside the grain must have different names in each table.
    """
    return union_all(facts).groupBy(*grain).agg(*measures)
