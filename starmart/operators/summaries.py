"""Mergeable aggregates: counts, min/max, and sketches for distinct counts and quantiles."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.sums import total

# A HyperLogLog sketch has 2 ** DISTINCT_PRECISION registers, for a typical error below 1%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error within 0.04% for 99% of quantiles, and is exact below this row count.
QUANTILE_SKETCH_SIZE = 8_000
# Number of input partitions whose partial aggregates one task merges per group.
FAN_IN = 1_000


class Summary(NamedTuple):
    """An aggregate expression and the function that merges a column of its partial results."""

    build: Column
    merge: Callable[[str], Column]


def count_of(column: str = "*") -> Summary:
    return Summary(F.count(column), total)


def least_of(column: str) -> Summary:
    return Summary(F.min(column), F.min)


def greatest_of(column: str) -> Summary:
    return Summary(F.max(column), F.max)


def distinct_sketch(column: str) -> Summary:
    """Build a sketch for `hll_sketch_estimate`. Values are hashed first to support any type and count empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return Summary(F.hll_sketch_agg(hashed, DISTINCT_PRECISION), F.hll_union_agg)


def quantile_sketch(column: str) -> Summary:
    """Build a sketch for `kll_sketch_get_quantile_bigint`, which always returns an integer present in the input."""
    return Summary(
        F.kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE),
        lambda sketch_column: F.kll_merge_agg_bigint(
            sketch_column, QUANTILE_SKETCH_SIZE
        ),
    )


def summarize(
    rows: DataFrame, key: Sequence[str], summaries: Mapping[str, Summary]
) -> DataFrame:
    """Compute one row of summaries per key using a two-level tree aggregation.

    Each input partition produces a multi-kilobyte sketch per group. With a million partitions,
    a single-level aggregation would merge all sketches of a frequent group in one task.
    """
    partition_group = F.floor(F.spark_partition_id() / FAN_IN).alias("_branch")
    partial_df = rows.groupBy(*key, partition_group).agg(
        *(summary.build.alias(name) for name, summary in summaries.items())
    )
    return partial_df.groupBy(*key).agg(
        *(summary.merge(name).alias(name) for name, summary in summaries.items())
    )
