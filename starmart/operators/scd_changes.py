"""Incremental maintenance of an SCD type 2 history without a full rebuild.

These operators return only the versions that need to be written, identified by key and
`valid_from`. Apply them to a DataFrame with `upsert` or to a stored table with `merging.merge`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_on, lookup, union_all, semi_join
from starmart.operators.reconcile import row_differences
from starmart.operators.scd import (
    Feed,
    current_versions,
    observations,
    type2,
    versions_of,
)


class MergePlan(NamedTuple):
    """The versions to write for a batch, and the batch rows that cannot be applied."""

    versions: DataFrame
    unapplied: DataFrame


def detect_changes(current: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Return 'new' or 'changed' batch rows, labeled by `change_kind`. `current` must have one row per key."""
    tracked_values = F.struct(*feed.tracked)
    stored = current.select(*feed.key, tracked_values.alias("_stored"))
    return (
        lookup(batch, stored, feed.key, match_nulls=True)
        .where(~tracked_values.eqNullSafe(F.col("_stored")))
        .withColumn(
            "change_kind", F.when(F.col("_stored").isNull(), "new").otherwise("changed")
        )
        .drop("_stored")
    )


def plan_merge(
    history: DataFrame, batch: DataFrame, feed: Feed, keep_unchanged: bool = False
) -> MergePlan:
    """Plan a merge that extends each key's history from its open version. Closed versions are not read.

    One batch may add several versions for a key. A newly closed version and its successor are returned
    together, so a single write stores both. Rows that are 'undated' or 'too_early' (at or before the
    start of the open version) are returned with that `reason`; use `plan_repair` to apply the latter.
    `keep_unchanged` also includes unchanged open versions, so the result can replace all open versions.
    """
    event_time = F.col(feed.time)
    open_since = F.col("_open_since")
    open_versions = semi_join(current_versions(history), batch, feed.key)
    version_starts = open_versions.select(
        *feed.key, F.col("valid_from").alias("_open_since")
    )
    classified = (
        lookup(batch, version_starts, feed.key, match_nulls=True)
        .withColumn(
            "reason",
            F.when(event_time.isNull(), "undated").when(
                event_time <= open_since, "too_early"
            ),
        )
        .drop("_open_since")
    )
    stored = open_versions.select(
        *feed.key,
        *feed.attributes,
        F.col("valid_from").alias(feed.time),
        F.lit(True).alias("_stored")
    )
    incoming = observations(classified.where(F.col("reason").isNull()), feed).select(
        *feed.key, *feed.attributes, feed.time, F.lit(False).alias("_stored")
    )
    versions = versions_of(union_all([stored, incoming]), feed, keep=["_stored"])
    if keep_unchanged:
        batch_keys = batch.select(*feed.key).distinct()
        unmatched = join_on(
            current_versions(history),
            batch_keys,
            feed.key,
            "left_anti",
            match_nulls=True,
        )
        versions = union_all([versions, unmatched])
    else:
        versions = versions.where(~(F.col("_stored") & F.col("is_current")))
    return MergePlan(
        versions.drop("_stored"),
        unapplied=classified.where(F.col("reason").isNotNull()),
    )


def plan_repair(
    history: DataFrame | None, all_rows: DataFrame, batch: DataFrame, feed: Feed
) -> DataFrame:
    """Rebuild the batch's keys from `all_rows`, which must include the batch, and return the differences.

    A late-arriving row can split a version, move its start or remove it, and can turn a dropped
    consecutive duplicate into a change. All observations are therefore needed, not just the history.
    Each version has an `action`: 'inserted', 'updated' or 'deleted'.
    """
    rebuilt = type2(semi_join(all_rows, batch, feed.key), feed)
    if history is None:
        return rebuilt.withColumn("action", F.lit("inserted"))
    return row_differences(
        semi_join(history, batch, feed.key), rebuilt, [*feed.key, "valid_from"]
    )


def find_invalid_intervals(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with invalid version intervals.

    Reports `open_versions` (must be 1), `inverted_versions` (closed on or before their start) and
    `repeated_starts` (start dates shared by multiple versions).
    """
    is_open = F.col("is_current")
    counts_by_start = history.groupBy(*key, "valid_from").agg(
        F.count("*").alias("versions"),
        F.count_if(is_open).alias("open"),
        F.count_if(~is_open & (F.col("valid_to") <= F.col("valid_from"))).alias(
            "inverted"
        ),
    )
    counts_by_key = counts_by_start.groupBy(*key).agg(
        F.sum("open").alias("open_versions"),
        F.sum("inverted").alias("inverted_versions"),
        F.count_if(F.col("versions") > 1).alias("repeated_starts"),
    )
    return counts_by_key.where(
        "open_versions != 1 OR inverted_versions > 0 OR repeated_starts > 0"
    )
