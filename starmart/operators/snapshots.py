"""Snapshots: type 2 history built incrementally from a source that only exposes its current state.

A snapshot has the source columns followed by `scd_id`, `valid_from` and `valid_to`, which is null
while the version is open. Only the state at each run is captured, so a value that changes and
reverts between two runs (A, B, A) is not recorded. Rows with a null key are ignored.

Every strategy takes the existing snapshot (None on the first run) and one source row per key. It
returns the versions to upsert, identified by key and `valid_from`. With `keep_unchanged`, unchanged
open versions are also returned, so the result can overwrite all open versions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import wall_clock
from starmart.functions.keys import surrogate_key


def changes_by_value(
    snapshot: DataFrame | None,
    source: DataFrame,
    key: Sequence[str],
    check_columns: Sequence[str],
    run_time: datetime,
    close_absent: bool = False,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Open a version at `run_time` for each key that is new or whose `check_columns` changed.

    A key deleted from the source stays open unless `close_absent` is set. In that case versions have
    an `end_reason` ('changed' or 'deleted'), and a key that reappears opens a new version after a gap.
    """
    new, old = (
        F.struct(*(f"{side}.{name}" for name in check_columns))
        for side in ("_new", "_open")
    )
    return _changes(
        snapshot,
        source,
        key,
        wall_clock(run_time),
        new != old,
        close_absent,
        keep_unchanged,
    )


def changes_by_time(
    snapshot: DataFrame | None,
    source: DataFrame,
    key: Sequence[str],
    updated_at: str,
    keep_unchanged: bool = False,
) -> DataFrame:
    """Open a version at `updated_at` for each key that is new or was updated since its open version."""
    timestamped_df = source.where(F.col(updated_at).isNotNull())
    return _changes(
        snapshot,
        timestamped_df,
        key,
        F.col(updated_at),
        F.lit(True),
        False,
        keep_unchanged,
    )


def _changes(
    snapshot: DataFrame | None,
    source: DataFrame,
    key: Sequence[str],
    effective_time: Column,
    has_changed: Column,
    close_absent: bool,
    keep_unchanged: bool,
) -> DataFrame:
    staged_df = source.dropna(subset=list(key)).withColumn("valid_from", effective_time)
    candidates = staged_df.select(
        *source.columns,
        surrogate_key(*key, "valid_from").alias("scd_id"),
        "valid_from",
        F.lit(None).cast(staged_df.schema["valid_from"].dataType).alias("valid_to"),
        *([F.lit(None).cast("string").alias("end_reason")] if close_absent else []),
    )
    if snapshot is None:
        return candidates

    version_struct = F.struct(*candidates.columns)
    new = F.col("_new")
    old = F.col("_open")

    def close_version(valid_to: Column, reason: str) -> Column:
        closed_version = old.withField("valid_to", valid_to)
        return (
            closed_version.withField("end_reason", F.lit(reason))
            if close_absent
            else closed_version
        )

    # Require a strictly later `valid_from` so that repeated or out-of-order runs are safe.
    supersedes = has_changed & (new["valid_from"] > old["valid_from"])
    output_versions = F.when(old.isNull(), F.array(new)).when(
        supersedes, F.array(close_version(new["valid_from"], "changed"), new)
    )
    if close_absent:
        output_versions = output_versions.when(
            new.isNull() & (effective_time > old["valid_from"]),
            F.array(close_version(effective_time, "deleted")),
        )
    if keep_unchanged:
        output_versions = output_versions.otherwise(F.array(old))
    open_versions = snapshot.where(F.col("valid_to").isNull()).select(
        *key, version_struct.alias("_open")
    )
    joined_df = candidates.select(*key, version_struct.alias("_new")).join(
        open_versions, list(key), "full"
    )
    return joined_df.select(F.inline(output_versions))
