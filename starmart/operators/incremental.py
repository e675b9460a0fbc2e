"""Incremental loads of a small delta into a large table: upserts, updates, high-water marks and running totals."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_on
from starmart.operators.ranking import latest_per_key
from starmart.sources.scratch import materialize


def upsert(target: DataFrame, delta: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace or insert whole rows by key. The operation is idempotent.

    `delta` must have one row per key.
    """
    return join_on(
        target, delta.select(*key), key, "left_anti", match_nulls=True
    ).unionByName(delta)


def join_stored_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join the batch to the stored table on `key`, which must be unique on both sides.

    A left join cannot broadcast its left side, so the stored table is filtered to the batch's keys
    first. For a small batch, the table is then scanned but not shuffled.
    """
    return join_on(
        batch, _filter_to_batch_keys(stored, batch, key), key, match_nulls=True
    )


def filter_new_keys(
    stored: DataFrame | None, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet stored. Expects one batch row per key."""
    if stored is None:
        return batch
    return join_on(
        batch,
        _filter_to_batch_keys(stored.select(*key), batch, key),
        key,
        "left_anti",
        match_nulls=True,
    )


def _filter_to_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    return join_on(stored, batch.select(*key), key, "left_semi", match_nulls=True)


def updated_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column,
) -> DataFrame:
    """Return the target rows affected by an UPDATE ... FROM, with their new values.

    `source` must have one row per key. Expressions reference source columns as `source.<column>` and
    target columns unqualified. Pass the result to `upsert` or `merging.merge`.
    """
    matched = join_on(
        target, source.select(*key, F.struct("*").alias("source")), key, "inner"
    )
    columns = [
        assignments.get(name, F.col(name)).alias(name) for name in target.columns
    ]
    return matched.where(condition).select(*columns)


def high_water_mark(target: DataFrame | None, column: str) -> date | None:
    """Return the target's maximum date, or None (an initial load) if the target is missing or has no dates."""
    return None if target is None else target.agg(F.max(column)).first()[0]


def is_after_high_water_mark(
    column: str, watermark: date | None, lookback_days: int = 0
) -> Column:
    """Build a filter for rows dated strictly after `watermark` minus the lookback, or all rows if it is None.

    The watermark is a literal, so the filter is pushed down to the file scan. It skips late-arriving rows,
    rows dated on the watermark and rows with a null date; a lookback recovers those within its window.
    """
    return (
        F.lit(True)
        if watermark is None
        else F.col(column) > F.lit(watermark - timedelta(days=lookback_days))
    )


def newer_rows(
    stored: DataFrame | None, batch: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return each key's latest batch row by `sequence_col`, if it is new or strictly newer than the stored row.

    Stored rows older than the entire batch cannot supersede any batch row, so they are excluded from the join.
    """
    latest = latest_per_key(batch, key, [sequence_col])
    if stored is None:
        return latest
    min_sequence = batch.select(
        F.when(F.every(F.isnotnull(sequence_col)), F.min(sequence_col))
    ).scalar()
    candidates = stored.where(
        ~(F.col(sequence_col) < min_sequence).eqNullSafe(True)
    ).select(*key, F.col(sequence_col).alias("_stored"))
    if candidates.isEmpty():
        return latest
    # As in `join_stored_rows`, a small batch is broadcast here to avoid shuffling the stored table.
    matched = candidates.join(batch.select(*key).distinct(), list(key), "left_semi")
    joined = join_on(latest, matched.withColumn("_is_stored", F.lit(True)), key)
    return joined.where(
        F.isnull("_is_stored") | (F.col(sequence_col) > F.col("_stored"))
    ).select(*batch.columns)


def build_changelog(
    stored: DataFrame | None, batch: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Build the changelog for applying a batch to a table that keeps each key's latest row by `sequence_col`.

    Each row from `newer_rows` has `sign` 1 and the stored row it replaces is retracted with `sign` -1,
    so a sign-weighted sum gives the change in any total.

    Matches are found using only the key columns, then full rows are read for those keys. Each step is
    materialized in scratch space, so the next is planned with its actual size and can broadcast it if small.
    """
    upserts = newer_rows(stored, batch, key, sequence_col).withColumn("sign", F.lit(1))
    if stored is None:
        return upserts
    upserts = materialize(upserts)
    replaced_keys = materialize(
        join_on(stored.select(*key), upserts.select(*key), key, "left_semi")
    )
    retractions = materialize(
        join_on(stored.select(*batch.columns), replaced_keys, key, "left_semi")
    )
    return upserts.unionByName(retractions.withColumn("sign", F.lit(-1)))


def add_to_totals(
    totals: DataFrame | None, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the groups in `increments`, treating all non-key columns as additive measures."""
    if totals is None:
        return increments
    measures = [name for name in increments.columns if name not in key]
    previous_totals = totals.select(*key, F.struct(*measures).alias("_before"))
    sums = {
        name: F.col(name) + F.coalesce(F.col("_before")[name], F.lit(0))
        for name in measures
    }
    return (
        join_stored_rows(increments, previous_totals, key)
        .withColumns(sums)
        .drop("_before")
    )
