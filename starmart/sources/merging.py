"""Key-based merges that rewrite only the partitions containing a changed key (copy-on-write).

New keys are simply appended, and reads remain plain scans regardless of the number of merges.
Choose a partitioning that co-locates rows that tend to change together.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import grain
from starmart.operators.incremental import newer_rows, filter_new_keys, updated_rows
from starmart.operators.joins import join_on
from starmart.session import cached
from starmart.sources.tables import PARTITION, Table, conform_to_schema

# Boolean column that flags the keys a merge should delete.
DELETED = "_deleted"

# Partitioning for incremental loads, where corrections mostly affect rows loaded in the last few months.
BY_LOAD_QUARTER = "trunc(date(loaded_at), 'quarter')"


def hash_partition_expr(column: str, n_partitions: int = 16) -> str:
    """Return a hash partitioning expression for tables whose changes have no natural locality.

    A merge can then skip partitions only when the batch contains few keys.
    """
    return f"pmod(xxhash64({column}), {n_partitions})"


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows to write few files per partition. Large partitions are still split across tasks."""
    if partition_by is None:
        return df.hint("rebalance")
    return (
        df.withColumn(PARTITION, F.expr(partition_by))
        .hint("rebalance", PARTITION)
        .drop(PARTITION)
    )


def merge(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    batch: str | None = None,
    partition_by: str | None = None,
    within: Column | None = None,
    when_matched: Mapping[str, Column] | None = None,
) -> None:
    """Atomically upsert `changes` by `key`, deleting the target row where `DELETED` is true.

    Raises ValueError if `changes` has duplicate keys. The first merge creates the table using
    `partition_by`. `within` limits the target rows scanned for matches; the caller must guarantee that
    no other rows can match. `when_matched` overrides columns in changes that replace an existing row.
    """
    if table.has_taken(batch):
        return
    with cached(changes, fill=False):
        if grain(changes, key).count():
            raise ValueError(f"a merge takes one row for each {', '.join(key)}")
        new_rows = (
            changes.where(~F.col(DELETED).eqNullSafe(True))
            if DELETED in changes.columns
            else changes
        )
        new_rows = new_rows.drop(DELETED)
        if not table.exists():
            table.append(
                rebalance_for_write(new_rows, partition_by), batch, partition_by
            )
            return
        target = table.read_with_partition()
        candidates = target if within is None else target.where(within)
        with cached(
            _find_matched_keys(candidates, changes.select(*key)), fill=False
        ) as matches:
            partitions = {
                value for (value,) in matches.select(PARTITION).distinct().collect()
            }
            if when_matched:
                new_rows = _update_matched_rows(
                    new_rows, matches.select(*key), when_matched
                )
            new_rows = rebalance_for_write(new_rows, table.partitioning())
            if partitions:
                unchanged = _get_unchanged_rows(
                    target, partitions, matches.select(*key)
                )
                new_rows = unchanged.unionByName(
                    conform_to_schema(new_rows, unchanged.schema)
                )
            table.append(new_rows, batch, replacing=partitions)


def merge_corrections(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    batch: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Atomically apply a changelog from `build_changelog` that is already materialized on disk.

    The changelog adds one row per key, and its retractions identify the partitions to rewrite. Unlike
    `merge`, this therefore neither scans the table for matches nor shuffles the new rows.
    """
    if table.has_taken(batch):
        return
    new_rows = changes.where("sign > 0").drop("sign")
    retractions = changes.where("sign < 0")
    partitions = (
        _collect_partition_values(retractions, table.partitioning())
        if table.exists()
        else set()
    )
    if not partitions:
        table.append(new_rows, batch, partition_by)
        return
    with cached(retractions.select(*key)) as retracted_keys:
        unchanged = _get_unchanged_rows(
            table.read_with_partition(), partitions, retracted_keys
        )
        table.append(
            unchanged.unionByName(conform_to_schema(new_rows, unchanged.schema)),
            batch,
            replacing=partitions,
        )


def rewrite_partitions(
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame | None], DataFrame],
    batch: str,
    partition_by: str,
) -> DataFrame:
    """Overwrite the partitions containing `keys`, once per `batch`, and return the written rows.

    Intended for tables whose partition is derived from the key, so no lookup is needed. `transform`
    receives those partitions' rows (None if the table does not exist) and returns their full new contents.
    """
    if table.exists() and table.partitioning() != partition_by:
        raise ValueError(f"{table.path} is not partitioned by {partition_by}")
    partitions = _collect_partition_values(keys, partition_by)
    target = (
        _filter_partitions(table.read_with_partition(), partitions)
        if table.exists()
        else None
    )
    return table.append(
        rebalance_for_write(transform(target), partition_by),
        batch,
        partition_by,
        replacing=partitions,
    )


def upsert_latest(
    table: Table,
    delta: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    partition_by: str | None = None,
) -> None:
    """Upsert the row with the highest `sequence_col` per key. A duplicate or stale delta changes nothing."""
    merge(
        table,
        newer_rows(table.read_if_exists(), delta, key, sequence_col),
        key,
        partition_by=partition_by,
    )


def update(
    table: Table,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> None:
    """Apply an UPDATE ... FROM (see `updated_rows`), skipping rows that already have the new values."""
    has_changed = F.struct(
        *[value.alias(name) for name, value in assignments.items()]
    ) != F.struct(*assignments)
    condition = has_changed if where is None else has_changed & where
    merge(table, updated_rows(table.read(), source, key, assignments, condition), key)


def append_unseen(
    table: Table, delta: DataFrame, key: Sequence[str], batch: str | None = None
) -> DataFrame:
    """Append one row per new key and return the inserted rows. Existing rows are never rewritten."""
    return table.append(
        filter_new_keys(table.read_if_exists(), delta.dropDuplicates(list(key)), key),
        batch,
    )


def _find_matched_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the keys that exist in `target`, with their partitions. This is a merge's only scan for matches."""
    return join_on(target, keys, keys.columns, "left_semi", match_nulls=True).select(
        *keys.columns, PARTITION
    )


def _update_matched_rows(
    df: DataFrame, keys: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    flagged = join_on(
        df,
        keys.distinct().withColumn("_matched", F.lit(True)),
        keys.columns,
        match_nulls=True,
    )
    values = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return flagged.withColumns(values).drop("_matched")


def _get_unchanged_rows(
    target: DataFrame, partitions: set[str | None], matched: DataFrame
) -> DataFrame:
    """Return the rows in `partitions` whose keys are not in `matched`.

    New keys are excluded from this join, so a large number of inserts cannot force a shuffle.
    """
    return join_on(
        _filter_partitions(target, partitions),
        matched,
        matched.columns,
        "left_anti",
        match_nulls=True,
    )


def _filter_partitions(df: DataFrame, partitions: set[str | None]) -> DataFrame:
    return df.where(
        F.coalesce(PARTITION, F.lit("")).isin([value or "" for value in partitions])
    ).drop(PARTITION)


def _collect_partition_values(
    df: DataFrame, partition_by: str | None
) -> set[str | None]:
    values = df.select(F.expr(partition_by or "NULL").alias(PARTITION)).distinct()
    return {
        value or None
        for (value,) in values.select(F.col(PARTITION).cast("string")).collect()
    }
