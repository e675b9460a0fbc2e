"""Incremental snapshots of each investor's accreditation status."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import wall_clock
from starmart.operators.ranking import latest_per_key
from starmart.operators.snapshots import changes_by_time, changes_by_value
from starmart.plans.intermediate import get_current_statuses
from starmart.plans.raw import RawTables, loaded_before
from starmart.sources.tables import PARTITION, Table, Warehouse

STATUS_SNAPSHOT = "investor_status_snapshot"
TIMED_STATUS_SNAPSHOT = "investor_status_snapshot_by_time"
REGISTER_SNAPSHOT = "investor_register_snapshot"
YEARLY_RUNS = tuple(datetime(year, 1, 1) for year in (2023, 2024, 2025, 2026))

_KEY = ["investor_id"]


def _current_status_rows(updates: DataFrame) -> DataFrame:
    return get_current_statuses(updates).select("investor_id", "status", "updated_at")


def _open_versions(table: Table) -> DataFrame | None:
    return (
        table.read_with_partition().where(F.col(PARTITION) == "open")
        if table.exists()
        else None
    )


def _store_run(
    table: Table, versions: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Overwrite the open partition and append to the closed partition in one write, then return the snapshot."""
    table.append(
        versions,
        batch_id,
        partition_by="IF(valid_to IS NULL, 'open', 'closed')",
        replacing=["open"],
    )
    return table.read()


def _run_value_snapshot(
    table: Table, statuses: DataFrame, run_time: datetime, close_absent: bool
) -> DataFrame:
    batch_id = f"run-{run_time:%Y%m%dT%H%M%S%f}"
    if batch_id <= (table.last_batch() or ""):
        return table.read()
    open_versions = _open_versions(table)
    versions = changes_by_value(
        open_versions,
        statuses,
        _KEY,
        ["status"],
        run_time,
        close_absent,
        keep_unchanged=True,
    )
    return _store_run(table, versions, batch_id)


def take_status_snapshot(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Open a version at `run_time` for each investor whose status differs from the stored one.

    Returns the updated snapshot. Repeated or out-of-order runs are no-ops.
    """
    return _run_value_snapshot(
        warehouse[STATUS_SNAPSHOT],
        _current_status_rows(updates),
        run_time,
        close_absent=False,
    )


def take_register_snapshot(
    warehouse: Warehouse, extract: DataFrame, run_time: datetime
) -> DataFrame:
    """Snapshot a full register extract like `take_status_snapshot`, treating missing investors as hard deletes."""
    latest_statuses = latest_per_key(
        extract.select("investor_id", "status", "updated_at"),
        _KEY,
        ["updated_at", "status"],
    )
    return _run_value_snapshot(
        warehouse[REGISTER_SNAPSHOT], latest_statuses, run_time, close_absent=True
    )


def take_timed_snapshot(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Open a version at `updated_at` for each investor whose current update is newer than the open version."""
    table = warehouse[TIMED_STATUS_SNAPSHOT]
    statuses = _current_status_rows(updates)
    return _store_run(
        table,
        changes_by_time(
            _open_versions(table), statuses, _KEY, "updated_at", keep_unchanged=True
        ),
    )


def _updates_visible_per_run(
    updates: DataFrame, run_times: Sequence[datetime]
) -> dict[datetime, DataFrame]:
    """Map each run time to the updates loaded before it. The latest run is treated as current and gets all updates."""
    *past_runs, latest_run = sorted(run_times)
    return {
        **{run_time: updates.where(loaded_before(run_time)) for run_time in past_runs},
        latest_run: updates,
    }


def snapshot_check(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Backfill the status snapshot, detecting changes by comparing values."""
    updates = RawTables(spark, source_dir)["investor_status_updates"]
    warehouse = Warehouse(spark, target_dir)
    for run_time, visible_updates in _updates_visible_per_run(
        updates, run_times
    ).items():
        take_status_snapshot(warehouse, visible_updates, run_time)
    return warehouse[STATUS_SNAPSHOT].read()


def snapshot_timestamp(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_times: Sequence[datetime] = YEARLY_RUNS,
) -> DataFrame:
    """Backfill the status snapshot, detecting changes by the source's update timestamp."""
    updates = RawTables(spark, source_dir)["investor_status_updates"]
    warehouse = Warehouse(spark, target_dir)
    for visible_updates in _updates_visible_per_run(updates, run_times).values():
        take_timed_snapshot(warehouse, visible_updates)
    return (
        warehouse[TIMED_STATUS_SNAPSHOT]
        .read()
        .select("investor_id", "status", "valid_from", "valid_to")
    )


def snapshot_hard_deletes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the investor register snapshot with one run per extract, closing the versions of deleted investors."""
    extracts = RawTables(spark, source_dir)["investor_status_extracts"]
    warehouse = Warehouse(spark, target_dir)
    for (run_time,) in (
        extracts.select("extracted_at")
        .distinct()
        .orderBy("extracted_at")
        .toLocalIterator()
    ):
        take_register_snapshot(
            warehouse,
            extracts.where(F.col("extracted_at") == wall_clock(run_time)),
            run_time,
        )
    if not warehouse[REGISTER_SNAPSHOT].exists():
        return take_register_snapshot(warehouse, extracts, datetime(1970, 1, 1))
    return warehouse[REGISTER_SNAPSHOT].read()
