"""Apply newly landed deltas to an existing warehouse and report the changes made by each run."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cash import signed_cash_flow
from starmart.functions.sums import total
from starmart.operators.joins import union_all
from starmart.plans.raw import RawTables, loaded_before
from starmart.plans.warehouse.incremental import restate_monthly_totals
from starmart.session import run_concurrently
from starmart.sources.merging import append_unseen
from starmart.sources.tables import Warehouse

# Load-time window of each replayed run: the initial load, two deltas twice each, then the older delta again.
_FIRST_QUARTER = datetime(2025, 1, 1), datetime(2025, 4, 1)
_BEFORE = (None, _FIRST_QUARTER[0])
_AFTER = (_FIRST_QUARTER[1], None)
REPLAY_WINDOWS = (
    _BEFORE,
    _FIRST_QUARTER,
    _FIRST_QUARTER,
    _AFTER,
    _AFTER,
    _FIRST_QUARTER,
)


def refresh(
    warehouse: Warehouse,
    transactions: DataFrame,
    status_updates: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Apply a delta to `transactions`, `monthly_totals` and `status_history`. The first run creates them.

    Returns, for each table, the number of keys `inserted`, `updated` and `deleted`, and the resulting
    `row_count` and `net_cash`. Reapplying rows is a no-op, regardless of `batch_id`. Retry an
    interrupted run with the same `batch_id`; the report then covers the changes of all attempts.
    """
    actions = {
        "money": partial(restate_monthly_totals, warehouse, transactions, batch_id),
        "statuses": partial(
            append_unseen,
            warehouse["status_history"],
            status_updates,
            ["update_id"],
            batch_id,
        ),
    }
    restated, appended = run_concurrently(warehouse.spark, actions).values()
    metrics_by_table = {
        "transactions": [
            restated.transactions.selectExpr(
                "sign AS inserted", "int(sign < 0) AS updated", "0 AS deleted"
            ),
            warehouse["transactions"]
            .read()
            .select(signed_cash_flow().alias("net_cash")),
        ],
        "status_history": [
            appended.selectExpr("1 AS inserted", "0 AS updated", "0 AS deleted"),
            warehouse["status_history"].read().select(),
        ],
        "monthly_totals": [
            restated.totals.selectExpr(
                "int(old_count = 0) AS inserted",
                "int(old_count > 0 AND new_count > 0) AS updated",
                "int(new_count = 0) AS deleted",
            ),
            warehouse["monthly_totals"].read().select("net_cash"),
        ],
    }
    return union_all(
        _summarize_changes(name, *metrics) for name, metrics in metrics_by_table.items()
    )


def _summarize_changes(name: str, changes: DataFrame, stored: DataFrame) -> DataFrame:
    metrics = union_all(
        [changes, stored.select(F.lit(1).alias("row_count"), *stored.columns)]
    )
    return metrics.select(
        F.lit(name).alias("table_name"),
        *[total(column).alias(column) for column in metrics.columns],
    )


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[tuple[datetime | None, datetime | None]] = REPLAY_WINDOWS,
) -> DataFrame:
    """Replay refreshes with duplicate and out-of-order deltas, and report the changes per run and table."""
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    reports = []
    for run_no, (since, until) in enumerate(runs, 1):
        in_window = (
            loaded_before(until) & ~loaded_before(since)
            if since
            else loaded_before(until)
        )
        delta = raw["fund_transactions"].where(in_window), raw[
            "investor_status_updates"
        ].where(in_window)
        reports.append(
            refresh(warehouse, *delta, f"run-{run_no}").select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return union_all(reports)
