"""Incremental loads that rewrite only the partitions affected by new rows.

The jobs here replay historical loads from scratch. To apply a delta to an existing table, use
`load_new_cash_flows`, `restate_monthly_totals` or the functions in `starmart.sources.merging`.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cash import signed_cash_flow
from starmart.functions.dates import month_start
from starmart.functions.sums import total
from starmart.operators.incremental import (
    build_changelog,
    high_water_mark,
    is_after_high_water_mark,
    join_stored_rows,
)
from starmart.operators.ranking import latest_per_key
from starmart.plans.intermediate import deduplicate_transactions
from starmart.plans.raw import RawTables, loaded_before
from starmart.plans.warehouse.marts import (
    CASH_FLOW_COLUMNS,
    build_cash_flow_fact,
    extend_dimensions,
    merge_cash_flows,
    store_entity_dimensions,
)
from starmart.session import run_concurrently
from starmart.sources.merging import (
    BY_LOAD_QUARTER,
    DELETED,
    hash_partition_expr,
    rebalance_for_write,
    merge,
    merge_corrections,
    update,
)
from starmart.sources.scratch import transient_scratch
from starmart.sources.tables import Warehouse

# Rows that landed before this time are treated as already loaded; the rest form the delta.
LAST_LOAD_TIME = datetime(2025, 1, 1)
# Historical run times of the incremental fact load. None means a run at the current time.
YEARLY_LOAD_CUTOFFS = (
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2025, 1, 1),
    None,
)

MONTHLY_GRAIN = ("fund_id", "month_start")

_TRANSACTION_KEY = ["transaction_id"]


def load_new_cash_flows(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Merge transactions dated after the high-water mark into the cash-flow fact.

    Late-arriving, same-day and undated rows are skipped; `incremental_high_water` reports them. The
    high-water mark advances in the same write that stores the rows, so reruns are idempotent.
    """
    fact = warehouse["fct_cash_flow"]
    max_txn_date = high_water_mark(fact.read_if_exists(), "txn_date")
    new_rows = transactions.where(is_after_high_water_mark("txn_date", max_txn_date))
    dimensions = extend_dimensions(warehouse, new_rows)
    merge_cash_flows(
        fact,
        build_cash_flow_fact(
            deduplicate_transactions(new_rows), dimensions, drawn_from=new_rows
        ),
    )


def fct_cash_flow_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_times: Sequence[datetime | None] = YEARLY_LOAD_CUTOFFS,
) -> DataFrame:
    """Load the cash-flow fact incrementally, with each run reading the rows that landed before its run time."""
    raw_tables = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    store_entity_dimensions(warehouse, raw_tables)
    for run_time in run_times:
        load_new_cash_flows(
            warehouse, raw_tables["fund_transactions"].where(loaded_before(run_time))
        )
    return warehouse["fct_cash_flow"].read().select(*CASH_FLOW_COLUMNS)


def incremental_high_water(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_load: datetime = LAST_LOAD_TIME,
    lookback_days: int = 30,
) -> DataFrame:
    """Classify each newly landed row against the high-water mark: new, within the lookback window or missed."""
    transactions = RawTables(spark, source_dir)["fund_transactions"]
    target = Warehouse(spark, target_dir)["loaded_transactions"]
    target.replace(transactions.where(loaded_before(last_load)))
    max_txn_date = high_water_mark(target.read_if_exists(), "txn_date")
    outcome = (
        F.when(is_after_high_water_mark("txn_date", max_txn_date), "new")
        .when(
            is_after_high_water_mark("txn_date", max_txn_date, lookback_days),
            "lookback",
        )
        .otherwise("missed")
    )
    return transactions.where(~loaded_before(last_load)).select(
        "transaction_id",
        "loaded_at",
        "txn_date",
        F.lit(max_txn_date).cast("date").alias("high_water"),
        outcome.alias("outcome"),
    )


def incremental_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_load: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Load transactions up to `last_load`, upsert the rest, and label each row as kept, inserted or updated."""
    transactions = RawTables(spark, source_dir)["fund_transactions"]
    table = Warehouse(spark, target_dir)["current_transactions"]
    initial_rows = deduplicate_transactions(
        transactions.where(loaded_before(last_load))
    ).withColumn("action", F.lit("kept"))
    table.replace(rebalance_for_write(initial_rows, BY_LOAD_QUARTER), BY_LOAD_QUARTER)
    delta = deduplicate_transactions(
        transactions.where(~loaded_before(last_load))
    ).withColumn("action", F.lit("inserted"))
    merge(table, delta, _TRANSACTION_KEY, when_matched={"action": F.lit("updated")})
    return table.read()


def update_investor_states(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the investors, update their states from the incoming batch, and flag the rows that changed."""
    raw_tables = RawTables(spark, source_dir)
    merge_key = ["investor_id"]
    table = Warehouse(spark, target_dir)["investors"]
    partition_by = hash_partition_expr("investor_id")
    table.replace(
        rebalance_for_write(
            raw_tables["investors"].withColumn("updated", F.lit(False)), partition_by
        ),
        partition_by,
    )
    latest_states = latest_per_key(
        raw_tables["incoming_batch"], merge_key, ["changed_at", "change_id"]
    ).select(*merge_key, "state")
    new_state = F.col("source.state")
    state_changed = new_state.isNotNull() & ~new_state.eqNullSafe(F.col("state"))
    update(
        table,
        latest_states,
        merge_key,
        {"state": new_state, "updated": F.lit(True)},
        state_changed,
    )
    return table.read()


def monthly_totals(changelog: DataFrame) -> DataFrame:
    """Aggregate transaction count and net cash per fund and month, weighting each row by its `sign`."""
    return changelog.groupBy(
        "fund_id", month_start("txn_date").alias("month_start")
    ).agg(
        F.sum("sign").alias("txn_count"),
        total(F.col("sign") * signed_cash_flow()).alias("net_cash"),
    )


class Restatement(NamedTuple):
    """The result of applying a delta: the transaction changelog and the restated totals with old and new values."""

    transactions: DataFrame
    totals: DataFrame


def restate_monthly_totals(
    warehouse: Warehouse, delta: DataFrame, batch: str
) -> Restatement:
    """Upsert newly landed rows into `transactions` and apply them to `monthly_totals`. The first call creates both.

    A corrected row is retracted from its old group and added to its new one. Changes are logged before
    either table is modified, and each write is applied once per `batch`, so retries never double-count.
    """
    transactions = warehouse["transactions"]
    totals = warehouse["monthly_totals"]
    with transient_scratch():
        changelog = build_changelog(
            transactions.read_if_exists(), delta, _TRANSACTION_KEY, "loaded_at"
        )
        changelog = warehouse["transaction_changes"].append(changelog, batch)
    restatements = _compute_restatements(
        totals.read_if_exists(), monthly_totals(changelog)
    )
    restatements = warehouse["monthly_restatements"].append(restatements, batch)
    new_totals = restatements.selectExpr(
        *MONTHLY_GRAIN,
        "new_count AS txn_count",
        "new_net_cash AS net_cash",
        f"new_count = 0 AS {DELETED}",
    )
    merge_tasks = {
        "totals": partial(
            merge, totals, new_totals, MONTHLY_GRAIN, batch, "year(month_start)"
        ),
        "rows": partial(
            merge_corrections,
            transactions,
            changelog,
            _TRANSACTION_KEY,
            batch,
            BY_LOAD_QUARTER,
        ),
    }
    run_concurrently(warehouse.spark, merge_tasks)
    return Restatement(changelog, restatements)


def _compute_restatements(totals: DataFrame | None, increments: DataFrame) -> DataFrame:
    nonzero_increments = increments.where("txn_count != 0 OR net_cash != 0").selectExpr(
        *MONTHLY_GRAIN, "txn_count AS count_change", "net_cash AS cash_change"
    )
    return (
        join_stored_rows(
            nonzero_increments,
            increments.limit(0) if totals is None else totals,
            MONTHLY_GRAIN,
        )
        .fillna({"txn_count": 0, "net_cash": 0})
        .selectExpr(
            *MONTHLY_GRAIN,
            "txn_count AS old_count",
            "txn_count + count_change AS new_count",
            "net_cash AS old_net_cash",
            "net_cash + cash_change AS new_net_cash",
        )
    )


def monthly_totals_restatement(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_load: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Load fund-month totals up to `last_load`, apply new, late-arriving and corrected rows, and return the changes."""
    transactions = RawTables(spark, source_dir)["fund_transactions"]
    warehouse = Warehouse(spark, target_dir)
    is_before_cutoff = loaded_before(last_load)
    batch_suffix = f"{last_load:%Y%m%dT%H%M%S}"
    restate_monthly_totals(
        warehouse, transactions.where(is_before_cutoff), f"before-{batch_suffix}"
    )
    return restate_monthly_totals(
        warehouse, transactions.where(~is_before_cutoff), f"since-{batch_suffix}"
    ).totals
