"""Streams that maintain the per-investor summary and SCD Type 2 history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.cash import signed_cash_flow
from starmart.functions.sums import sums_by_category, total
from starmart.operators.incremental import build_changelog
from starmart.operators.joins import union_all
from starmart.plans.history.dimensions import TYPE2_TABLE
from starmart.plans.history.maintenance import (
    SOURCE_RANKS,
    with_source_rank,
    repair_history,
)
from starmart.plans.intermediate import REPORTED_TYPES
from starmart.plans.raw import RawTables
from starmart.session import run_concurrently
from starmart.sources.merging import (
    BY_LOAD_QUARTER,
    merge_corrections,
    rewrite_partitions,
)
from starmart.sources.scratch import materialize, transient_scratch
from starmart.sources.tables import Warehouse
from starmart.streaming.landing import foreach_batch, read_table_stream
from starmart.streaming.replay import split_by_load_time, split_by_arrival, replay
from starmart.streaming.statuses import BY_INVESTOR, UPDATES_TABLE, advance_statuses
from starmart.streaming.transactions import TRANSACTIONS_TABLE

SUMMARY_MEASURES = (*REPORTED_TYPES, "net_cash")


def track_investor_summary(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Maintain `investor_summary_live` from transactions and status updates arriving in any order.

    The table includes every investor seen, since a later row may raise their commitment above zero.
    """
    events = union_all(
        read_table_stream(warehouse.spark, landing_dir, table)
        for table in (TRANSACTIONS_TABLE, UPDATES_TABLE)
    )
    return foreach_batch(events, warehouse, "investor_summary_live", _update_summary)


def _update_summary(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    report = warehouse["investor_summary_live"]
    applied_txns = warehouse["investor_summary_transactions"]
    updates = rows.where(F.col("update_id").isNotNull())
    transactions = rows.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "investor_id", "txn_type", "amount", "loaded_at"
    )

    def compute_changes() -> DataFrame:
        existing = applied_txns.read_if_exists()
        changes = build_changelog(
            existing, transactions, ["transaction_id"], "loaded_at"
        )
        return materialize(changes) if existing is None else changes

    steps = {
        "statuses": partial(
            advance_statuses, warehouse["investor_summary_candidates"], updates, batch
        ),
        "money": compute_changes,
    }
    with transient_scratch():
        statuses, changes = run_concurrently(rows.sparkSession, steps).values()
        investor_changes = changes.where(F.col("investor_id").isNotNull())
        keys = union_all(df.select("investor_id") for df in (investor_changes, updates))
        rewrite_partitions(
            report,
            keys,
            partial(_apply_deltas, _compute_deltas(investor_changes, statuses)),
            batch,
            BY_INVESTOR,
        )
        # Commit this last so that a retry computes the same retractions.
        merge_corrections(
            applied_txns, changes, ["transaction_id"], batch, BY_LOAD_QUARTER
        )


def _compute_deltas(changes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the measure deltas and the status, if any, for each investor in either input."""
    increments = (
        changes.withColumn("amount", F.col("amount") * F.col("sign"))
        .groupBy("investor_id")
        .agg(
            *sums_by_category("txn_type", "amount", REPORTED_TYPES),
            total(signed_cash_flow()).alias("net_cash"),
        )
    )
    return increments.join(statuses, "investor_id", "full").fillna(
        0, list(SUMMARY_MEASURES)
    )


def _apply_deltas(moves: DataFrame, report: DataFrame | None) -> DataFrame:
    if report is None:
        return moves.selectExpr(
            "investor_id", *SUMMARY_MEASURES, "status AS current_status"
        )
    before = report.select(F.struct("*").alias("before"))
    return moves.join(
        before, F.expr("investor_id <=> before.investor_id"), "full"
    ).selectExpr(
        "coalesce(investor_id, before.investor_id) AS investor_id",
        *(
            f"coalesce({name}, 0) + coalesce(before.{name}, 0) AS {name}"
            for name in SUMMARY_MEASURES
        ),
        "IF(update_id IS NULL, before.current_status, status) AS current_status",
    )


def track_investor_history(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Maintain the SCD Type 2 investor history so it matches a full rebuild, including late-arriving records."""
    sources = (
        with_source_rank(read_table_stream(warehouse.spark, landing_dir, table), table)
        for table in SOURCE_RANKS
    )
    return foreach_batch(union_all(sources), warehouse, TYPE2_TABLE, repair_history)


def stream_investor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay transactions and status updates, and return totals and status for investors with a commitment."""
    warehouse = Warehouse(spark)
    replay(
        warehouse,
        track_investor_summary,
        split_by_load_time(spark, source_dir, TRANSACTIONS_TABLE, UPDATES_TABLE),
    )
    return warehouse["investor_summary_live"].read().where("committed > 0")


def stream_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the investor feed followed by the incoming batch, and return the SCD Type 2 history."""
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark)
    feed_batches = [
        {"investor_feed": df}
        for df in split_by_arrival(raw["investor_feed"], "change_id", parts=2)
    ]
    replay(
        warehouse,
        track_investor_history,
        [*feed_batches, raw.several("incoming_batch")],
    )
    return warehouse[TYPE2_TABLE].read()
