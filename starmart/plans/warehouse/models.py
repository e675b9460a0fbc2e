"""Standalone staging and intermediate models for inspection and ad hoc use."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import month_start
from starmart.functions.keys import surrogate_key
from starmart.plans import staging
from starmart.plans.intermediate import (
    get_current_statuses,
    deduplicate_status_messages,
    with_cash_flow,
)
from starmart.plans.raw import RawTables
from starmart.sources.merging import rebalance_for_write
from starmart.sources.tables import Warehouse


def landed_investors_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish `stg_investors` as a non-materialized view over the landed table and return it."""
    staging.INVESTORS.publish(RawTables(spark, source_dir)["investors"])
    return spark.table(staging.INVESTORS.view)


def transactions_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every transaction row with its signed cash flow."""
    return with_cash_flow(
        staging.TRANSACTIONS.stage(RawTables(spark, source_dir)["fund_transactions"])
    )


def transactions_by_month(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the signed transactions partitioned by `txn_month`, so queries filtered by month can prune partitions."""
    df = transactions_signed(spark, source_dir).withColumn(
        "txn_month", month_start("txn_date")
    )
    return Warehouse(spark, target_dir)["transactions_by_month"].replace(
        rebalance_for_write(df, "txn_month"), "txn_month"
    )


def status_deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the status feed, keeping the first occurrence of each message."""
    updates = RawTables(spark, source_dir)["investor_status_updates"]
    return deduplicate_status_messages(staging.STATUS_UPDATES.stage(updates))


def status_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each investor's current accreditation status and the update that set it."""
    current_statuses = get_current_statuses(
        RawTables(spark, source_dir)["investor_status_updates"]
    )
    return current_statuses.select("investor_id", "status", "updated_at", "update_id")


def position_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a deterministic hashed surrogate key for each distinct investor-fund pair, including null IDs."""
    positions = (
        RawTables(spark, source_dir)["fund_transactions"]
        .select("investor_id", "fund_id")
        .distinct()
    )
    return positions.select(
        surrogate_key("investor_id", "fund_id").alias("position_key"), "*"
    )
