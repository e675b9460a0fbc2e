"""Accumulating snapshot fact: one row per investor and fund, with milestones updated as transactions land."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.sums import sums_by_category
from starmart.operators.incremental import build_changelog, upsert
from starmart.operators.joins import semi_join
from starmart.plans.raw import RawTables, loaded_before
from starmart.plans.warehouse.incremental import LAST_LOAD_TIME
from starmart.session import cached
from starmart.sources.merging import BY_LOAD_QUARTER, DELETED, merge
from starmart.sources.scratch import transient_scratch
from starmart.sources.tables import Warehouse

FACT_TABLE = "fct_commitment_lifecycle"
POSITION_KEY = ["investor_id", "fund_id"]

_TRANSACTION_KEY = ["transaction_id"]
_MEASURE_TXN_TYPES = {
    "subscribed": "subscription",
    "called": "capital_call",
    "distributed": "distribution",
    "redeemed": "redemption",
}


def compute_milestones(transactions: DataFrame) -> DataFrame:
    """Compute the commitment and milestone dates of each subscribed position from deduplicated transactions.

    Only rows with a date and a positive amount are included. They are pre-aggregated by day, so the size
    of a position's window partition is bounded by the number of days, regardless of its row count.
    """
    valid_rows = transactions.dropna(subset=[*POSITION_KEY, "txn_date"]).where(
        "amount > 0"
    )
    daily_totals = valid_rows.groupBy(*POSITION_KEY, "txn_date").agg(
        *sums_by_category("txn_type", "amount", _MEASURE_TXN_TYPES)
    )
    running_window = Window.partitionBy(*POSITION_KEY).orderBy("txn_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    returned_to_date = F.sum(F.col("distributed") + F.col("redeemed")).over(
        running_window
    )
    total_called = F.sum("called").over(full_window)
    daily_status = daily_totals.withColumns(
        {
            "is_fully_called": F.sum("called").over(running_window)
            >= F.sum("subscribed").over(full_window),
            "is_paid_back": (total_called > 0) & (returned_to_date >= total_called),
        }
    )

    def first_date_where(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col("txn_date")))

    milestones = daily_status.groupBy(*POSITION_KEY).agg(
        F.sum("subscribed").alias("committed"),
        first_date_where("subscribed > 0").alias("subscribed_on"),
        first_date_where("called > 0").alias("first_call_on"),
        first_date_where("is_fully_called").alias("fully_called_on"),
        first_date_where("distributed > 0").alias("first_distribution_on"),
        first_date_where("redeemed > 0").alias("first_redemption_on"),
        first_date_where("is_paid_back").alias("paid_back_on"),
    )
    return milestones.where("committed > 0").withColumn(
        "days_to_payback", F.datediff("paid_back_on", "first_call_on")
    )


def revise_lifecycle(warehouse: Warehouse, delta: DataFrame) -> None:
    """Recompute the positions that gain or lose a transaction in the delta. The first call creates the fact.

    The underlying transactions are written last, so retrying an interrupted run recomputes the same
    positions, and repeating a completed run is a no-op.
    """
    fact = warehouse[FACT_TABLE]
    ledger = warehouse[f"{FACT_TABLE}_transactions"]
    existing_rows = ledger.read_if_exists()
    with transient_scratch(), cached(
        build_changelog(existing_rows, delta, _TRANSACTION_KEY, "loaded_at")
    ) as changelog:
        upserts = changelog.where("sign > 0").drop("sign")
        if existing_rows is None:
            milestones = compute_milestones(upserts)
        else:
            affected_keys = changelog.select(*POSITION_KEY).dropna().distinct()
            milestones = affected_keys.join(
                compute_milestones(
                    upsert(
                        semi_join(existing_rows, affected_keys, POSITION_KEY),
                        upserts,
                        _TRANSACTION_KEY,
                    )
                ),
                POSITION_KEY,
                "left",
            )
        merge(
            fact,
            milestones.withColumn(DELETED, F.isnull("committed")),
            POSITION_KEY,
            partition_by="year(subscribed_on)",
        )
        merge(ledger, upserts, _TRANSACTION_KEY, partition_by=BY_LOAD_QUARTER)


def fct_commitment_lifecycle(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_load: datetime = LAST_LOAD_TIME,
) -> DataFrame:
    """Load each commitment's milestones up to `last_load`, then update them with the rows that landed since."""
    transactions = RawTables(spark, source_dir)["fund_transactions"]
    warehouse = Warehouse(spark, target_dir)
    revise_lifecycle(warehouse, transactions.where(loaded_before(last_load)))
    revise_lifecycle(warehouse, transactions.where(~loaded_before(last_load)))
    return warehouse[FACT_TABLE].read()
