"""Investor account reports: positions, ledgers and valuations. Corrected transactions are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import sums_by_category
from starmart.operators.joins import join_as_of, lookup
from starmart.operators.timeline import Timeline
from starmart.plans.intermediate import (
    deduplicate_transactions,
    get_monthly_unit_prices,
    with_cash_flow,
)
from starmart.plans.raw import RawTables
from starmart.sources.scratch import materialize

POSITION_TYPES = {
    "committed": "subscription",
    "called": "capital_call",
    "distributed": "distribution",
    "redeemed": "redemption",
    "fees": "fee",
}
TRADE_TYPES = {"units_bought": "capital_call", "units_sold": "redemption"}


def investor_fund_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the commitment, amounts paid in and out, and unfunded commitment per investor and fund."""
    transactions = deduplicate_transactions(
        RawTables(spark, source_dir)["fund_transactions"]
    )
    return (
        transactions.where("investor_id IS NOT NULL AND fund_id IS NOT NULL")
        .groupBy("investor_id", "fund_id")
        .agg(*sums_by_category("txn_type", "amount", POSITION_TYPES))
        .selectExpr(
            "*",
            "committed - called AS unfunded",
            "CASE WHEN called > 0 THEN (distributed + redeemed) / called END AS returned_ratio",
        )
    )


def capital_account_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each investor's dated transactions with an entry number and a running cash balance.

    A nominee account can heavily skew the data; `Timeline` distributes its rows across tasks.
    """
    entries = (
        with_cash_flow(
            deduplicate_transactions(RawTables(spark, source_dir)["fund_transactions"])
        )
        .where("investor_id IS NOT NULL AND txn_date IS NOT NULL")
        .select("transaction_id", "investor_id", "txn_date", "cash_flow")
    )
    return (
        Timeline.of(entries, ["investor_id"], ["txn_date", "transaction_id"])
        .with_running_totals({"entry_no": F.lit(1), "balance": F.col("cash_flow")})
        .frame()
        .select(
            "transaction_id",
            "investor_id",
            "txn_date",
            "entry_no",
            "cash_flow",
            "balance",
        )
    )


def holdings_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert trades to units at the price as of the trade date and value each holding at the latest price."""
    raw = RawTables(spark, source_dir)
    prices = get_monthly_unit_prices(raw["nav_monthly"])
    trades = materialize(
        deduplicate_transactions(raw["fund_transactions"])
        .where(F.col("txn_type").isin(*TRADE_TYPES.values()))
        .dropna(subset=["investor_id", "fund_id", "amount"])
        .drop("transaction_id", "loaded_at")
    )
    holdings = (
        join_as_of(trades, prices, ["fund_id"], "txn_date", "as_of_month")
        .withColumn("units", F.col("amount") / F.col("price"))
        .groupBy("investor_id", "fund_id")
        .agg(
            *sums_by_category("txn_type", "units", TRADE_TYPES),
            F.count_if(F.col("price").isNull()).alias("unpriced"),
        )
    )
    latest_prices = prices.groupBy("fund_id").agg(
        F.max_by("price", "as_of_month").alias("latest_nav")
    )
    holdings_with_nav = lookup(holdings, latest_prices, ["fund_id"])
    return holdings_with_nav.withColumn(
        "market_value", F.expr("(units_bought - units_sold) * latest_nav")
    )
