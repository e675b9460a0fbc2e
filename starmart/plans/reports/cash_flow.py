"""Dimensional reports on the cash flow fact. As in the fact table, source rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.sums import sums_by_category, total
from starmart.operators import scd, summaries
from starmart.operators.joins import join_daily_as_of
from starmart.operators.measures import drill_across, sum_additive
from starmart.operators.star import join_date_roles
from starmart.plans import staging
from starmart.plans.history.dimensions import INVESTOR_FEED
from starmart.plans.intermediate import with_cash_flow, join_fund_attributes
from starmart.plans.raw import RawTables
from starmart.plans.warehouse.marts import build_shared_calendar
from starmart.sources.tables import Warehouse

SETTLEMENT_DAYS = 2
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _get_cash_flows(raw: RawTables) -> DataFrame:
    return with_cash_flow(raw["fund_transactions"]).withColumn(
        "month_start", month_start("txn_date")
    )


def _aggregate_cash_flows(raw: RawTables, *keys: str) -> DataFrame:
    return (
        _get_cash_flows(raw)
        .groupBy(*keys)
        .agg(F.count("*").alias("txn_count"), F.sum("cash_flow").alias("cash_flow"))
    )


def cash_flow_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate amounts and cash flow by month, asset class, investor state and transaction type."""
    raw = RawTables(spark, source_dir)
    dimensions = {
        "fund_id": raw["funds"],
        "investor_id": staging.INVESTORS.stage(raw["investors"]),
    }
    keys = ["month_start", "asset_class", "state", "txn_type"]
    totals = sum_additive(
        _get_cash_flows(raw), dimensions, keys, ["amount", "cash_flow"]
    )
    return totals.withColumnRenamed("row_count", "txn_count")


def cash_flow_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up cash flow by fund (depth 3), manager (2) and asset class (1), with a grand total (0)."""
    raw = RawTables(spark, source_dir)
    levels = ["asset_class", "manager", "fund_id"]
    # Pre-aggregate to positions so that fewer rows are joined and expanded for each rollup level.
    positions = _aggregate_cash_flows(raw, "fund_id", "investor_id")
    return (
        join_fund_attributes(positions, raw["funds"], "asset_class", "manager")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("investor_id").alias("investor_count"),
            total("cash_flow").alias("net_cash"),
        )
        .select("depth", *levels, "txn_count", "investor_count", "net_cash")
    )


def cash_flow_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cash flow by the investor's state as of the transaction date and by their current state."""
    raw = RawTables(spark, source_dir)
    dated_feed = raw["investor_feed"].where(F.col("changed_at").isNotNull())
    observations = scd.observations(dated_feed, INVESTOR_FEED)
    historical_states = observations.selectExpr(
        "investor_id", "changed_at", "state AS historical_state"
    )
    current_states = scd.type1(dated_feed, INVESTOR_FEED).selectExpr(
        "investor_id", "state AS current_state"
    )
    # Pre-aggregate to at most one row per investor and day so both joins can share one shuffle by investor.
    daily_flows = _aggregate_cash_flows(raw, "investor_id", "txn_date")
    enriched = join_daily_as_of(
        daily_flows, historical_states, ["investor_id"], "txn_date", "changed_at"
    )
    enriched = enriched.join(current_states, "investor_id", "left")
    return enriched.groupBy("historical_state", "current_state").agg(
        F.sum("txn_count").alias("txn_count"),
        F.count_distinct("investor_id").alias("investor_count"),
        total("cash_flow").alias("net_cash"),
    )


def fund_month_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine transaction and NAV measures for each known fund and month."""
    raw = RawTables(spark, source_dir)
    flows = _get_cash_flows(raw).where(F.col("txn_date").isNotNull())
    nav = raw["nav_monthly"].withColumn("month_start", month_start("as_of_month"))
    measures = [
        F.count("txn_date").alias("txn_count"),
        *sums_by_category("txn_type", "amount", {"committed": "subscription"}),
        total("cash_flow").alias("net_cash"),
        F.avg("nav_per_unit").alias("avg_nav"),
    ]
    monthly_metrics = drill_across([flows, nav], ["fund_id", "month_start"], measures)
    return join_fund_attributes(
        monthly_metrics, raw["funds"], "asset_class", known_only=True
    ).select(
        "fund_id",
        "month_start",
        "asset_class",
        "txn_count",
        "committed",
        "net_cash",
        "avg_nav",
    )


def date_role_play(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every transaction row with calendar attributes for its trade and settlement dates."""
    raw = RawTables(spark, source_dir)
    txn_dates = raw["fund_transactions"].select(
        "transaction_id",
        "txn_date",
        F.date_add("txn_date", SETTLEMENT_DAYS).alias("settle_date"),
    )
    roles = {"trade": "txn_date", "settle": "settle_date"}
    enriched = join_date_roles(
        txn_dates,
        build_shared_calendar(raw),
        roles,
        ["date_key", "month_start", "is_weekend"],
    )
    return enriched.drop(*roles.values())


def approx_active_investors(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct investors per asset class for each month and the twelve-month window ending with it.

    One HyperLogLog sketch per month and asset class is written to `active_investor_sketches`. The
    sketches can be merged to cover any other range of months without rescanning the transactions.
    """
    raw = RawTables(spark, source_dir)
    keys = ["month_start", "asset_class"]
    flows = _get_cash_flows(raw).where(
        "investor_id IS NOT NULL AND txn_date IS NOT NULL"
    )
    measures = {
        "txn_count": summaries.count_of(),
        "investors": summaries.distinct_sketch("investor_id"),
    }
    monthly_summary = summaries.summarize(
        join_fund_attributes(flows, raw["funds"], "asset_class"), keys, measures
    )
    sketches = Warehouse(spark, target_dir)["active_investor_sketches"].replace(
        monthly_summary
    )
    is_report_month = F.col("months_later") == 0
    return (
        sketches.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .withColumn("month_start", F.add_months("month_start", "months_later"))
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_report_month, F.col("txn_count"))).alias("txn_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("investors"))).alias(
                "month_investors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("investors")).alias("year_investors"),
        )
        .where(F.col("txn_count").isNotNull())
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate amount quantiles per asset class and transaction type using mergeable KLL sketches."""
    raw = RawTables(spark, source_dir)
    keys = ["asset_class", "txn_type"]
    transactions = raw["fund_transactions"].where(F.col("amount").isNotNull())
    measures = {
        "n": summaries.count_of(),
        "min_amount": summaries.least_of("amount"),
        "amounts": summaries.quantile_sketch("amount"),
        "max_amount": summaries.greatest_of("amount"),
    }
    summary = summaries.summarize(
        join_fund_attributes(transactions, raw["funds"], "asset_class"), keys, measures
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("amounts", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return summary.select(*keys, "n", "min_amount", *estimates, "max_amount")
