"""Reports with one row per investor or cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cash import signed_cash_flow
from starmart.functions.dates import month_start
from starmart.functions.sums import sums_by_category, total
from starmart.operators.checks import require_identifiers
from starmart.operators.joins import union_all
from starmart.operators.ranking import latest_per_key, top_group_per_key
from starmart.operators.reconcile import row_count_difference, value_differences
from starmart.plans import staging
from starmart.plans.intermediate import (
    REPORTED_TYPES,
    get_current_statuses,
    deduplicate_transactions,
    join_fund_attributes,
)
from starmart.plans.raw import RawTables
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

EARLY_SUBSCRIPTION_DAYS = 90


def aggregate_investor_totals(
    transactions: DataFrame, absent_as_zero: bool = True
) -> DataFrame:
    """Aggregate each investor's totals by transaction type, net cash and fund count in one pass over all rows."""
    return transactions.groupBy("investor_id").agg(
        *sums_by_category("txn_type", "amount", REPORTED_TYPES, absent_as_zero),
        total(signed_cash_flow()).alias("net_cash"),
        F.count_distinct("fund_id").alias("fund_count"),
    )


def get_top_asset_classes(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each investor's `top_asset_class` by distributions from known funds, with its `distributed` total."""
    fund_totals = (
        transactions.where("txn_type = 'distribution' AND investor_id IS NOT NULL")
        .groupBy("investor_id", "fund_id")
        .agg(F.sum("amount").alias("distributed"))
    )
    enriched = join_fund_attributes(fund_totals, funds, "asset_class", known_only=True)
    top_classes = top_group_per_key(
        enriched, ["investor_id"], "asset_class", "distributed"
    )
    return top_classes.withColumnRenamed("asset_class", "top_asset_class")


def _build_report(raw: RawTables, totals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join totals and statuses to known investors with a commitment. Each join input has one row per investor."""
    investors = staging.INVESTORS.stage(raw["investors"]).selectExpr(
        "investor_id", "full_name AS investor", "state"
    )
    current_statuses = statuses.selectExpr("investor_id", "status AS current_status")
    return investors.join(totals.where("committed > 0"), "investor_id").join(
        current_statuses, "investor_id", "left"
    )


def build_summary_report(raw: RawTables) -> DataFrame:
    """Build the investor report. Missing totals default to 0 and re-sent status messages are deduplicated."""
    totals = aggregate_investor_totals(raw["fund_transactions"])
    return _build_report(
        raw, totals, get_current_statuses(raw["investor_status_updates"])
    )


def aggregate_legacy_totals(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the `aggregate_investor_totals` metrics and the top asset class by distributions in a single scan.

    Totals by investor and fund are rolled up by asset class, then by investor. Missing transaction types yield null.
    """
    metric_cols = [*REPORTED_TYPES, "net_cash", "fund_count"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    fund_totals = transactions.groupBy("investor_id", "fund_id").agg(
        *sums_by_category("txn_type", "amount", REPORTED_TYPES, absent_as_zero=False),
        total(signed_cash_flow()).alias("net_cash"),
        F.col("fund_id").isNotNull().cast("long").alias("fund_count"),
        F.bool_or(F.col("txn_type") == "distribution").alias("has_paid"),
    )
    enriched = join_fund_attributes(
        fund_totals,
        funds.withColumn("is_known", F.lit(True)),
        "asset_class",
        "is_known",
    )
    has_distribution = F.bool_or("has_paid").alias("has_paid")
    class_totals = enriched.groupBy("investor_id", "is_known", "asset_class").agg(
        *sum_exprs, has_distribution
    )
    # Order by distributed amount descending, then asset class ascending, with nulls last in both.
    sort_key = F.struct(
        F.isnull("distributed"),
        F.bitwise_not("distributed"),
        F.isnull("asset_class"),
        "asset_class",
    )
    top_class = F.min(F.when(F.col("is_known") & F.col("has_paid"), sort_key))[
        "asset_class"
    ]
    return class_totals.groupBy("investor_id").agg(
        *sum_exprs, top_class.alias("top_asset_class")
    )


def build_legacy_report(raw: RawTables) -> DataFrame:
    """Build the legacy investor report. Missing totals stay null and status updates are not deduplicated."""
    latest_statuses = latest_per_key(
        raw["investor_status_updates"], ["investor_id"], ["updated_at", "update_id"]
    )
    return _build_report(
        raw,
        aggregate_legacy_totals(raw["fund_transactions"], raw["funds"]),
        latest_statuses,
    )


def investor_summary(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each investor's totals and status to the summary mart and return it by descending commitment."""
    table_name = "mart_investor_summary"
    summary = Warehouse(spark, target_dir)[table_name].replace(
        build_summary_report(RawTables(spark, source_dir)),
        audit=partial(require_identifiers, table_name, ["investor_id"]),
    )
    return summary.orderBy(F.desc("committed"), "investor_id")


def investor_report_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the legacy investor report, with nullable totals and top asset class, by descending commitment."""
    return (
        build_legacy_report(RawTables(spark, source_dir))
        .select(
            "investor_id",
            "investor",
            F.col("state").alias("st"),
            *REPORTED_TYPES,
            "net_cash",
            "current_status",
            "fund_count",
            "top_asset_class",
        )
        .orderBy(F.desc("committed"), "investor_id")
    )


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every value that differs between the legacy and summary investor reports.

    An investor missing from one report is listed under '(row)', and a row count mismatch under '(row count)'.
    """
    raw = RawTables(spark, source_dir)
    reports = {
        "legacy": build_legacy_report(raw).drop("top_asset_class"),
        "summary": build_summary_report(raw),
    }
    materialized = run_concurrently(
        spark, {name: partial(materialize, df) for name, df in reports.items()}
    )
    report_pair = materialized["legacy"], materialized["summary"]
    differences = union_all(
        [
            value_differences(*report_pair, ["investor_id"]),
            row_count_difference(*report_pair),
        ]
    )
    return differences.withColumnsRenamed(
        {"old_value": "legacy_value", "new_value": "summary_value"}
    )


def investor_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report metrics for every investor ID in the transactions, including unknown and null IDs."""
    return aggregate_investor_totals(RawTables(spark, source_dir)["fund_transactions"])


def top_asset_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each investor's top asset class by distributions, with the amount distributed."""
    raw = RawTables(spark, source_dir)
    return get_top_asset_classes(raw["fund_transactions"], raw["funds"])


def signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count investors, subscribers and early subscribers and sum commitments by signup month and referral source."""
    raw = RawTables(spark, source_dir)
    daily_subscriptions = (
        deduplicate_transactions(raw["fund_transactions"])
        .where("txn_type = 'subscription'")
        .groupBy("investor_id", "txn_date")
        .agg(total("amount").alias("amount"))
    )
    is_early = F.datediff("txn_date", "signup_date").between(0, EARLY_SUBSCRIPTION_DAYS)
    investor_totals = (
        raw["investors"]
        .join(daily_subscriptions, "investor_id", "left")
        .groupBy("investor_id", "signup_date", "referral_source")
        .agg(F.sum("amount").alias("committed"), F.bool_or(is_early).alias("early"))
    )
    return investor_totals.groupBy(
        month_start("signup_date").alias("signup_month"), "referral_source"
    ).agg(
        F.count("*").alias("investor_count"),
        F.count("committed").alias("subscribed"),
        F.count_if("early").alias(f"subscribed_in_{EARLY_SUBSCRIPTION_DAYS}_days"),
        total("committed").alias("committed"),
    )
