"""Fund net asset value (NAV) and return reports.

Rows are pre-aggregated to one per fund and month, or fund and day. The size of a fund's window
partition or array is therefore bounded by its date range, regardless of its input row count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_number, month_start
from starmart.functions.returns import internal_rate_of_return
from starmart.functions.sums import total
from starmart.operators.measures import average_over_time, sum_within_period
from starmart.operators.timeline import Timeline
from starmart.plans.intermediate import (
    deduplicate_transactions,
    with_cash_flow,
    join_fund_attributes,
)
from starmart.plans.raw import RawTables


def _get_monthly_nav(nav: DataFrame) -> DataFrame:
    """Return the minimum `nav_per_unit` for each fund and calendar month."""
    grouped = nav.groupBy("fund_id", month_start("as_of_month").alias("month_start"))
    return grouped.agg(F.min("nav_per_unit").alias("nav_per_unit"))


def nav_average_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fund's average NAV per unit over the months that have a valuation."""
    nav = RawTables(spark, source_dir)["nav_monthly"]
    return average_over_time(
        nav, ["fund_id"], "as_of_month", "nav_per_unit"
    ).withColumnsRenamed(
        {
            "average": "avg_nav",
            "first_period": "first_month",
            "last_period": "last_month",
        }
    )


def nav_total_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum NAV per unit across funds for each asset class and month."""
    raw = RawTables(spark, source_dir)
    enriched = join_fund_attributes(raw["nav_monthly"], raw["funds"], "asset_class")
    totals = sum_within_period(
        enriched, "fund_id", "as_of_month", ["asset_class"], "nav_per_unit"
    )
    return totals.withColumnsRenamed(
        {"entity_count": "fund_count", "total": "total_nav"}
    )


def nav_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill missing months in each fund's NAV series, recording each value's age in `months_stale`."""
    monthly_nav = _get_monthly_nav(
        RawTables(spark, source_dir)["nav_monthly"].where("nav_per_unit IS NOT NULL")
    )
    timeline = Timeline.of(monthly_nav, ["fund_id"], ["month_start"]).with_next(
        "next_month", F.col("month_start")
    )
    months_to_fill = F.coalesce(
        month_number("next_month") - month_number("month_start") - 1, F.lit(0)
    )
    return (
        timeline.frame()
        .withColumn("months_stale", F.explode(F.sequence(F.lit(0), months_to_fill)))
        .withColumn("month_start", F.add_months("month_start", "months_stale"))
        .drop("next_month")
    )


def nav_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each known fund's cumulative and annualized growth factors and maximum drawdown."""
    raw = RawTables(spark, source_dir)
    unit_nav = F.col("nav_per_unit")
    running_peak = F.max(unit_nav).over(
        Window.partitionBy("fund_id").orderBy("month_start")
    )
    fund_metrics = (
        _get_monthly_nav(raw["nav_monthly"].where(unit_nav > 0))
        .withColumn("drawdown", 1 - unit_nav / running_peak)
        .groupBy("fund_id")
        .agg(
            (
                month_number(F.max("month_start")) - month_number(F.min("month_start"))
            ).alias("months_spanned"),
            (
                F.max_by(unit_nav, "month_start") / F.min_by(unit_nav, "month_start")
            ).alias("growth"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
    return fund_metrics.join(raw["funds"], "fund_id", "left_semi").selectExpr(
        "fund_id",
        "months_spanned",
        "growth",
        "pow(growth, try_divide(12, months_spanned)) AS annual_growth",
        "max_drawdown",
    )


def fund_irr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each known fund's annual internal rate of return (IRR) from its investors' cash flows.

    Called capital that has not been redeemed is the `residual`, treated as repaid at cost on the last cash flow date.
    """
    raw = RawTables(spark, source_dir)
    flows = with_cash_flow(deduplicate_transactions(raw["fund_transactions"]))
    invested = F.when(
        F.col("txn_type").isin("capital_call", "redemption"), -F.col("cash_flow")
    )
    daily_flows = (
        flows.where("txn_date IS NOT NULL AND cash_flow != 0")
        .groupBy("fund_id", F.unix_date("txn_date").alias("day"))
        .agg(
            F.count("*").alias("flow_count"),
            F.sum("cash_flow").alias("cash"),
            total(invested).alias("invested"),
        )
    )
    window = Window.partitionBy("fund_id")
    terminal_value = F.when(
        F.col("day") == F.col("last_day"), F.col("residual")
    ).otherwise(0)
    fund_flows = (
        daily_flows.withColumns(
            {
                "residual": F.greatest(F.sum("invested").over(window), F.lit(0)),
                "last_day": F.max("day").over(window),
            }
        )
        .withColumn("cash", (F.col("cash") + terminal_value).cast("double"))
        .groupBy("fund_id")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            F.max("residual").alias("residual"),
            F.sort_array(
                F.collect_list(F.when(F.col("cash") != 0, F.struct("day", "cash")))
            ).alias("flows"),
        )
    )
    return fund_flows.join(raw["funds"], "fund_id", "left_semi").select(
        "fund_id",
        "flow_count",
        "residual",
        internal_rate_of_return(F.col("flows")).alias("irr"),
    )
