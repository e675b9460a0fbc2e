"""Referral hierarchy reports that traverse `referred_by_investor_id` to any depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.hierarchy import descendant_totals, find_roots
from starmart.plans.intermediate import deduplicate_transactions
from starmart.plans.raw import RawTables


def referral_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the root of each investor's referral chain. Chains that reach a cycle have no root."""
    return find_roots(
        RawTables(spark, source_dir)["investors"],
        "investor_id",
        "referred_by_investor_id",
    )


def referral_downline_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each referrer's direct and indirect referrals and sum their commitments."""
    raw = RawTables(spark, source_dir)
    commitments = (
        deduplicate_transactions(raw["fund_transactions"])
        .where("txn_type = 'subscription'")
        .groupBy("investor_id")
        .agg(F.sum("amount").alias("weight"))
    )
    totals = descendant_totals(
        raw["investors"], "investor_id", "referred_by_investor_id", commitments
    )
    return totals.withColumnsRenamed(
        {
            "children": "direct_referrals",
            "descendants": "downline_size",
            "total": "downline_committed",
        }
    )
