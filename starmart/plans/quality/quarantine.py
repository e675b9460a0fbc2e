"""Publish the transactions that pass the assertions, and quarantine the rest with a reason."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import Expect, evaluate
from starmart.operators.joins import lookup, union_all
from starmart.plans import staging
from starmart.plans.intermediate import has_unknown_type, deduplicate_transactions
from starmart.plans.quality.assertions import cash_flow_checks
from starmart.plans.raw import TRANSACTION_TYPES, RawTables
from starmart.plans.warehouse.marts import (
    CASH_FLOW_COLUMNS,
    Dimensions,
    build_cash_flow_fact,
    store_cash_flows,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

PUBLISHED = "published"


def quarantine_rules() -> dict[str, Column]:
    """Map each quarantine reason to a predicate on a transaction's type, ids, surrogate keys or cash flow."""
    return {
        "bad_type": has_unknown_type(),
        "unknown_investor": F.col("investor_id").isNotNull()
        & F.col("investor_key").isNull(),
        "unknown_fund": F.col("fund_id").isNotNull() & F.col("fund_key").isNull(),
        "null_cash_flow": F.col("cash_flow").isNull(),
    }


def get_superseded_records(transactions: DataFrame) -> DataFrame:
    """Return the distinct records superseded by a later load of the same transaction."""
    # Few transactions are redelivered. Materializing them gives Spark their size, so it can broadcast them if they fit.
    redelivered = materialize(
        transactions.groupBy("transaction_id")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .where("first_load < last_load")
    )
    superseded = lookup(transactions, redelivered, ["transaction_id"], "inner").where(
        "loaded_at < last_load"
    )
    return superseded.select(*transactions.columns).distinct()


def validate_transactions(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each transaction's latest record as a fact row, with its raw columns and a `verdict`.

    The verdict is the first rule that the row violates, or `PUBLISHED` if it is valid.
    """
    raw_columns = ["investor_id", "fund_id", "loaded_at"]
    fact = build_cash_flow_fact(
        deduplicate_transactions(transactions),
        dimensions,
        raw_columns,
        drawn_from=transactions,
    )
    failure_reasons = [
        F.when(condition, name) for name, condition in quarantine_rules().items()
    ]
    return fact.withColumn("verdict", F.coalesce(*failure_reasons, F.lit(PUBLISHED)))


def require_clean(dimensions: Dimensions, fact: DataFrame) -> None:
    """Raise `ChecksFailed` unless the fact passes every assertion on transactions."""
    txn_type_check = Expect("fct_cash_flow", fact).accepted_values(
        "txn_type", TRANSACTION_TYPES
    )
    evaluate(
        [*cash_flow_checks(fact, dimensions.investor, dimensions.fund), txn_type_check]
    ).raise_if_failed()


def transactions_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split the raw transactions into a clean cash-flow fact and a quarantine table, and return each record's verdict.

    Follows write-audit-publish: the new fact is written and validated, then replaces the old one as the last step.
    """
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    transactions = raw["fund_transactions"]
    investors = staging.INVESTORS.stage(raw["investors"])
    dimensions = Dimensions.of(investors, raw["funds"], (transactions, "txn_date"))
    validated = materialize(validate_transactions(transactions, dimensions))
    is_valid = F.col("verdict") == PUBLISHED
    superseded = get_superseded_records(transactions).withColumn(
        "verdict", F.lit("superseded")
    )
    invalid_df = validated.where(~is_valid).select(*superseded.columns)
    quarantined = warehouse["transactions_quarantine"].replace(
        superseded.union(invalid_df)
    )
    valid_df = validated.where(is_valid)
    store_cash_flows(
        warehouse["fct_cash_flow"],
        valid_df.select(*CASH_FLOW_COLUMNS),
        partial(require_clean, dimensions),
    )
    return union_all([valid_df, quarantined]).select(
        "transaction_id", "loaded_at", "verdict"
    )
