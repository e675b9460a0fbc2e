"""Reports of the rows and values that violate assertions, so that they can be fixed at the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks
from starmart.operators.joins import union_all
from starmart.operators.star import KeyLookup, lookup_keys
from starmart.plans.intermediate import with_cash_flow
from starmart.plans.raw import ASSET_CLASSES, STATUSES, TRANSACTION_TYPES, RawTables
from starmart.plans.warehouse.marts import (
    build_fund_dimension,
    build_position_fact,
    build_shared_calendar,
)

# Columns that are required, or often assumed, to be unique.
UNIQUE_COLUMNS = (
    ("investors", "investor_id"),
    ("funds", "fund_id"),
    ("funds", "fund_name"),
    ("fund_transactions", "transaction_id"),
    ("investor_status_updates", "update_id"),
)
ACCEPTED_VALUES = {
    ("funds", "asset_class"): ASSET_CLASSES,
    ("fund_transactions", "txn_type"): TRANSACTION_TYPES,
    ("investor_status_updates", "status"): STATUSES,
}
FOREIGN_KEYS = {
    ("fund_transactions", "investor_id"): ("investors", "investor_id"),
    ("fund_transactions", "fund_id"): ("funds", "fund_id"),
    ("nav_monthly", "fund_id"): ("funds", "fund_id"),
    ("investor_status_updates", "investor_id"): ("investors", "investor_id"),
    ("investors", "referred_by_investor_id"): ("investors", "investor_id"),
}


def _location_columns(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate values in columns that should be unique, with their row counts."""
    raw = RawTables(spark, source_dir)
    return union_all(
        checks.unique(raw[table], column).select(
            *_location_columns(table, column),
            F.col(column).cast("string").alias("value"),
            "n"
        )
        for table, column in UNIQUE_COLUMNS
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the id and date of each row with a null state, NAV per unit or cash flow."""
    raw = RawTables(spark, source_dir)
    required_columns = [
        ("stg_investors", raw["investors"], "state", "investor_id", "signup_date"),
        (
            "stg_nav_monthly",
            raw["nav_monthly"],
            "nav_per_unit",
            "fund_id",
            "as_of_month",
        ),
        (
            "fct_cash_flow",
            with_cash_flow(raw["fund_transactions"]),
            "cash_flow",
            "transaction_id",
            "txn_date",
        ),
    ]
    return union_all(
        checks.not_null(df, column).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(row_id).alias("row_id"),
            F.col(row_date).alias("row_date"),
        )
        for model, df, column, row_id, row_date in required_columns
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the categorical values that do not exactly match an accepted value, with their row counts."""
    raw = RawTables(spark, source_dir)
    return union_all(
        checks.accepted_values(raw[table], column, accepted).select(
            *_location_columns(table, column), F.col(column).alias("value"), "n"
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows that reference an investor or fund that does not exist."""
    raw = RawTables(spark, source_dir)
    violations = []
    for (table, column), (parent, parent_column) in FOREIGN_KEYS.items():
        orphans = checks.relationships(raw[table], column, raw[parent], parent_column)
        row_id = F.col(orphans.columns[0]).alias("row_id")
        violations.append(
            orphans.select(
                *_location_columns(table, column),
                row_id,
                F.col(column).alias("missing_id")
            )
        )
    return union_all(violations)


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transactions and fund-months that have more than one fact row after the dimension lookups.

    A duplicate fund causes join fan-out in both facts, and all unknown funds share the null key.
    """
    raw = RawTables(spark, source_dir)
    transactions = raw["fund_transactions"]
    nav = raw["nav_monthly"]
    dim_fund = build_fund_dimension(raw["funds"])
    dim_date = build_shared_calendar(raw)
    lookups = [
        KeyLookup("fund_id", dim_fund, "fund_id", "fund_key"),
        KeyLookup("txn_date", dim_date, "date_day", "date_key"),
    ]
    duplicates = {
        "fct_cash_flow": checks.grain(
            lookup_keys(transactions, lookups), ["transaction_id"]
        ),
        "fct_position_monthly": checks.grain(
            build_position_fact(nav, dim_fund, dim_date), ["fund_key", "date_key"]
        ),
    }
    violations = union_all(
        df.withColumn("model", F.lit(model)) for model, df in duplicates.items()
    )
    return violations.select("model", "transaction_id", "fund_key", "date_key", "n")
