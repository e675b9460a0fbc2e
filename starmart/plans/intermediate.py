"""Business rules shared by several jobs. They are inlined into each plan and never materialized."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.cash import signed_cash_flow
from starmart.operators.joins import lookup
from starmart.operators.ranking import earliest_per_key, latest_per_key, top_per_key
from starmart.plans.raw import TRANSACTION_TYPES

# Maps each amount column in the investor reports to the transaction type it sums.
REPORTED_TYPES = {
    "committed": "subscription",
    "called": "capital_call",
    "distributed": "distribution",
    "fees": "fee",
}

# Deduplication key: status updates that match on these columns are redeliveries of the same message.
MESSAGE_KEY = ("investor_id", "status", "updated_at")


def with_cash_flow(transactions: DataFrame) -> DataFrame:
    """Add the signed `cash_flow` column."""
    return transactions.withColumn("cash_flow", signed_cash_flow())


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each transaction."""
    return latest_per_key(transactions, ["transaction_id"], ["loaded_at"])


def has_unknown_type() -> Column:
    """Return true if `txn_type` is not in `TRANSACTION_TYPES`, or null if `txn_type` is null."""
    return ~F.col("txn_type").isin(*TRANSACTION_TYPES)


def join_fund_attributes(
    df: DataFrame, funds: DataFrame, *attributes: str, known_only: bool = False
) -> DataFrame:
    """Join fund attributes on `fund_id`. Unmatched rows get nulls, or are dropped if `known_only` is set."""
    return lookup(
        df,
        funds.select("fund_id", *attributes),
        ["fund_id"],
        "inner" if known_only else "left",
    )


def get_monthly_unit_prices(nav: DataFrame) -> DataFrame:
    """Return one `price` per fund and `as_of_month`.

    The source does not indicate which of a month's values is the latest, so the lowest positive one is used.
    """
    positive_nav = nav.where(F.col("nav_per_unit") > 0)
    return positive_nav.groupBy("fund_id", "as_of_month").agg(
        F.min("nav_per_unit").alias("price")
    )


def deduplicate_status_messages(updates: DataFrame) -> DataFrame:
    """Return the first delivery (lowest `update_id`) of each status message."""
    return earliest_per_key(updates, MESSAGE_KEY, ["update_id"])


def get_status_candidates(
    updates: DataFrame, key: Sequence[str] = ("investor_id",)
) -> DataFrame:
    """Return the updates that can be current: the first delivery of the latest message per key and status.

    Reapplying this to the union of two candidate sets gives the same result as applying it to all
    their updates, so the candidates are the only state a streaming job needs to keep.
    """
    order = [F.desc_nulls_last("updated_at"), F.asc_nulls_last("update_id")]
    return top_per_key(updates, [*key, "status"], order)


def get_current_statuses(
    updates: DataFrame, key: Sequence[str] = ("investor_id",)
) -> DataFrame:
    """Return the latest update for each key by `updated_at`, breaking ties by the highest `update_id`.

    A redelivered message keeps its first `update_id`, so A, B, A at the same timestamp resolves to B.
    """
    return select_latest_candidates(get_status_candidates(updates, key), key)


def select_latest_candidates(
    candidates: DataFrame, key: Sequence[str] = ("investor_id",)
) -> DataFrame:
    """Return the current status for each key from the output of `get_status_candidates`."""
    return latest_per_key(candidates, key, ["updated_at", "update_id", "status"])
