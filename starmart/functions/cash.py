"""Cash-flow sign convention, from the investor's perspective."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types for payments from the investor (paid in) and to the investor (paid out).
PAID_IN_TYPES = ("capital_call", "fee")
PAID_OUT_TYPES = ("distribution", "redemption")


def signed_cash_flow(
    type_column: str = "txn_type", amount_column: str = "amount"
) -> Column:
    """Return the negated amount for investor outflows, the amount for inflows, and 0 otherwise.

    A subscription is a commitment and moves no cash. An inflow or outflow with a null amount yields null.
    """
    txn_type = F.col(type_column)
    amount = F.col(amount_column)
    return (
        F.when(txn_type.isin(*PAID_IN_TYPES), -amount)
        .when(txn_type.isin(*PAID_OUT_TYPES), amount)
        .otherwise(0)
    )
