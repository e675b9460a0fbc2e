"""Internal rate of return (IRR) for an array of dated cash flows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
DAYS_PER_YEAR = 365
# Enough iterations to converge to within 2e-7 of the true rate.
BISECTION_ITERATIONS = 25


def internal_rate_of_return(flows: Column) -> Column:
    """Use bisection to find an annual rate at which the net present value (NPV) of the cash flows is zero.

    `flows` is an array of (`day`, `cash`) structs, sorted by day number, with no zero amounts. Returns
    null unless the NPVs at `LOWEST_RATE` and `HIGHEST_RATE` have opposite signs.
    """
    min_rate = F.lit(LOWEST_RATE)
    max_rate = F.lit(HIGHEST_RATE)
    sign_at_min_rate = _npv_sign(flows, min_rate)

    def bisect(bracket: Column, _step: Column) -> Column:
        mid = _midpoint(bracket)
        root_is_above = _npv_sign(flows, mid) == bracket["sign_at_low"]
        return F.when(root_is_above, bracket.withField("low", mid)).otherwise(
            bracket.withField("high", mid)
        )

    initial_bracket = F.struct(
        min_rate.alias("low"),
        max_rate.alias("high"),
        sign_at_min_rate.alias("sign_at_low"),
    )
    rate = F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)),
        initial_bracket,
        bisect,
        _midpoint,
    )
    return F.when(sign_at_min_rate * _npv_sign(flows, max_rate) < 0, rate)


def _midpoint(bracket: Column) -> Column:
    return (bracket["low"] + bracket["high"]) / 2


def _npv_sign(flows: Column, rate: Column) -> Column:
    """Return the sign of the NPV at `rate`, which is independent of the valuation date. Using the first day for
    non-negative rates and the last for negative ones keeps every discount factor at or below 1, avoiding overflow.
    """
    valuation_day = F.element_at(flows, F.when(rate >= 0, 1).otherwise(-1))["day"]

    def add_discounted_flow(acc: Column, flow: Column) -> Column:
        return acc + flow["cash"] * F.pow(
            1 + rate, (valuation_day - flow["day"]) / DAYS_PER_YEAR
        )

    return F.signum(F.aggregate(flows, F.lit(0.0), add_discounted_flow))
