from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.cash import signed_cash_flow
from starmart.functions.dates import as_instant, date_key, seconds_between, wall_clock
from starmart.functions.keys import surrogate_key
from starmart.functions.returns import internal_rate_of_return
from starmart.functions.sums import clip, sums_by_category


def evaluate(spark, rows, schema, expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_surrogate_keys_are_stable(spark):
    rows = [(1, None, date(2023, 1, 10))]
    schema = "id long, other long, day date"
    keys = F.array(
        surrogate_key("id"), surrogate_key("id", "other"), surrogate_key("id", "day")
    )
    assert evaluate(spark, rows, schema, keys)[0] == [
        "c4ca4238a0b923820dcc509a6f75849b",
        "9351495111fe14d8e9998ebda8a75b12",
        "8c82e8cfd549c89ff48da83ba708a23e",
    ]


def test_signed_cash_flow_matches_transaction_type_exactly(spark):
    rows = [
        ("fee", 5),
        ("redemption", 5),
        ("subscription", 5),
        (None, 5),
        ("Fee", 5),
        ("fee", None),
    ]
    assert evaluate(
        spark, rows, "txn_type string, amount long", signed_cash_flow()
    ) == [-5, 5, 0, 0, 0, None]


def test_timestamp_ntz_ignores_daylight_saving(spark):
    before_dst = wall_clock(datetime(2024, 3, 10, 1))
    in_dst_gap = wall_clock(datetime(2024, 3, 10, 2, 30, 0, 1))
    result_df = spark.range(1).select(
        seconds_between(before_dst, in_dst_gap).cast("string"),
        F.unix_micros(as_instant(in_dst_gap)),
        date_key(in_dst_gap.cast("date")),
    )
    assert tuple(result_df.first()) == ("5400.000001", 1_710_037_800_000_001, 20240310)


@pytest.mark.parametrize(("absent_as_zero", "absent"), [(True, 0), (False, None)])
def test_sums_by_category(spark, absent_as_zero, absent):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", None), (None, 9)], "kind string, value long"
    )
    sum_exprs = sums_by_category(
        "kind", "value", {"x": "a", "y": "b", "z": "c"}, absent_as_zero
    )
    assert df.agg(*sum_exprs).first().asDict() == {"x": 3, "y": absent, "z": absent}


def test_clip_preserves_nulls(spark):
    rows = [(-9.0,), (0.5,), (9.0,), (None,)]
    assert evaluate(spark, rows, "x double", clip(F.col("x"), 1)) == [-1, 0.5, 1, None]


def test_internal_rate_of_return(spark):
    cases = [
        ([(0, -100.0), (365, 110.0)], 0.1),
        ([(0, 100.0), (730, -25.0)], -0.5),
        ([(0, -1.0), (365 * 500, 1.01**500)], 0.01),
        ([(0, -100.0), (365, 5_000.0)], None),
        ([(0, -100.0), (365, -1.0)], None),
        ([], None),
    ]
    schema = "flows array<struct<day: int, cash: double>>"
    rates = evaluate(
        spark,
        [(flows,) for flows, _ in cases],
        schema,
        internal_rate_of_return(F.col("flows")),
    )
    assert rates == [rate and pytest.approx(rate, abs=1e-6) for _, rate in cases]
