from datetime import date

from starmart.operators.checks import grain
from starmart.operators.measures import sum_additive
from starmart.operators.star import KeyLookup, build_date_spine, dimension, lookup_keys
from tests.helpers import assert_rows_equal, get_final_plan


def create_date_source(spark, *days):
    return spark.createDataFrame([(day,) for day in days], "day date"), "day"


def test_date_spine_spans_all_inputs_and_starts_weeks_on_sunday(spark):
    date_spine = build_date_spine(
        create_date_source(spark, date(2024, 1, 7), None),
        create_date_source(spark),
        create_date_source(spark, date(2024, 1, 5)),
    )
    expected = [(20240105, 5, False), (20240106, 6, True), (20240107, 0, True)]
    assert_rows_equal(
        date_spine.select("date_key", "day_of_week", "is_weekend"), expected
    )


def test_date_spine_without_dates_is_empty(spark):
    assert build_date_spine(
        create_date_source(spark, None), create_date_source(spark)
    ).isEmpty()


def test_unmatched_rows_get_null_keys_and_duplicate_dimension_rows_violate_grain(spark):
    buyer_dim = dimension(
        spark.createDataFrame([(1,), (2,), (2,)], "id long"), "key", ["id"], []
    )
    sales = spark.createDataFrame(
        [(10, 1), (11, 2), (12, 3), (13, None)], "sale long, buyer long"
    )
    fact = lookup_keys(sales, [KeyLookup("buyer", buyer_dim, "id", "key")])
    assert_rows_equal(fact.where("key IS NULL").select("sale"), [(12,), (13,)])
    assert_rows_equal(grain(fact, ["sale"]), [(11, 2)])


def test_unused_dimension_is_not_joined(spark):
    sales = spark.createDataFrame(
        [(1, "a", 5), (2, "a", None)], "shop long, kind string, amount long"
    )
    shop_dim = spark.createDataFrame([(1, "north")], "shop long, region string")
    totals_by_kind = sum_additive(sales, {"shop": shop_dim}, ["kind"], ["amount"])
    assert "Join" not in get_final_plan(totals_by_kind)
    assert_rows_equal(
        sum_additive(sales, {"shop": shop_dim}, ["region"], ["amount"]),
        [("north", 1, 5), (None, 1, None)],
    )
