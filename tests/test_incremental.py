from datetime import date

from pyspark.sql import functions as F

from starmart.operators import incremental
from tests.helpers import assert_rows_equal


def table(spark, *rows):
    return spark.createDataFrame(rows, "id long, value long, seq long")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = table(spark, (1, 1, 1), (2, 2, 1), (None, 3, 1))
    delta_df = table(spark, (2, None, 2), (None, 4, 2))
    upserted_df = incremental.upsert(target_df, delta_df, ["id"])
    for result_df in upserted_df, incremental.upsert(upserted_df, delta_df, ["id"]):
        assert_rows_equal(result_df, [(1, 1, 1), (2, None, 2), (None, 4, 2)])


def test_update_changes_matched_rows_that_meet_the_condition(spark):
    target_df = table(spark, (1, 1, 1), (2, 2, 5), (3, 3, 1))
    source_df = table(spark, (1, 10, 2), (2, 20, 2), (9, 9, 9))
    assignments = {
        "value": F.col("value") + F.col("source.value"),
        "seq": F.col("value"),
    }
    updated_df = incremental.updated_rows(
        target_df, source_df, ["id"], assignments, F.col("source.seq") > F.col("seq")
    )
    assert_rows_equal(updated_df, [(1, 11, 1)])


def test_row_at_high_water_mark_is_included_only_with_lookback(spark):
    watermark = date(2024, 1, 10)
    df = spark.createDataFrame(
        [(date(2024, 1, 9),), (watermark,), (date(2024, 1, 11),), (None,)], "day date"
    )
    assert (
        incremental.high_water_mark(df.where(df.day <= watermark), "day") == watermark
    )
    assert incremental.high_water_mark(df.limit(0), "day") is None
    conditions = [
        incremental.is_after_high_water_mark("day", *args)
        for args in [(watermark,), (watermark, 1), (None,)]
    ]
    assert [df.where(condition).count() for condition in conditions] == [1, 2, 4]


def test_corrections_retract_replaced_rows_and_ignore_stale_rows(spark):
    stored_df = table(spark, (1, 10, 5), (2, 20, 5), (3, 30, 5))
    batch_df = table(spark, (1, 11, 6), (1, 12, 7), (2, 21, 4), (3, 30, 5), (4, 40, 1))
    assert_rows_equal(
        incremental.newer_rows(stored_df, batch_df, ["id"], "seq"),
        [(1, 12, 7), (4, 40, 1)],
    )
    expected = [(1, 12, 7, 1), (1, 10, 5, -1), (4, 40, 1, 1)]
    assert_rows_equal(
        incremental.build_changelog(stored_df, batch_df, ["id"], "seq"), expected
    )


def test_add_to_totals_returns_only_affected_groups(spark):
    totals_df = table(spark, (1, 10, 1), (None, 5, 1))
    increments_df = table(spark, (None, -5, 1), (2, 7, 1))
    assert_rows_equal(
        incremental.add_to_totals(totals_df, increments_df, ["id"]),
        [(None, 0, 2), (2, 7, 1)],
    )
