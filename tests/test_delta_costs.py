"""Tests that applying a delta too large to broadcast shuffles and rewrites little more than the delta itself."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import wall_clock
from starmart.operators.incremental import build_changelog
from starmart.plans.warehouse.incremental import restate_monthly_totals
from starmart.sources.folders import Folder
from starmart.sources.merging import BY_LOAD_QUARTER, merge_corrections
from starmart.sources.scratch import get_shared_folder
from starmart.streaming.investors import track_investor_summary
from starmart.streaming.replay import catch_up
from starmart.streaming.statuses import UPDATES_TABLE, advance_statuses
from starmart.streaming.transactions import TRANSACTIONS_TABLE
from tests.helpers import assert_rows_equal

N_STORED_ROWS = 60_000


@pytest.fixture(autouse=True)
def small_broadcasts(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def deliveries(spark, start_id: int, end_id: int, loaded_at: datetime):
    return spark.range(start_id, end_id, numPartitions=2).select(
        F.col("id").alias("transaction_id"),
        F.xxhash64("id").alias("investor_id"),
        F.lit(1).cast("long").alias("fund_id"),
        F.lit(loaded_at.date()).alias("txn_date"),
        F.lit("subscription").alias("txn_type"),
        F.pmod(F.xxhash64("id", "id"), F.lit(10**12)).alias("amount"),
        wall_clock(loaded_at).alias("loaded_at"),
    )


def messages(spark, n_investors: int, status: str, updated_at: datetime):
    return spark.range(n_investors, numPartitions=2).select(
        F.xxhash64("id", F.lit(updated_at.year)).alias("update_id"),
        F.xxhash64("id").alias("investor_id"),
        F.lit(status).alias("status"),
        wall_clock(updated_at).alias("updated_at"),
    )


def measure_shuffle_bytes(spark, job) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def test_restatement_shuffles_only_keys_of_stored_rows_and_none_on_replay(
    spark, warehouse
):
    restate_monthly_totals(
        warehouse, deliveries(spark, 0, N_STORED_ROWS, datetime(2024, 1, 1)), "first"
    )
    delta_df = deliveries(
        spark, N_STORED_ROWS - 10, N_STORED_ROWS + 3_000, datetime(2025, 1, 1)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: restate_monthly_totals(warehouse, delta_df, "next")
        )
        < 12 * N_STORED_ROWS
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: restate_monthly_totals(warehouse, delta_df, "again")
        )
        < 4 * N_STORED_ROWS
    )
    assert_rows_equal(
        warehouse["monthly_totals"].read().select("txn_count"),
        [(N_STORED_ROWS - 10,), (3_010,)],
    )
    assert warehouse["transactions"].read().count() == N_STORED_ROWS + 3_000


@pytest.mark.parametrize("partition_by", [BY_LOAD_QUARTER, None])
def test_merge_corrections_does_not_shuffle_stored_or_new_rows(
    spark, warehouse, partition_by
):
    table = warehouse["transactions"]
    key_cols = ["transaction_id"]
    table.replace(
        deliveries(spark, 0, N_STORED_ROWS, datetime(2024, 1, 1)), partition_by
    )
    delta_df = deliveries(
        spark, N_STORED_ROWS - 10, 2 * N_STORED_ROWS, datetime(2025, 1, 1)
    )
    changelog_df = build_changelog(table.read(), delta_df, key_cols, "loaded_at")
    assert (
        measure_shuffle_bytes(
            spark, lambda: merge_corrections(table, changelog_df, key_cols)
        )
        < 2_000
    )
    assert_rows_equal(
        table.read().groupBy(F.year("loaded_at")).count(),
        [(2024, N_STORED_ROWS - 10), (2025, N_STORED_ROWS + 10)],
    )


def test_changelog_skips_update_when_either_sequence_is_null(spark):
    stored_df = spark.sql("VALUES (1, NULL), (2, 1), (3, 1) AS stored(id, seq)")
    batch_df = spark.sql(
        "VALUES (1, 5), (2, NULL), (3, 5), (4, NULL) AS batch(id, seq)"
    )
    assert_rows_equal(
        build_changelog(stored_df, batch_df, ["id"], "seq"),
        [(3, 5, 1), (3, 1, -1), (4, None, 1)],
    )
    assert_rows_equal(
        build_changelog(stored_df, batch_df.dropna(), ["id"], "seq"),
        [(3, 5, 1), (3, 1, -1)],
    )


def test_summary_stream_shuffles_full_rows_once_and_cleans_up_scratch_data(
    spark, warehouse, tmp_path
):
    scratch = Folder(spark, get_shared_folder(spark))
    writer = track_investor_summary(warehouse, str(tmp_path))
    folders_before = scratch.names()
    for start_id, loaded_at in (0, datetime(2024, 1, 1)), (
        N_STORED_ROWS - 10,
        datetime(2025, 1, 1),
    ):
        batch_df = deliveries(
            spark, start_id, start_id + N_STORED_ROWS, loaded_at
        ).withColumn("investor_id", F.lit(1).cast("long"))
        batch_df.write.mode("append").parquet(str(tmp_path / TRANSACTIONS_TABLE))
        baseline_df = batch_df.drop("fund_id", "txn_date").repartition("transaction_id")
        baseline_bytes = measure_shuffle_bytes(
            spark, baseline_df.write.format("noop").mode("append").save
        )
        assert (
            measure_shuffle_bytes(spark, lambda: catch_up(writer)) < 2 * baseline_bytes
        )
    expected = (
        deliveries(spark, 0, 2 * N_STORED_ROWS - 10, loaded_at)
        .agg(F.sum("amount"))
        .collect()
    )
    assert_rows_equal(
        warehouse["investor_summary_live"].read().select("committed"), expected
    )
    assert scratch.names() == folders_before


def test_stored_status_candidates_are_shuffled_only_for_ranking_and_writing(
    spark, warehouse
):
    table = warehouse["candidates"]
    updates_df = messages(spark, N_STORED_ROWS, "Pending", datetime(2025, 1, 1))
    advance_statuses(
        table, messages(spark, N_STORED_ROWS, "Pending", datetime(2024, 1, 1)), "first"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark,
        updates_df.repartition("investor_id").write.format("noop").mode("append").save,
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: advance_statuses(table, updates_df, "next")
        )
        < 4 * baseline_bytes
    )
    assert_rows_equal(
        table.read().groupBy(F.year("updated_at")).count(), [(2025, N_STORED_ROWS)]
    )


def test_single_update_rewrites_one_summary_partition_and_preserves_other_investors(
    spark, warehouse, tmp_path
):
    report = warehouse["investor_summary_live"]
    writer = track_investor_summary(warehouse, str(tmp_path))
    transactions_df = deliveries(spark, 0, 200, datetime(2024, 1, 1))
    transactions_df.write.mode("append").parquet(str(tmp_path / TRANSACTIONS_TABLE))
    for n_investors, status, year in (100, "Pending", 2024), (1, "Accredited", 2025):
        folders_before = set(report.live_folders())
        messages(spark, n_investors, status, datetime(year, 1, 1)).write.mode(
            "append"
        ).parquet(str(tmp_path / UPDATES_TABLE))
        catch_up(writer)
    assert len(folders_before - set(report.live_folders())) == 1
    assert_rows_equal(
        report.read().groupBy("current_status").count(),
        [("Accredited", 1), ("Pending", 99), (None, 100)],
    )
    assert_rows_equal(
        report.read().select("investor_id", "committed"),
        transactions_df.select("investor_id", "amount").collect(),
    )
