"""Streaming results match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import shutil
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.plans.history.dimensions import TYPE2_TABLE
from starmart.plans.raw import SCHEMAS, RawTables
from starmart.plans.staging import TRANSACTIONS as TRANSACTION_FILES
from starmart.plans.warehouse.marts import CASH_FLOW_COLUMNS, store_entity_dimensions
from starmart.sources.tables import Warehouse
from starmart.streaming import csv_ingest, investors, spec_sql, statuses, transactions
from starmart.streaming.replay import catch_up, split_by_arrival
from starmart.streaming.statuses import UPDATES_TABLE
from starmart.streaming.transactions import TRANSACTIONS_TABLE
from tests.books import CSV_BODIES
from tests.helpers import assert_matches_sql, collect_rows, run_until_done


@pytest.fixture
def raw(spark, awkward_book) -> RawTables:
    return RawTables(spark, awkward_book)


@pytest.fixture
def deliver(raw, warehouse, tmp_path, stop_before_each_write, set_conf):
    """Write the source tables in two batches, crashing and restarting the stream once at each write."""
    set_conf({"spark.sql.shuffle.partitions": "2"})

    def run_stream(build_stream, *table_names: str, in_order: bool) -> None:
        stop_before_each_write()
        arrival_order = F.col("loaded_at") if in_order else F.xxhash64("*")
        batches = {
            name: split_by_arrival(raw[name].withColumn("at", arrival_order), "at", 2)
            for name in table_names
        }
        for batch_index in range(2):
            for name in table_names:
                batches[name][batch_index].drop("at").write.mode("append").parquet(
                    str(tmp_path / name)
                )
            assert (
                run_until_done(
                    partial(catch_up, build_stream(warehouse, str(tmp_path)))
                )
                > 0
            )

    return run_stream


def test_deduplicates_statuses(raw, warehouse, deliver):
    deliver(statuses.deduplicate_statuses, UPDATES_TABLE, in_order=True)
    assert_matches_sql(
        warehouse["status_messages"].read(), raw.folder, spec_sql.STREAM_STATUS_DEDUPED
    )
    late_rows_sql = f"FROM {UPDATES_TABLE} WHERE updated_at IS NULL OR loaded_at > updated_at + INTERVAL 720 HOUR"
    assert_matches_sql(warehouse["status_set_aside"].read(), raw.folder, late_rows_sql)


def test_deduplication_evicts_only_expired_state(spark, warehouse, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(400)]
    writer = statuses.deduplicate_statuses(warehouse, str(tmp_path))
    state_row_counts = []
    for batch in [(0, 0), (399, 1), (100, 130)], [(100, 130), (101, 131), (399, 398)]:
        rows = [
            (0, 1, "Pending", days[updated], None, days[loaded])
            for updated, loaded in batch
        ]
        spark.createDataFrame(rows, SCHEMAS[UPDATES_TABLE]).write.mode(
            "append"
        ).parquet(str(tmp_path / UPDATES_TABLE))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts == [2, 1]
    assert collect_rows(warehouse["status_messages"].read(), "updated_at") == [
        (days[n],) for n in (0, 100, 101, 399)
    ]


def test_current_status(raw, warehouse, deliver):
    deliver(statuses.track_current_status, UPDATES_TABLE, in_order=False)
    assert_matches_sql(
        warehouse["status_current"].read(), raw.folder, spec_sql.STREAM_STATUS_CURRENT
    )


def test_investor_summary(raw, warehouse, deliver):
    deliver(
        investors.track_investor_summary,
        TRANSACTIONS_TABLE,
        UPDATES_TABLE,
        in_order=False,
    )
    report = warehouse["investor_summary_live"].read().where("committed > 0")
    assert_matches_sql(report, raw.folder, spec_sql.STREAM_INVESTOR_SUMMARY)


def test_investor_history(raw, warehouse, deliver):
    deliver(
        investors.track_investor_history,
        "investor_feed",
        "incoming_batch",
        in_order=False,
    )
    assert_matches_sql(
        warehouse[TYPE2_TABLE].read(), raw.folder, spec_sql.STREAM_SCD2_MERGE
    )


def test_fact_upsert(raw, warehouse, deliver):
    store_entity_dimensions(warehouse, raw)
    deliver(transactions.upsert_cash_flows, TRANSACTIONS_TABLE, in_order=False)
    fact = warehouse["fct_cash_flow_live"].read()
    assert_matches_sql(
        fact.select(*CASH_FLOW_COLUMNS), raw.folder, spec_sql.STREAM_FACT_UPSERT
    )
    assert (
        fact.dropna(subset="txn_date")
        .join(warehouse["dim_date"].read(), "date_key", "left_anti")
        .isEmpty()
    )


def test_daily_cash_flow(raw, warehouse, deliver):
    store_entity_dimensions(warehouse, raw)
    deliver(transactions.total_daily_cash_flow, TRANSACTIONS_TABLE, in_order=False)
    assert_matches_sql(
        warehouse["daily_cash_flow"].read(), raw.folder, spec_sql.STREAM_DAILY_CASH_FLOW
    )
    late_rows_sql = f"FROM {TRANSACTIONS_TABLE} WHERE txn_date IS NULL OR loaded_at::DATE - txn_date > 30"
    assert_matches_sql(
        warehouse["daily_cash_flow_set_aside"].read(), raw.folder, late_rows_sql
    )


def test_load_checks(raw, warehouse, deliver):
    store_entity_dimensions(warehouse, raw)
    deliver(transactions.count_load_failures, TRANSACTIONS_TABLE, in_order=True)
    assert_matches_sql(
        warehouse["load_checks"].read(), raw.folder, spec_sql.STREAM_LOAD_CHECKS
    )


def test_csv_ingest_processes_each_file_exactly_once(
    raw, warehouse, tmp_path, stop_before_each_write
):
    stop_before_each_write()
    writer = csv_ingest.ingest_transaction_files(warehouse, str(tmp_path))
    body = CSV_BODIES["transactions"]
    for name, lines in ("b.csv", body[::2]), ("a.csv", body[1::2]):
        text = "\n".join([TRANSACTION_FILES.layout.header, *lines])
        (tmp_path / "transactions" / name).write_text(text, encoding="utf-8")
        assert run_until_done(partial(catch_up, writer)) > 0
    ingested = warehouse["ingested_transactions"].read()
    assert_matches_sql(ingested, raw.folder, spec_sql.STREAM_CSV_INGEST)
    assert ingested.count() + warehouse[
        "ingested_transactions_rejected"
    ].read().count() == len(body)


def test_stream_rejects_tables_restored_without_checkpoint(raw, warehouse, tmp_path):
    raw[UPDATES_TABLE].write.parquet(str(tmp_path / UPDATES_TABLE))
    catch_up(statuses.track_current_status(warehouse, str(tmp_path)))
    restored_root = shutil.copytree(
        warehouse.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        catch_up(
            statuses.track_current_status(
                Warehouse(raw.spark, str(restored_root)), str(tmp_path)
            )
        )
