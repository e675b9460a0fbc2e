"""Batch jobs produce the same tables when restarted after a failure at any write."""

from datetime import datetime
from functools import partial

import pytest

from starmart.operators.checks import ChecksFailed
from starmart.plans.history import dimensions, maintenance, snapshots
from starmart.plans.history import spec_sql as history_sql
from starmart.plans.quality import quarantine
from starmart.plans.quality import spec_sql as quality_sql
from starmart.plans.raw import RawTables, loaded_before
from starmart.plans.spec_sql import (
    ALL_VERSIONS,
    LATEST_TRANSACTIONS,
    NET_CASH,
    cash_flow_fact_sql,
)
from starmart.plans.warehouse import (
    incremental,
    late_keys,
    lifecycle,
    load,
    marts,
    refresh,
)
from starmart.plans.warehouse import spec_sql as warehouse_sql
from tests.books import write_raw_tables
from tests.helpers import Stopped, assert_matches_sql, assert_rows_equal, run_until_done


@pytest.fixture
def raw(spark, awkward_book) -> RawTables:
    return RawTables(spark, awkward_book)


def test_scd2_merge_is_restartable(raw, warehouse, stop_before_each_write):
    dimensions.scd2(raw.spark, raw.folder, warehouse.root)
    stop_before_each_write()
    merge = partial(maintenance.merge_batch, warehouse, raw["incoming_batch"], "next")
    assert run_until_done(merge) == 2
    merge()
    assert_matches_sql(
        warehouse[dimensions.TYPE2_TABLE].read(), raw.folder, history_sql.SCD2_MERGE
    )
    unapplied_sql = f"""SELECT b.*, if(changed_at IS NULL, 'undated', 'too_early') AS reason
        FROM incoming_batch b LEFT JOIN ({history_sql.SCD2_CURRENT}) h ON h.investor_id = b.investor_id
        WHERE changed_at IS NULL OR changed_at <= valid_from"""
    assert_matches_sql(
        warehouse[maintenance.UNAPPLIED_TABLE].read(), raw.folder, unapplied_sql
    )


def test_history_repair_is_restartable(raw, warehouse, stop_before_each_write):
    maintenance.repair_history(
        warehouse,
        maintenance.with_source_rank(raw["investor_feed"], "investor_feed"),
        "first",
    )
    stop_before_each_write()
    late_rows = maintenance.with_source_rank(raw["incoming_batch"], "incoming_batch")
    repair = partial(maintenance.repair_history, warehouse, late_rows)
    assert run_until_done(partial(repair, "next")) == 3
    report_columns = [
        "investor_id",
        "valid_from",
        "action",
        *dimensions.INVESTOR_FEED.attributes,
        "valid_to",
    ]
    assert_matches_sql(
        repair("next").select(*report_columns), raw.folder, history_sql.SCD2_LATE_REPAIR
    )
    run_until_done(partial(repair, "sent-again"))
    assert repair("sent-again").isEmpty()
    assert_matches_sql(
        warehouse[dimensions.TYPE2_TABLE].read(), raw.folder, ALL_VERSIONS
    )


def test_history_repair_requires_stored_observations(raw, warehouse):
    dimensions.scd2(raw.spark, raw.folder, warehouse.root)
    with pytest.raises(RuntimeError, match="without keeping its observations"):
        maintenance.repair_history(
            warehouse,
            maintenance.with_source_rank(raw["incoming_batch"], "incoming_batch"),
            "next",
        )


def test_load_preserves_rejected_lines_of_other_datasets(raw, warehouse):
    for job in load.stg_funds, load.stg_nav_monthly, load.stg_funds:
        job(raw.spark, raw.folder, warehouse.root)
    assert_rows_equal(
        warehouse["rejected_lines"].read().groupBy("dataset").count(),
        [("funds", 3), ("nav_monthly", 4)],
    )


def test_monthly_totals_restatement_is_restartable(
    raw, warehouse, stop_before_each_write
):
    transactions = raw["fund_transactions"]
    is_old = loaded_before(incremental.LAST_LOAD_TIME)
    incremental.restate_monthly_totals(warehouse, transactions.where(is_old), "first")
    stop_before_each_write()
    restate = partial(
        incremental.restate_monthly_totals, warehouse, transactions.where(~is_old)
    )
    assert run_until_done(partial(restate, "next")) == 3
    assert not restate("next").totals.where("new_count = 0").isEmpty()
    run_until_done(partial(restate, "sent-again"))
    assert restate("sent-again").totals.isEmpty()
    rebuild_sql = f"""SELECT fund_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
        {NET_CASH} AS net_cash FROM ({LATEST_TRANSACTIONS}) GROUP BY ALL"""
    assert_matches_sql(warehouse["monthly_totals"].read(), raw.folder, rebuild_sql)


def test_warehouse_refresh_is_restartable(raw, warehouse, stop_before_each_write):
    stop_before_each_write()
    job = partial(
        refresh.warehouse_refresh,
        raw.spark,
        raw.folder,
        warehouse.root,
        refresh.REPLAY_WINDOWS[:2],
    )
    assert run_until_done(job) == 6
    last_run_sql = f"FROM ({warehouse_sql.WAREHOUSE_REFRESH}) WHERE run_no = 2"
    assert_matches_sql(job().where("run_no = 2"), raw.folder, last_run_sql)


def test_commitment_lifecycle_update_is_restartable(
    raw, warehouse, stop_before_each_write
):
    transactions = raw["fund_transactions"]
    is_old = loaded_before(incremental.LAST_LOAD_TIME)
    lifecycle.revise_lifecycle(warehouse, transactions.where(is_old))
    stop_before_each_write()
    revise = partial(lifecycle.revise_lifecycle, warehouse, transactions.where(~is_old))
    assert run_until_done(revise) == 2
    folders_before = warehouse[lifecycle.FACT_TABLE].live_folders()
    revise()
    assert warehouse[lifecycle.FACT_TABLE].live_folders() == folders_before
    assert_matches_sql(
        warehouse[lifecycle.FACT_TABLE].read(),
        raw.folder,
        warehouse_sql.FCT_COMMITMENT_LIFECYCLE,
    )


def test_late_key_backfill_rewrites_only_unresolved_rows(
    raw, warehouse, stop_before_each_write
):
    fact = warehouse["fact"]
    investors = late_keys.build_investors_from_extracts(raw["investor_status_extracts"])
    late_keys.store_with_load_time_keys(fact, raw["fund_transactions"], investors)
    resolved_folders = {
        folder for folder in fact.live_folders() if not folder.endswith("waiting")
    }
    stop_before_each_write()
    for known_investors in investors.where("investor_id < 5"), investors, investors:
        run_until_done(partial(late_keys.fill_late_keys, fact, known_investors))
    assert resolved_folders < set(fact.live_folders())
    expected_sql = f"""SELECT transaction_id, amount,
        if(investor_id IN (SELECT investor_id FROM investor_status_extracts), md5(investor_id::TEXT), NULL)
            AS investor_key
        FROM ({LATEST_TRANSACTIONS})"""
    assert_matches_sql(
        fact.read().select("transaction_id", "amount", "investor_key"),
        raw.folder,
        expected_sql,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            snapshots.snapshot_check, history_sql.SNAPSHOT_CHECK, id="snapshot by value"
        ),
        pytest.param(
            snapshots.snapshot_timestamp,
            history_sql.SNAPSHOT_TIMESTAMP,
            id="snapshot by time",
        ),
        pytest.param(
            snapshots.snapshot_hard_deletes,
            history_sql.SNAPSHOT_HARD_DELETES,
            id="snapshot of extracts",
        ),
        pytest.param(
            maintenance.append_observations,
            history_sql.APPEND_OBSERVATIONS,
            id="append",
        ),
        pytest.param(
            incremental.fct_cash_flow_incremental,
            warehouse_sql.FCT_CASH_FLOW_INCREMENTAL,
            id="fact",
        ),
    ],
)
def test_job_is_idempotent(raw, warehouse, job, sql):
    job(raw.spark, raw.folder, warehouse.root)
    assert_matches_sql(job(raw.spark, raw.folder, warehouse.root), raw.folder, sql)


def test_quarantine_preserves_existing_fact_until_final_write(
    raw, warehouse, stop_before_each_write
):
    original_fact = warehouse["fct_cash_flow"].replace(raw.spark.range(1))
    stop_before_each_write()
    for _ in range(2):
        with pytest.raises(Stopped):
            quarantine.transactions_quarantine(raw.spark, raw.folder, warehouse.root)
        assert (
            warehouse["fct_cash_flow"].read().inputFiles() == original_fact.inputFiles()
        )
    quarantine.transactions_quarantine(raw.spark, raw.folder, warehouse.root)

    verdict_join = f"JOIN ({quality_sql.TRANSACTIONS_QUARANTINE}) USING (transaction_id, loaded_at)"
    quarantined_sql = f"SELECT DISTINCT * FROM fund_transactions {verdict_join} WHERE verdict <> 'published'"
    assert_matches_sql(
        warehouse["transactions_quarantine"].read(), raw.folder, quarantined_sql
    )
    published_sql = cash_flow_fact_sql(
        f"FROM ({LATEST_TRANSACTIONS}) {verdict_join} WHERE verdict = 'published'"
    )
    assert_matches_sql(
        warehouse["fct_cash_flow"].read().drop("txn_year"), raw.folder, published_sql
    )


def test_duplicate_fund_blocks_publishing_dimension_and_fact(
    spark, warehouse, tmp_path
):
    transaction = (1, None, 7, None, "fee", 5, datetime(2024, 1, 1))
    data_dir = write_raw_tables(
        tmp_path / "book", funds=[(7, *[None] * 6)] * 2, fund_transactions=[transaction]
    )
    for job in marts.dim_fund, marts.fct_cash_flow:
        with pytest.raises(ChecksFailed):
            job(spark, data_dir, warehouse.root)
        assert not warehouse[job.__name__].exists()
