"""Streaming transaction jobs: the cash-flow fact table, daily totals and data quality checks.

Funds and investors are looked up in the warehouse's `dim_fund` and `dim_investor`, which must exist.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.cash import signed_cash_flow
from starmart.functions.sums import total
from starmart.operators.incremental import add_to_totals, newer_rows, filter_new_keys
from starmart.operators.measures import drill_across
from starmart.operators.star import KeyLookup, lookup_keys
from starmart.plans.intermediate import with_cash_flow, join_fund_attributes
from starmart.plans.quality.quarantine import quarantine_rules
from starmart.plans.raw import RawTables
from starmart.plans.warehouse import marts
from starmart.session import cached, run_concurrently
from starmart.sources.merging import merge
from starmart.sources.tables import Table, Warehouse
from starmart.streaming.landing import Stream, foreach_batch, read_table_stream
from starmart.streaming.replay import split_by_load_time, replay

TRANSACTIONS_TABLE = "fund_transactions"
# Allowed lateness: rows loaded more than this many days late are excluded from the daily totals.
DAYS_UNTIL_CLOSE = 30


def upsert_cash_flows(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Upsert the latest version of each transaction into `fct_cash_flow_live`, regardless of arrival order."""
    transactions = read_table_stream(warehouse.spark, landing_dir, TRANSACTIONS_TABLE)
    return foreach_batch(transactions, warehouse, "fct_cash_flow_live", _merge_fact)


def _merge_fact(warehouse: Warehouse, transactions: DataFrame, batch: str) -> None:
    fact_table = warehouse["fct_cash_flow_live"]
    updates = newer_rows(
        fact_table.read_if_exists(), transactions, ["transaction_id"], "loaded_at"
    )
    dimensions = marts.extend_dimensions(warehouse, transactions)
    fact_rows = marts.build_cash_flow_fact(
        updates, dimensions, keep=["loaded_at"], drawn_from=transactions
    )
    marts.merge_cash_flows(fact_table, fact_rows, batch)


def total_daily_cash_flow(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Incrementally update `daily_cash_flow`, routing undated and late rows to a side table.

    Lateness is based on each row's load time rather than a watermark, so the totals do not depend
    on micro-batch boundaries.
    """
    transactions = read_table_stream(warehouse.spark, landing_dir, TRANSACTIONS_TABLE)
    return foreach_batch(transactions, warehouse, "daily_cash_flow", _add_daily_totals)


def _add_daily_totals(
    warehouse: Warehouse, transactions: DataFrame, batch: str
) -> None:
    totals_table = warehouse["daily_cash_flow"]
    key = ["txn_date", "asset_class"]
    delay_days = F.datediff(F.col("loaded_at").cast("date"), "txn_date")
    is_late_or_undated = delay_days.isNull() | (delay_days > DAYS_UNTIL_CLOSE)
    increments = (
        join_fund_attributes(
            transactions.where(~is_late_or_undated),
            warehouse["dim_fund"].read(),
            "asset_class",
        )
        .groupBy(*key)
        .agg(
            F.count("*").alias("txn_count"), total(signed_cash_flow()).alias("net_cash")
        )
    )
    writes = {
        "totals": partial(_add_to_daily_table, totals_table, increments, key, batch),
        "set_aside": partial(
            warehouse["daily_cash_flow_set_aside"].append,
            transactions.where(is_late_or_undated),
            batch,
        ),
    }
    run_concurrently(warehouse.spark, writes)


def _add_to_daily_table(
    table: Table, increments: DataFrame, key: list[str], batch: str
) -> None:
    """Merge increments into the stored totals. The first key column must be a date."""
    with cached(increments):
        merge(
            table,
            add_to_totals(table.read_if_exists(), increments, key),
            key,
            batch,
            f"year({key[0]})",
        )


def count_load_failures(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Maintain counts of failed transaction quality checks per load date in `load_checks`.

    Rows must arrive in `loaded_at` order, so that the first row seen for an id is its earliest version.
    """
    transactions = read_table_stream(warehouse.spark, landing_dir, TRANSACTIONS_TABLE)
    return foreach_batch(transactions, warehouse, "load_checks", _add_failure_counts)


def _add_failure_counts(
    warehouse: Warehouse, transactions: DataFrame, batch: str
) -> None:
    seen_ids = warehouse["load_checks_seen_ids"]
    counts = warehouse["load_checks"]
    rows = with_cash_flow(transactions).withColumn(
        "load_date", F.col("loaded_at").cast("date")
    )
    ids = rows.groupBy("transaction_id").agg(F.min("load_date").alias("load_date"))
    new_ids = filter_new_keys(seen_ids.read_if_exists(), ids, ["transaction_id"])
    first_seen = seen_ids.append(new_ids, batch).withColumnRenamed(
        "transaction_id", "new_id"
    )

    lookups = [
        KeyLookup(
            "investor_id",
            warehouse["dim_investor"].read(),
            "investor_id",
            "investor_key",
        ),
        KeyLookup("fund_id", warehouse["dim_fund"].read(), "fund_id", "fund_key"),
    ]
    failure_flags = {
        f"{rule}s": condition for rule, condition in quarantine_rules().items()
    }
    measures = [
        F.count("transaction_id").alias("row_count"),
        (F.count("transaction_id") - F.count("new_id")).alias("repeated_ids"),
        *(F.count_if(name).alias(name) for name in failure_flags),
    ]
    flagged = lookup_keys(rows, lookups).withColumns(failure_flags)
    _add_to_daily_table(
        counts,
        drill_across([flagged, first_seen], ["load_date"], measures),
        ["load_date"],
        batch,
    )


def _replay_transactions(
    spark: SparkSession, source_dir: str, stream: Stream
) -> Warehouse:
    warehouse = Warehouse(spark)
    marts.store_entity_dimensions(warehouse, RawTables(spark, source_dir))
    replay(warehouse, stream, split_by_load_time(spark, source_dir, TRANSACTIONS_TABLE))
    return warehouse


def stream_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the transactions and upsert them into the fact table with signed amounts and dimension keys."""
    fact_table = _replay_transactions(spark, source_dir, upsert_cash_flows)[
        "fct_cash_flow_live"
    ]
    return fact_table.read().select(*marts.CASH_FLOW_COLUMNS)


def stream_daily_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the transactions and aggregate cash flow by day and asset class."""
    return _replay_transactions(spark, source_dir, total_daily_cash_flow)[
        "daily_cash_flow"
    ].read()


def stream_load_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the transactions and count the rows that fail each quality check per load date."""
    return _replay_transactions(spark, source_dir, count_load_failures)[
        "load_checks"
    ].read()
