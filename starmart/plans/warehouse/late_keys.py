"""Late-arriving dimensions: backfill the keys of fact rows that land before their investor is in the dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.star import dimension
from starmart.plans.intermediate import deduplicate_transactions, with_cash_flow
from starmart.plans.raw import RawTables
from starmart.sources.merging import BY_LOAD_QUARTER, rebalance_for_write, merge
from starmart.sources.tables import Table, Warehouse

_IS_UNRESOLVED = "investor_key IS NULL AND investor_id IS NOT NULL"
# Unresolved rows have their own partition, so a backfill rewrites that one and only appends to the others.
_PARTITION_BY = f"IF({_IS_UNRESOLVED}, 'waiting', string({BY_LOAD_QUARTER}))"


def build_investors_from_extracts(extracts: DataFrame) -> DataFrame:
    """Build a dimension of all investors in the extracts, with `known_at` set to their earliest extract time."""
    first_seen = extracts.groupBy("investor_id").agg(
        F.min("extracted_at").alias("known_at")
    )
    return dimension(first_seen, "investor_key", ["investor_id"], ["known_at"])


def store_with_load_time_keys(
    fact: Table, transactions: DataFrame, investors: DataFrame
) -> None:
    """Write each transaction with its `investor_id` and its `investor_key` as of load time (null if not yet known)."""
    fact_df = lookup(
        with_cash_flow(deduplicate_transactions(transactions)),
        investors,
        ["investor_id"],
    ).withColumns(
        {
            "investor_key": F.when(
                F.col("known_at") <= F.col("loaded_at"), F.col("investor_key")
            ),
            "known_at": F.lit(None).cast("timestamp_ntz"),
        }
    )
    fact.replace(rebalance_for_write(fact_df, _PARTITION_BY), _PARTITION_BY)


def fill_late_keys(fact: Table, investors: DataFrame) -> None:
    """Backfill `investor_key` on unresolved rows whose investor is now known, setting `known_at` as an audit trail."""
    unresolved_rows = fact.read().where(_IS_UNRESOLVED).drop("investor_key", "known_at")
    resolved_rows = lookup(unresolved_rows, investors, ["investor_id"], "inner")
    merge(
        fact,
        resolved_rows,
        ["transaction_id"],
        partition_by=_PARTITION_BY,
        within=F.expr(_IS_UNRESOLVED),
    )


def late_dimension_rekey(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write cash flows with load-time keys, backfill missing keys, and return the backfilled and unresolved rows."""
    raw_tables = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    investors = warehouse["dim_registered_investor"].replace(
        build_investors_from_extracts(raw_tables["investor_status_extracts"])
    )
    fact = warehouse["fct_cash_flow_registered"]
    store_with_load_time_keys(fact, raw_tables["fund_transactions"], investors)
    fill_late_keys(fact, investors)
    early_facts = fact.read().where(f"known_at IS NOT NULL OR {_IS_UNRESOLVED}")
    outcome = (
        F.when(F.expr(_IS_UNRESOLVED), "waiting").otherwise("repaired").alias("outcome")
    )
    return early_facts.select(
        "transaction_id",
        "investor_id",
        "investor_key",
        "amount",
        "loaded_at",
        "known_at",
        outcome,
    )
