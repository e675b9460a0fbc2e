"""Incremental merges and late-arriving data repairs for stored investor history."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scd
from starmart.operators.joins import union_all
from starmart.operators.scd_changes import detect_changes, plan_merge, plan_repair
from starmart.plans.history.dimensions import (
    BUILDERS,
    INVESTOR_FEED,
    OBSERVATIONS_TABLE,
    CURRENT_PARTITION_EXPR,
    REPAIRS_TABLE,
    TYPE2_TABLE,
    UNAPPLIED_TABLE,
    VERSION_KEY,
    build_dimensions,
)
from starmart.plans.raw import RawTables
from starmart.sources.merging import DELETED, merge
from starmart.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Change IDs only order rows within a source. Across sources, the higher `source_rank` wins same-day ties.
RANKED_FEED = replace(INVESTOR_FEED, tie_break=("source_rank", "change_id"))
SOURCE_RANKS = {"investor_feed": 0, "incoming_batch": 1}


def with_source_rank(rows: DataFrame, source_table: str) -> DataFrame:
    """Add a `source_rank` column with the precedence of `source_table`."""
    return rows.withColumn("source_rank", F.lit(SOURCE_RANKS[source_table]))


def build_repairable_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Create or replace the type 2 table, and save the feed's observations for `repair_history`."""
    build_dimensions(warehouse, feed, TYPE2_TABLE)
    warehouse[OBSERVATIONS_TABLE].replace(with_source_rank(feed, "investor_feed"))


def merge_batch(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    """Merge a batch into the type 2 table and quarantine the rows that cannot be applied.

    Unapplied rows are written first because they are evaluated against the pre-merge history.
    A single write then overwrites the open-version partition and appends to the closed-version partition.
    """
    history = warehouse[TYPE2_TABLE]
    if history.partitioning() != CURRENT_PARTITION_EXPR:
        raise ValueError(
            f"{TYPE2_TABLE} must be stored, and partitioned by {CURRENT_PARTITION_EXPR}"
        )
    plan = plan_merge(history.read(), rows, INVESTOR_FEED, keep_unchanged=True)
    warehouse[UNAPPLIED_TABLE].append(plan.unapplied, batch)
    if warehouse[OBSERVATIONS_TABLE].exists():
        warehouse[OBSERVATIONS_TABLE].append(
            with_source_rank(rows, "incoming_batch"), batch
        )
    history.append(plan.versions, batch, replacing=["true"])


def repair_history(warehouse: Warehouse, rows: DataFrame, batch: str) -> DataFrame:
    """Merge observations of any date, ranked by `with_source_rank`, into the history and return the changes.

    All observations are retained in `investor_observations`. Only investors in the batch are rebuilt.
    The changes are logged before they are applied, so a retry applies and returns the same changes.
    """
    observations = warehouse[OBSERVATIONS_TABLE]
    history = warehouse[TYPE2_TABLE]
    if history.exists() and not observations.exists():
        raise RuntimeError(
            f"{TYPE2_TABLE} was built without keeping its observations, so it cannot be repaired"
        )
    appended_df = observations.append(rows, batch)
    changes = plan_repair(
        history.read_if_exists(), observations.read(), appended_df, RANKED_FEED
    )
    logged_changes = warehouse[REPAIRS_TABLE].append(changes, batch)
    versions = logged_changes.withColumn(DELETED, F.col("action") == "deleted").drop(
        "action"
    )
    merge(history, versions, VERSION_KEY, f"{batch}-repair", CURRENT_PARTITION_EXPR)
    return logged_changes


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview a merge by returning the incoming rows that are new investors or differ from the open version."""
    raw = RawTables(spark, source_dir)
    current_df = scd.type1(
        raw["investor_feed"].where(F.col("changed_at").isNotNull()), INVESTOR_FEED
    )
    return detect_changes(current_df, raw["incoming_batch"], INVESTOR_FEED)


def scd2_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the type 2 table from the feed, then incrementally merge the incoming batch into it."""
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    build_dimensions(warehouse, raw["investor_feed"], TYPE2_TABLE)
    merge_batch(warehouse, raw["incoming_batch"], "incoming_batch")
    return warehouse[TYPE2_TABLE].read()


def scd2_late_repair(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the incoming batch, including late-arriving rows, into the history and return the changed versions."""
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    build_repairable_history(warehouse, raw["investor_feed"])
    changes = repair_history(
        warehouse,
        with_source_rank(raw["incoming_batch"], "incoming_batch"),
        "incoming_batch",
    )
    return changes.select(*VERSION_KEY, "action", *INVESTOR_FEED.attributes, "valid_to")


def append_observations(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the feed to the append-only history table, then append the incoming batch exactly once."""
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    table_name = "dim_investor_history"
    build_dimensions(warehouse, raw["investor_feed"], table_name)
    warehouse[table_name].append(
        BUILDERS[table_name](raw["incoming_batch"]), "incoming_batch"
    )
    return warehouse[table_name].read()


def scd_build_all(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build all seven history tables, merge the incoming batch into type 2, and return counts per table.

    The row counts of the two inputs are logged and written to `history_input_counts`.
    """
    inputs = RawTables(spark, source_dir).several("investor_feed", "incoming_batch")
    warehouse = Warehouse(spark, target_dir)
    for counts in (
        warehouse["history_input_counts"]
        .replace(_table_counts(inputs).drop("investor_count"))
        .collect()
    ):
        log.info("%s has %d rows", counts.table_name, counts.row_count)
    dimensions = build_dimensions(warehouse, inputs["investor_feed"], *BUILDERS)
    merge_batch(warehouse, inputs["incoming_batch"], "incoming_batch")
    dimensions[TYPE2_TABLE] = warehouse[TYPE2_TABLE].read()
    return _table_counts(dimensions)


def _table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("investor_id").alias("investor_count"),
        )
        for name, df in tables.items()
    )
