"""Streams of accreditation status messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.plans.intermediate import (
    MESSAGE_KEY,
    get_status_candidates,
    select_latest_candidates,
)
from starmart.session import cached
from starmart.sources.merging import hash_partition_expr, rewrite_partitions
from starmart.sources.tables import Table, Warehouse
from starmart.streaming.dedupe import deduplicate_stream
from starmart.streaming.landing import foreach_batch, read_table_stream
from starmart.streaming.replay import split_by_load_time, replay

UPDATES_TABLE = "investor_status_updates"
BY_INVESTOR = hash_partition_expr("investor_id")
# Messages that arrive more than this long after their event time are quarantined.
MAX_MESSAGE_DELAY = timedelta(hours=720)


def deduplicate_statuses(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Append deduplicated messages to `status_messages` and quarantine undated or late ones in `status_set_aside`."""
    updates = read_table_stream(warehouse.spark, landing_dir, UPDATES_TABLE)
    deduplicated = deduplicate_stream(
        updates, ["investor_id", "status"], "updated_at", "loaded_at", MAX_MESSAGE_DELAY
    )
    return foreach_batch(
        deduplicated, warehouse, "status_messages", _append_messages
    ).outputMode("update")


def _append_messages(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    with cached(rows):
        # `count()` consumes the entire batch, which Spark requires to commit its state, even on a retry.
        if rows.count() == 0 and warehouse["status_messages"].exists():
            return
        appends = {
            "status_messages": rows.where("NOT set_aside").select(*MESSAGE_KEY),
            "status_set_aside": rows.where("set_aside").drop("set_aside"),
        }
        warehouse.append_all(appends, batch)


def advance_statuses(candidates: Table, updates: DataFrame, batch: str) -> DataFrame:
    """Merge updates, however late, into the candidates table (see `get_status_candidates`).

    Return the current status of every investor in the `BY_INVESTOR` partitions affected by the updates.
    """
    incoming = updates.select("investor_id", "status", "updated_at", "update_id")

    def merge_candidates(existing: DataFrame | None) -> DataFrame:
        return get_status_candidates(
            incoming if existing is None else incoming.unionByName(existing)
        )

    return select_latest_candidates(
        rewrite_partitions(candidates, incoming, merge_candidates, batch, BY_INVESTOR)
    )


def track_current_status(warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
    """Maintain `status_current` so it matches a full recompute over all updates, regardless of arrival order."""
    updates = read_table_stream(warehouse.spark, landing_dir, UPDATES_TABLE)
    return foreach_batch(updates, warehouse, "status_current", _merge_current)


def _merge_current(warehouse: Warehouse, updates: DataFrame, batch: str) -> None:
    current = advance_statuses(warehouse["status_current_candidates"], updates, batch)
    rewrite_partitions(
        warehouse["status_current"], updates, lambda _: current, batch, BY_INVESTOR
    )


def stream_status_deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the status feed, deduplicating messages with bounded state."""
    warehouse = Warehouse(spark)
    replay(
        warehouse,
        deduplicate_statuses,
        split_by_load_time(spark, source_dir, UPDATES_TABLE),
    )
    return warehouse["status_messages"].read()


def stream_status_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the status feed and return each investor's current status."""
    warehouse = Warehouse(spark)
    replay(
        warehouse,
        track_current_status,
        split_by_load_time(spark, source_dir, UPDATES_TABLE),
    )
    return warehouse["status_current"].read()
