"""Replay stored raw tables through a stream to test it on historical data before deployment."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import wall_clock
from starmart.plans.raw import RawTables
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import Warehouse
from starmart.streaming.landing import Stream

NUM_DELIVERIES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, parts: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into consecutive, equal-width ranges of a non-null timestamp or numeric column."""
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return [df] * parts
    as_literal = wall_clock if isinstance(min_arrival, datetime) else F.lit
    splits, remaining = [], df
    for part in range(1, parts):
        has_arrived = F.col(arrival_col) <= as_literal(
            min_arrival + (max_arrival - min_arrival) * part // parts
        )
        splits.append(remaining.where(has_arrived))
        remaining = df.where(~has_arrived)
    return [*splits, remaining]


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    warehouse: Warehouse, stream: Stream, batches: Sequence[Mapping[str, DataFrame]]
) -> None:
    """Write each batch (DataFrames keyed by raw table name) to a landing folder and run the stream after each."""
    landing_dir = create_scratch_folder(warehouse.spark)
    writer = stream(warehouse, landing_dir)
    for batch in batches:
        for table, df in batch.items():
            df.write.mode("append").parquet(f"{landing_dir}/{table}")
        catch_up(writer)


def split_by_load_time(
    spark: SparkSession, source_dir: str, *tables: str
) -> list[dict[str, DataFrame]]:
    """Split the given raw tables into replay batches in their original load order."""
    raw = RawTables(spark, source_dir)
    splits = [split_by_arrival(raw[table], "loaded_at") for table in tables]
    return [
        dict(zip(tables, batch_dfs, strict=True))
        for batch_dfs in zip(*splits, strict=True)
    ]
