"""Streaming sources for a landing folder, and a `foreachBatch` sink whose batch names are stable across restarts."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from starmart.plans.raw import SCHEMAS
from starmart.sources.csv_files import read_lines
from starmart.sources.folders import Folder
from starmart.sources.tables import Warehouse

Stream = Callable[[Warehouse, str], DataStreamWriter]

_QUERY_ID_MARKER = "_stream_query_id"


class CheckpointMismatchError(Exception):
    """Raised when a stream's tables were written using a different checkpoint.

    Restore the original checkpoint, or start the stream in a new warehouse.
    """


def read_table_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream a raw table's Parquet files from `<landing_dir>/<table>`."""
    path = f"{landing_dir}/{table}"
    return _create_stream_reader(spark, path).schema(SCHEMAS[table]).parquet(path)


def read_csv_line_stream(
    spark: SparkSession, landing_dir: str, dataset: str
) -> DataFrame:
    """Stream the lines of CSV files from `<landing_dir>/<dataset>`."""
    path = f"{landing_dir}/{dataset}"
    return read_lines(_create_stream_reader(spark, path), path)


def _create_stream_reader(spark: SparkSession, path: str) -> DataStreamReader:
    Folder(spark, path).create()
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
    return spark.readStream.option("maxFileAge", "36500d")


def foreach_batch(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    handler: Callable[[Warehouse, DataFrame, str], object],
) -> DataStreamWriter:
    """Call `handler(warehouse, batch_df, batch)` per micro-batch. Retries get the same rows and batch name.

    `table_name` is the stream's main table, which records the ID of the query writing to it. A query from
    another checkpoint is rejected because its batch IDs restart from zero and would be mistaken for retries.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/_checkpoints/{table_name}")
    table_dir = Folder(warehouse.spark, warehouse[table_name].path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        if not table_dir.has(_QUERY_ID_MARKER):
            table_dir.write_text(_QUERY_ID_MARKER, query_id)
        elif table_dir.read_text(_QUERY_ID_MARKER) != query_id:
            raise CheckpointMismatchError(
                f"{table_dir.path} was fed from another checkpoint than {checkpoint.path}"
            )
        handler(warehouse, batch_df, f"{table_name}-{batch_id}")

    return df.writeStream.option("checkpointLocation", checkpoint.path).foreachBatch(
        process_batch
    )
