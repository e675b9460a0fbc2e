"""Streaming ingestion of transaction CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.joins import union_all
from starmart.plans.intermediate import with_cash_flow
from starmart.plans.raw import RawTables
from starmart.plans.staging import TRANSACTIONS
from starmart.plans.warehouse.load import CsvDelivery
from starmart.session import cached
from starmart.sources.csv_files import is_data_line, mark_headers, add_line_numbers
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import Warehouse
from starmart.streaming.landing import foreach_batch, read_csv_line_stream
from starmart.streaming.replay import catch_up, split_by_arrival

# An archived file with more lines than this is restored in several parts, each with the header.
LINES_PER_PART = 100_000


def parse_signed_transactions(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into staged transactions with their signed cash flow."""
    return with_cash_flow(TRANSACTIONS.stage(TRANSACTIONS.layout.typed(lines)))


def ingest_transaction_files(
    warehouse: Warehouse, landing_dir: str
) -> DataStreamWriter:
    """Ingest each new file into `ingested_transactions` exactly once.

    Malformed rows and invalid headers go to separate quarantine tables.
    """
    lines = read_csv_line_stream(warehouse.spark, landing_dir, TRANSACTIONS.name)
    return foreach_batch(lines, warehouse, "ingested_transactions", _append_lines)


def _append_lines(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    layout = TRANSACTIONS.layout
    with cached(
        add_line_numbers(lines).withColumn("is_well_formed", layout.is_well_formed())
    ) as validated:
        flagged = mark_headers(validated)
        data = flagged.where(is_data_line())
        raw_cols = ["file_name", "line_text"]
        appends = {
            "ingested_transactions": parse_signed_transactions(
                data.where("is_well_formed")
            ),
            "ingested_transactions_rejected": data.where("NOT is_well_formed").select(
                raw_cols
            ),
            "ingested_transactions_bad_headers": flagged.where(
                F.col("is_header") & ~layout.is_own_header()
            )[raw_cols],
        }
        warehouse.append_all(appends, batch)


def restore_files(lines: DataFrame, header: str, output_dir: str) -> None:
    """Write archived data lines back to CSV files. Subfolder names are hashed to be valid on any file system."""
    partition_cols = ["file", "part"]
    body = lines.selectExpr(
        "md5(file_name) AS file",
        f"line_no div {LINES_PER_PART} AS part",
        "line_no",
        "line_text",
    )
    headers = (
        body.select(*partition_cols).distinct().withColumn("line_text", F.lit(header))
    )
    (
        union_all([body, headers])
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(output_dir)
    )


def stream_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay archived transaction files through the ingest stream and return typed rows with signed cash flows."""
    archived = CsvDelivery.from_archive(RawTables(spark, source_dir)).lines
    lines = archived.where((F.col("dataset") == TRANSACTIONS.name) & is_data_line())
    warehouse = Warehouse(spark)
    landing_dir = create_scratch_folder(spark)
    writer = ingest_transaction_files(warehouse, landing_dir)
    # The archive has no arrival times, so use a hash of the file name as the arrival order.
    for batch_lines in split_by_arrival(
        lines.withColumn("arrival", F.xxhash64("file_name")), "arrival"
    ):
        restore_files(
            batch_lines,
            TRANSACTIONS.layout.header,
            f"{landing_dir}/{TRANSACTIONS.name}",
        )
        catch_up(writer)
    ingested = warehouse["ingested_transactions"].read_if_exists()
    return (
        spark.createDataFrame([], parse_signed_transactions(lines).schema)
        if ingested is None
        else ingested
    )
