"""Full warehouse build from CSV files: raw tables, staging, marts, snapshot and assertions."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.plans.history.snapshots import STATUS_SNAPSHOT, take_status_snapshot
from starmart.plans.quality.assertions import run_assertions
from starmart.plans.raw import RawTables
from starmart.plans.staging import DATASETS, StagingModels
from starmart.plans.warehouse.load import CsvDelivery, load
from starmart.plans.warehouse.marts import Marts, build_marts, has_missing_dimension_key
from starmart.session import run_concurrently
from starmart.sources.tables import Warehouse


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, since all warehouse timestamps are timezone-naive."""
    return datetime.now(UTC).replace(tzinfo=None)


def build(
    warehouse: Warehouse,
    delivery: CsvDelivery,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Run all build steps and return each table's row count and number of rows missing a dimension key.

    Failed assertions are recorded in `check_results`. With `strict`, they also fail the build.
    Each table is replaced atomically, so an interrupted build is safe to rerun.
    """
    raw_tables = load(warehouse, delivery)
    staged = StagingModels.of(raw_tables)
    results = run_concurrently(
        warehouse.spark,
        {
            "marts": partial(
                run_assertions,
                warehouse,
                staged,
                partial(build_marts, warehouse, staged),
                strict=strict,
            ),
            "snapshot": partial(
                take_status_snapshot,
                warehouse,
                staged.investor_status_updates,
                run_time,
            ),
        },
    )
    tables = {dataset.raw_table: raw_tables[dataset.name] for dataset in DATASETS}
    tables |= {**Marts.read(warehouse)._asdict(), STATUS_SNAPSHOT: results["snapshot"]}
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(has_missing_dimension_key(name)).alias("unmatched_rows"),
        )
        for name, df in tables.items()
    )


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the full warehouse from the archived CSV files and return row counts per table."""
    delivery = CsvDelivery.from_archive(RawTables(spark, source_dir))
    return build(Warehouse(spark, target_dir), delivery, utc_now(), strict)
