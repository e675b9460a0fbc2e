"""Load delivered CSV files into typed raw tables and quarantine malformed lines."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import total
from starmart.operators.joins import union_all
from starmart.plans import staging
from starmart.plans.raw import RawTables
from starmart.plans.staging import DATASETS, Dataset
from starmart.session import run_concurrently
from starmart.sources import csv_files
from starmart.sources.csv_files import CsvLayout
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

log = logging.getLogger(__name__)

_FILE_KEY = ("dataset", "file_name")


class InvalidDeliveryError(Exception):
    """Raised when a dataset's files are missing, or a strict load finds a malformed line or an invalid header."""


@dataclass(frozen=True)
class CsvDelivery:
    """The lines of a set of CSV files, each tagged with its `dataset`. Archived lines already have `is_header`."""

    lines: DataFrame

    @classmethod
    def from_archive(cls, raw_tables: RawTables) -> Self:
        """Read the files archived in the `csv_lines` table."""
        return cls(
            raw_tables["csv_lines"]
            .drop("line_id")
            .withColumn("is_header", F.col("line_no") == 1)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, dataset_names: Sequence[str] = ()
    ) -> Self:
        """Read each dataset (all five by default) from its `<name>` subfolder, falling back to `<name>*` files."""
        lines = []
        for name in dataset_names or [dataset.name for dataset in DATASETS]:
            path, pattern = f"{folder}/{name}", "*"
            if not Folder(spark, path).exists():
                path, pattern = folder, f"{name}*"
            if csv_files.list_files(
                spark.read.option("pathGlobFilter", pattern), path
            ).isEmpty():
                raise InvalidDeliveryError(f"{folder} has no files for {name}")
            dataset_lines = csv_files.read_lines(
                spark.read.option("pathGlobFilter", pattern), path
            )
            lines.append(dataset_lines.select(F.lit(name).alias("dataset"), "*"))
        return cls(csv_files.add_line_numbers(union_all(lines)))

    def read_once(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform` to the lines, materialize them in scratch space, and return them with `is_header`."""
        materialized = materialize(transform(self.lines))
        return (
            materialized
            if "is_header" in materialized.columns
            else csv_files.mark_headers(materialized)
        )


def load(
    warehouse: Warehouse,
    delivery: CsvDelivery,
    datasets: Sequence[Dataset] = DATASETS,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Create or replace each dataset's raw table and staging view. Return the raw tables keyed by dataset name.

    Each line is read and validated once. Malformed lines are quarantined in `rejected_lines`, and
    `load_report` holds per-file counts. Fields are parsed by position, so `header_matches` in the report
    records whether a file's header matches its layout. With `strict`, a malformed line or an invalid
    or missing header fails the load before any raw table is replaced.
    """
    is_selected = F.col("dataset").isin([dataset.name for dataset in datasets])

    def apply_layout_check(check: Callable[[CsvLayout], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("dataset") == dataset.name, check(dataset.layout))
                for dataset in datasets
            ]
        )

    def replace_dataset_rows(table_name: str, df: DataFrame) -> DataFrame:
        """Replace only the selected datasets' rows in a table and return the new rows."""
        if len(datasets) < len(DATASETS) and warehouse[table_name].exists():
            df = union_all([df, warehouse[table_name].read().where(~is_selected)])
        return warehouse[table_name].replace(df).where(is_selected)

    is_well_formed = apply_layout_check(CsvLayout.is_well_formed)
    lines = delivery.read_once(
        lambda df: df.where(is_selected).withColumn("is_well_formed", is_well_formed)
    )
    data_lines = lines.where(csv_files.is_data_line())
    line_checks = lines.select(
        *_FILE_KEY,
        (csv_files.is_data_line() & ~F.col("is_well_formed")).alias("is_rejected"),
        (F.col("is_header") & apply_layout_check(CsvLayout.is_own_header)).alias(
            "is_own_header"
        ),
    )
    header_matches = F.bool_or("is_own_header").alias("header_matches")
    malformed = data_lines.where("NOT is_well_formed").drop(
        "is_well_formed", "is_header"
    )
    write_rejected_lines = partial(replace_dataset_rows, "rejected_lines", malformed)
    write_tasks = {
        dataset.name: partial(
            _store_raw, warehouse, data_lines.where("is_well_formed"), dataset
        )
        for dataset in datasets
    }
    if not strict:
        write_tasks["rejected_lines"] = write_rejected_lines
    elif failure := write_rejected_lines().first():
        raise InvalidDeliveryError(
            f"{failure.file_name} has a malformed line; rejected_lines lists them all"
        )
    elif (
        failure := line_checks.groupBy(*_FILE_KEY)
        .agg(header_matches)
        .where("NOT header_matches")
        .first()
    ):
        raise InvalidDeliveryError(
            f"{failure.file_name} does not start with the header of {failure.dataset}"
        )
    written_tables = run_concurrently(warehouse.spark, write_tasks)

    line_metrics = union_all(
        [
            line_checks,
            *(
                _count_null_fields(written_tables[dataset.name], dataset)
                for dataset in datasets
            ),
        ]
    )
    file_metrics = line_metrics.groupBy(*_FILE_KEY).agg(
        F.count_if("is_rejected").alias("rejected_lines"),
        header_matches,
        F.count("null_fields").alias("loaded_rows"),
        total("null_fields").alias("null_fields"),
    )
    report = replace_dataset_rows("load_report", file_metrics)
    if failure := report.where("NOT header_matches").first():
        log.warning(
            "%s has an unexpected header; load_report lists all such files",
            failure.file_name,
        )
    return {dataset.name: written_tables[dataset.name] for dataset in datasets}


def _store_raw(
    warehouse: Warehouse, well_formed: DataFrame, dataset: Dataset
) -> DataFrame:
    dataset_lines = well_formed.where(F.col("dataset") == dataset.name)
    raw_df = warehouse[dataset.raw_table].replace(dataset.layout.typed(dataset_lines))
    dataset.publish_view(warehouse.spark)
    return raw_df


def _count_null_fields(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    null_count_sql = " + ".join(
        f"int({name} IS NULL)" for name in dataset.layout.fields
    )
    return raw_df.select(
        F.lit(dataset.name).alias("dataset"),
        "file_name",
        F.expr(null_count_sql).alias("null_fields"),
    )


def seed_csv_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all five CSV datasets and return per-file counts of loaded rows, rejected lines and null fields."""
    warehouse = Warehouse(spark, target_dir)
    load(
        warehouse, CsvDelivery.from_archive(RawTables(spark, source_dir)), strict=strict
    )
    return warehouse["load_report"].read()[
        ["dataset", "file_name", "loaded_rows", "rejected_lines", "null_fields"]
    ]


def _load_view(
    spark: SparkSession, source_dir: str, target_dir: str | None, dataset: Dataset
) -> DataFrame:
    load(
        Warehouse(spark, target_dir),
        CsvDelivery.from_archive(RawTables(spark, source_dir)),
        [dataset],
    )
    return spark.table(dataset.view)


def stg_investors(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the investor files and publish them with a full name and a normalized state code."""
    return _load_view(spark, source_dir, target_dir, staging.INVESTORS)


def stg_funds(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the fund files and publish them as a typed view."""
    return _load_view(spark, source_dir, target_dir, staging.FUNDS)


def stg_transactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the transaction files and publish them with amounts rounded to integers (half away from zero)."""
    return _load_view(spark, source_dir, target_dir, staging.TRANSACTIONS)


def stg_nav_monthly(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the monthly net asset value files and publish them as a typed view."""
    return _load_view(spark, source_dir, target_dir, staging.NAV_MONTHLY)


def stg_status_updates(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the status update files and publish them as a typed view, including duplicate messages."""
    return _load_view(spark, source_dir, target_dir, staging.STATUS_UPDATES)
