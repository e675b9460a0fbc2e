"""SQL access to the warehouse through the session catalog.

Each table is registered under a name that points to its last completed write. The staging views query
the raw tables by name, so they reflect new writes immediately, while marts change only when rebuilt.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.plans.raw import RawTables
from starmart.plans.staging import DATASETS, StagingModels
from starmart.plans.warehouse.marts import FOREIGN_KEYS, Marts, build_marts
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

# The column used to filter each dataset by date.
DATE_COLUMNS = {
    "investors": "signup_date",
    "funds": "inception_date",
    "nav_monthly": "as_of_month",
    "transactions": "loaded_at",
    "investor_status_updates": "loaded_at",
}


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Register all stored tables and staging views in the session. Call again to see other sessions' writes."""
    warehouse = Warehouse(spark, root)
    registered_tables = warehouse.register()
    for dataset in DATASETS:
        if dataset.raw_table in registered_tables:
            dataset.publish_view(spark)
    return warehouse


def read_staging_views(spark: SparkSession) -> StagingModels:
    """Read the five staging models from the session's current views."""
    return StagingModels(*(spark.table(dataset.view) for dataset in DATASETS))


def count_model_rows(spark: SparkSession) -> DataFrame:
    """Query each staging view and mart by name, counting all rows and those missing a dimension key."""

    def build_count_query(model: str) -> str:
        is_unmatched = (
            " OR ".join(f"{key} IS NULL" for key in FOREIGN_KEYS.get(model, ()))
            or "false"
        )
        return f"SELECT '{model}' AS model, count(*) AS row_count, count_if({is_unmatched}) AS unmatched_rows FROM {model}"

    return spark.sql(
        " UNION ALL ".join(
            map(
                build_count_query,
                [*(dataset.view for dataset in DATASETS), *Marts._fields],
            )
        )
    )


def warehouse_sql_access(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cut_off: date = date(2024, 1, 1),
) -> DataFrame:
    """Return SQL row counts after each phase: initial build, raw table append, mart rebuild and raw table overwrite."""
    raw_tables = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    initial_batch, later_batch = {}, {}
    for dataset in DATASETS:
        is_before_cutoff = F.coalesce(
            F.col(DATE_COLUMNS[dataset.name]).cast("date") < F.lit(cut_off),
            F.lit(False),
        )
        initial_batch[dataset.raw_table] = raw_tables[dataset.landed_table].where(
            is_before_cutoff
        )
        later_batch[dataset.raw_table] = raw_tables[dataset.landed_table].where(
            ~is_before_cutoff
        )

    def snapshot_counts(phase: int) -> DataFrame:
        return materialize(
            count_model_rows(spark).select(F.lit(phase).alias("phase"), "*")
        )

    warehouse.replace_all(initial_batch)
    open_warehouse(spark, warehouse.root)
    build_marts(warehouse, read_staging_views(spark))
    counts_after_build = snapshot_counts(1)
    warehouse.append_all(later_batch, "later-rows")
    counts_after_append = snapshot_counts(2)
    build_marts(warehouse, read_staging_views(spark))
    counts_after_rebuild = snapshot_counts(3)
    warehouse.replace_all(later_batch)
    return union_all(
        [
            counts_after_build,
            counts_after_append,
            counts_after_rebuild,
            snapshot_counts(4),
        ]
    )
