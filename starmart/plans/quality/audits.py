"""Post-load audits of the raw tables: completeness, freshness and column profiles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import profiling
from starmart.plans.raw import RawTables
from starmart.plans.staging import DATASETS

SOURCES = tuple(dataset.landed_table for dataset in DATASETS)
HALF_YEAR_CLOSE = datetime(2025, 7, 2, 3)


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total and distinct row counts of each raw table."""
    tables = RawTables(spark, source_dir).several(
        *SOURCES, "investor_feed", "incoming_batch"
    )
    return profiling.row_counts(tables)


def check_source_freshness(
    spark: SparkSession, source_dir: str, now: datetime, warn_after_hours: float = 24
) -> DataFrame:
    """Flag each continuously loaded source whose latest row is older than `warn_after_hours` as of `now`."""
    tables = RawTables(spark, source_dir).several(
        "fund_transactions", "investor_status_updates"
    )
    return profiling.freshness(
        tables, "loaded_at", now, timedelta(hours=warn_after_hours)
    )


def freshness_at_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check source freshness as of the accounting close for the first half of 2025."""
    return check_source_freshness(spark, source_dir, now=HALF_YEAR_CLOSE)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts per source column, to identify keys and categorical columns."""
    return profiling.column_profile(RawTables(spark, source_dir).several(*SOURCES))
