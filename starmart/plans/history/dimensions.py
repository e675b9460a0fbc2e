"""The investor dimension in each slowly changing dimension (SCD) type, and queries over type 2 history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scd
from starmart.operators.joins import join_as_of, union_all
from starmart.plans.raw import RawTables
from starmart.session import run_concurrently
from starmart.sources.tables import Warehouse

INVESTOR_FEED = scd.Feed(
    key=("investor_id",),
    time="changed_at",
    tracked=("email", "state", "accreditation"),
    untracked=("full_name",),
    tie_break=("change_id",),
    version_key="investor_version_key",
)
# Attributes for which types 3 and 6 store both a historical and a current value.
COMPARED_COLUMNS = ("state", "accreditation")

TYPE2_TABLE = "dim_investor_scd2"
VERSION_KEY = ("investor_id", "valid_from")
# The type 2 table is partitioned by this, so a merge overwrites the open versions and only appends closed ones.
CURRENT_PARTITION_EXPR = "is_current"

# Auxiliary tables written by merges and repairs. They are dropped when the type 2 table is rebuilt.
OBSERVATIONS_TABLE = "investor_observations"
UNAPPLIED_TABLE = "dim_investor_scd2_unapplied"
REPAIRS_TABLE = "dim_investor_scd2_repairs"

# Maps each table name to the function that builds it from the feed.
BUILDERS = {
    "dim_investor_scd0": lambda feed: scd.type0(feed, INVESTOR_FEED),
    "dim_investor_scd1": lambda feed: scd.type1(feed, INVESTOR_FEED),
    TYPE2_TABLE: lambda feed: scd.type2(feed, INVESTOR_FEED),
    "dim_investor_scd3": lambda feed: scd.type3(feed, INVESTOR_FEED, COMPARED_COLUMNS),
    "dim_investor_current": lambda feed: scd.type4(feed, INVESTOR_FEED).current,
    "dim_investor_history": lambda feed: scd.type4(feed, INVESTOR_FEED).history,
    "dim_investor_scd6": lambda feed: scd.type6(feed, INVESTOR_FEED, COMPARED_COLUMNS),
}


def build_dimensions(
    warehouse: Warehouse, feed: DataFrame, *table_names: str
) -> dict[str, DataFrame]:
    """Create or replace the given tables from `BUILDERS` and return their stored contents by name."""
    if TYPE2_TABLE in table_names:
        for name in OBSERVATIONS_TABLE, UNAPPLIED_TABLE, REPAIRS_TABLE:
            warehouse[name].drop()
    writes = {
        name: partial(
            warehouse[name].replace,
            BUILDERS[name](feed),
            CURRENT_PARTITION_EXPR if name == TYPE2_TABLE else None,
        )
        for name in table_names
    }
    return run_concurrently(warehouse.spark, writes)


def _build_one(
    spark: SparkSession, source_dir: str, target_dir: str | None, table_name: str
) -> DataFrame:
    feed = RawTables(spark, source_dir)["investor_feed"]
    return build_dimensions(Warehouse(spark, target_dir), feed, table_name)[table_name]


def scd0(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each investor's original attributes."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_scd0")


def scd1(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each investor's latest attributes, without history."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_scd1")


def scd2(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one version, with its validity interval, per change of email, state or accreditation."""
    return _build_one(spark, source_dir, target_dir, TYPE2_TABLE)


def scd3(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each investor's latest state and accreditation along with the values from the previous feed row."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_scd3")


def scd4_current(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the type 4 current table, with one row per investor."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_current")


def scd4_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the type 4 history table, with every observation as received."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_history")


def scd4(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the type 4 current and history tables and return their union."""
    feed = RawTables(spark, source_dir)["investor_feed"]
    dimensions = build_dimensions(
        Warehouse(spark, target_dir),
        feed,
        "dim_investor_current",
        "dim_investor_history",
    )
    current_df = dimensions["dim_investor_current"].withColumnRenamed(
        "last_updated", "version_date"
    )
    tables = {"current": current_df, "history": dimensions["dim_investor_history"]}
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def scd6(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the type 2 versions with the current state and accreditation on every row."""
    return _build_one(spark, source_dir, target_dir, "dim_investor_scd6")


def real_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feed rows that open a new version, including `change_id` for lineage."""
    return scd.collapse_repeats(
        RawTables(spark, source_dir)["investor_feed"], INVESTOR_FEED
    )


def _get_or_build_history(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    """Read the type 2 table, including any merged batches, or build it if it does not exist."""
    warehouse = Warehouse(spark, target_dir)
    existing_df = warehouse[TYPE2_TABLE].read_if_exists()
    return (
        scd2(spark, source_dir, warehouse.root) if existing_df is None else existing_df
    )


def scd2_current(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return each investor's current version from the stored type 2 table."""
    current_df = scd.current_versions(
        _get_or_build_history(spark, source_dir, target_dir)
    )
    return current_df.select(
        "investor_id", "state", "accreditation", "email", "valid_from"
    )


def scd2_as_of(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = date(2023, 9, 1),
) -> DataFrame:
    """Return each investor's attributes as of `day` from the stored type 2 table."""
    as_of_df = scd.as_of(_get_or_build_history(spark, source_dir, target_dir), day)
    return as_of_df.select("investor_id", "state", "accreditation", "email")


def scd2_point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join every transaction row to the investor version valid on the transaction date."""
    raw = RawTables(spark, source_dir)
    transactions = raw["fund_transactions"].select(
        "transaction_id", "investor_id", "txn_date", "amount"
    )
    versions = scd.type2(raw["investor_feed"], INVESTOR_FEED).select(
        *VERSION_KEY, "investor_version_key", *COMPARED_COLUMNS
    )
    return join_as_of(transactions, versions, ["investor_id"], "txn_date", "valid_from")


def scd6_by_current_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all investor history by each investor's current state."""
    versions = scd.type6(
        RawTables(spark, source_dir)["investor_feed"], INVESTOR_FEED, ["state"]
    )
    state_differs = ~F.col("historical_state").eqNullSafe(F.col("current_state"))
    return versions.groupBy("current_state").agg(
        F.count_if("is_current").alias("investor_count"),
        F.count("*").alias("version_count"),
        F.count_if(state_differs).alias("versions_elsewhere"),
        F.min("valid_from").alias("first_valid_from"),
    )
