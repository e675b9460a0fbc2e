"""Schemas and a reader for the raw landing tables, and the accepted values of their categorical columns."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import wall_clock

# Accepted values for funds.asset_class, fund_transactions.txn_type and accreditation status.
ASSET_CLASSES = (
    "Real Estate",
    "Private Credit",
    "Private Equity",
    "Art",
    "Legal Finance",
    "Short-Term Notes",
)
TRANSACTION_TYPES = (
    "subscription",
    "capital_call",
    "distribution",
    "redemption",
    "fee",
)
STATUSES = ("Pending", "Accredited", "Non-Accredited", "Suspended")

_INVESTOR_FEED_SCHEMA = (
    "change_id BIGINT, investor_id BIGINT, full_name STRING, email STRING, state STRING, "
    "accreditation STRING, changed_at DATE"
)
SCHEMAS = {
    "investors": (
        "investor_id BIGINT, first_name STRING, last_name STRING, state STRING, signup_date DATE, "
        "referral_source STRING, referred_by_investor_id BIGINT"
    ),
    "funds": (
        "fund_id BIGINT, fund_name STRING, asset_class STRING, structure STRING, manager STRING, "
        "vintage_year INT, inception_date DATE"
    ),
    "nav_monthly": "fund_id BIGINT, as_of_month DATE, nav_per_unit DOUBLE",
    # One row per load of a transaction: a correction repeats the transaction_id with a later loaded_at.
    "fund_transactions": (
        "transaction_id BIGINT, investor_id BIGINT, fund_id BIGINT, txn_date DATE, txn_type STRING, "
        "amount BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "investor_status_updates": (
        "update_id BIGINT, investor_id BIGINT, status STRING, updated_at TIMESTAMP_NTZ, source STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    # Change feed of investor attributes: the records received so far, and the next batch.
    "investor_feed": _INVESTOR_FEED_SCHEMA,
    "incoming_batch": _INVESTOR_FEED_SCHEMA,
    # Full extracts of the investor register. Rows with the same extracted_at form one complete snapshot.
    "investor_status_extracts": (
        "investor_id BIGINT, status STRING, updated_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ"
    ),
    # CSV files archived one row per line. Line 1 of a file is its header.
    "csv_lines": "line_id BIGINT, dataset STRING, file_name STRING, line_no INT, line_text STRING",
}


@dataclass(frozen=True)
class RawTables:
    """Reader for a directory that stores each raw table as `<name>.parquet`, either a file or a directory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def several(self, *names: str) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}


def loaded_before(as_of: datetime | None) -> Column:
    """Return a predicate for rows loaded before `as_of`, for replaying past runs. None matches all rows."""
    return F.lit(True) if as_of is None else F.col("loaded_at") < wall_clock(as_of)
