"""Definitions of the five datasets: their CSV layouts and the renames and light cleaning applied in staging.

Staging models have one row per raw row and are never materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.raw import RawTables
from starmart.sources.csv_files import (
    DATE,
    ID,
    MONEY,
    NUMBER,
    TEXT,
    TIME,
    YEAR,
    CsvLayout,
)


@dataclass(frozen=True)
class Dataset:
    """A source dataset, delivered as CSV files matching `layout` or as the already typed `landed_table`."""

    name: str
    landed_table: str
    layout: CsvLayout
    staged_columns: Sequence[str]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def view(self) -> str:
        return f"stg_{self.name}"

    def stage(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*self.staged_columns)

    def publish(self, raw_df: DataFrame) -> None:
        """Register a DataFrame from outside the warehouse as `raw_<name>` and create its staging view."""
        raw_df.createOrReplaceTempView(self.raw_table)
        self.publish_view(raw_df.sparkSession)

    def publish_view(self, spark: SparkSession) -> None:
        """Create `stg_<name>` as a SQL view over `raw_<name>`, so it stays current when a write repoints that name."""
        query = f"SELECT {', '.join(self.staged_columns)} FROM {self.raw_table}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {self.view} AS {query}")


INVESTORS = Dataset(
    "investors",
    landed_table="investors",
    layout=CsvLayout(
        {
            "investor_id": ID,
            "first_name": TEXT,
            "last_name": TEXT,
            "state": TEXT,
            "signup_date": DATE,
            "referral_source": TEXT,
            "referred_by_investor_id": ID,
        }
    ),
    staged_columns=(
        "investor_id",
        "first_name",
        "last_name",
        "concat(first_name, ' ', last_name) AS full_name",
        "upper(btrim(state, ' \N{NO-BREAK SPACE}')) AS state",
        "signup_date",
        "referral_source",
        "referred_by_investor_id",
    ),
)

_FUND_FIELDS = {
    "fund_id": ID,
    "fund_name": TEXT,
    "asset_class": TEXT,
    "structure": TEXT,
    "manager": TEXT,
    "vintage_year": YEAR,
    "inception_date": DATE,
}
FUNDS = Dataset("funds", "funds", CsvLayout(_FUND_FIELDS), tuple(_FUND_FIELDS))

_NAV_FIELDS = {"fund_id": ID, "as_of_month": DATE, "nav_per_unit": NUMBER}
NAV_MONTHLY = Dataset(
    "nav_monthly", "nav_monthly", CsvLayout(_NAV_FIELDS), tuple(_NAV_FIELDS)
)

TRANSACTIONS = Dataset(
    "transactions",
    landed_table="fund_transactions",
    layout=CsvLayout(
        {
            "transaction_id": ID,
            "investor_id": ID,
            "fund_id": ID,
            "txn_date": DATE,
            "txn_type": TEXT,
            "amount": MONEY,
        }
    ),
    staged_columns=(
        "transaction_id",
        "investor_id",
        "fund_id",
        "txn_date",
        "txn_type",
        "bigint(round(amount)) AS amount",
    ),
)

STATUS_UPDATES = Dataset(
    "investor_status_updates",
    landed_table="investor_status_updates",
    layout=CsvLayout(
        {
            "update_id": ID,
            "investor_id": ID,
            "status": TEXT,
            "updated_at": TIME,
            "source": TEXT,
        }
    ),
    staged_columns=(
        "update_id",
        "investor_id",
        "status",
        "updated_at",
        "source AS source_system",
    ),
)

DATASETS = (INVESTORS, FUNDS, NAV_MONTHLY, TRANSACTIONS, STATUS_UPDATES)


class StagingModels(NamedTuple):
    """The staging model of each dataset."""

    investors: DataFrame
    funds: DataFrame
    nav_monthly: DataFrame
    transactions: DataFrame
    investor_status_updates: DataFrame

    @classmethod
    def of(cls, raw_tables: Mapping[str, DataFrame]) -> Self:
        """Build the staging models from raw tables keyed by dataset name."""
        return cls(
            **{
                dataset.name: dataset.stage(raw_tables[dataset.name])
                for dataset in DATASETS
            }
        )


def publish_staging(raw_tables: Mapping[str, DataFrame]) -> StagingModels:
    """Publish the five staging views over raw tables keyed by dataset name."""
    for dataset in DATASETS:
        dataset.publish(raw_tables[dataset.name])
    return StagingModels.of(raw_tables)


def get_landed_tables(raw_tables: RawTables) -> dict[str, DataFrame]:
    """Return the landed raw tables, keyed by dataset name."""
    return {dataset.name: raw_tables[dataset.landed_table] for dataset in DATASETS}
