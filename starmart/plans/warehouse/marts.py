"""The star schema: investor, fund and date dimensions, and fact tables for cash flows and NAV per unit."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sums import total
from starmart.operators.checks import ChecksFailed, require_identifiers
from starmart.operators.joins import union_all
from starmart.operators.star import (
    KeyLookup,
    build_date_spine,
    dimension,
    lookup_keys_balanced,
)
from starmart.plans import staging
from starmart.plans.intermediate import with_cash_flow
from starmart.plans.raw import RawTables
from starmart.plans.staging import StagingModels
from starmart.session import run_concurrently, tasks_for_groups
from starmart.sources.merging import merge
from starmart.sources.scratch import materialize
from starmart.sources.tables import Table, Warehouse

CASH_FLOW_COLUMNS = (
    "transaction_id",
    "investor_key",
    "fund_key",
    "date_key",
    "txn_date",
    "txn_type",
    "amount",
    "cash_flow",
)

# The intended grain of each mart, and the foreign keys from each fact to its dimensions.
GRAINS = {
    "dim_investor": ["investor_id"],
    "dim_fund": ["fund_id"],
    "dim_date": ["date_day"],
    "fct_cash_flow": ["transaction_id"],
    "fct_position_monthly": ["fund_id", "as_of_month"],
}
FOREIGN_KEYS = {
    "fct_cash_flow": ["investor_key", "fund_key", "date_key"],
    "fct_position_monthly": ["fund_key", "date_key"],
}


class Dimensions(NamedTuple):
    """The conformed dimensions of the two fact tables."""

    investor: DataFrame
    fund: DataFrame
    date: DataFrame

    @classmethod
    def of(
        cls,
        investors: DataFrame,
        funds: DataFrame,
        *date_sources: tuple[DataFrame, str],
    ) -> Self:
        """Build the dimensions from staged investors and funds, with a date spine covering the given date columns."""
        return cls(
            build_investor_dimension(investors),
            build_fund_dimension(funds),
            build_date_spine(*date_sources),
        )


class Marts(NamedTuple):
    """The five stored tables of the star schema."""

    dim_investor: DataFrame
    dim_fund: DataFrame
    dim_date: DataFrame
    fct_cash_flow: DataFrame
    fct_position_monthly: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Self:
        return cls(*(warehouse[name].read() for name in cls._fields))


def build_investor_dimension(investors: DataFrame) -> DataFrame:
    """Build the investor dimension from the current staged attributes. History is tracked in other tables."""
    attributes = [
        "full_name",
        "state",
        "signup_date",
        "referral_source",
        "referred_by_investor_id",
    ]
    return dimension(investors, "investor_key", ["investor_id"], attributes)


def build_fund_dimension(funds: DataFrame) -> DataFrame:
    """Build the fund dimension with all staged attributes."""
    attributes = [
        "fund_name",
        "asset_class",
        "structure",
        "manager",
        "vintage_year",
        "inception_date",
    ]
    return dimension(funds, "fund_key", ["fund_id"], attributes)


def build_cash_flow_fact(
    transactions: DataFrame,
    dimensions: Dimensions,
    keep: Sequence[str] = (),
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per transaction row, with dimension keys and the additive `amount` and `cash_flow`.

    Tasks are sized by the row count of `transactions`, or of their source `drawn_from` if given.
    """
    lookups = [
        KeyLookup("investor_id", dimensions.investor, "investor_id", "investor_key"),
        KeyLookup("fund_id", dimensions.fund, "fund_id", "fund_key"),
        KeyLookup("txn_date", dimensions.date, "date_day", "date_key"),
    ]
    return with_cash_flow(
        lookup_keys_balanced(transactions, lookups, drawn_from)
    ).select(*CASH_FLOW_COLUMNS, *keep)


def build_position_fact(
    nav: DataFrame, fund_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Build one fact row per valuation, with dimension keys and the semi-additive `nav_per_unit`.

    Tasks are sized by the row count of `nav`.
    """
    lookups = [
        KeyLookup("fund_id", fund_dim, "fund_id", "fund_key"),
        KeyLookup("as_of_month", date_dim, "date_day", "date_key"),
    ]
    return lookup_keys_balanced(nav, lookups).select(
        "fund_key", "date_key", "fund_id", "as_of_month", "nav_per_unit"
    )


def store_cash_flows(
    table: Table, fact: DataFrame, audit: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Replace the cash-flow fact, partitioned by `txn_year`.

    The write does not shuffle. Each task sorts its own rows by year, so its memory use depends on the
    size of the partitions produced by `build_cash_flow_fact`.
    """
    return table.replace(_with_year(fact), "txn_year", audit).drop("txn_year")


def merge_cash_flows(table: Table, fact: DataFrame, batch: str | None = None) -> None:
    """Upsert rows into a cash-flow fact by `transaction_id`. The first merge creates the table."""
    merge(table, _with_year(fact), ["transaction_id"], batch, partition_by="txn_year")


def _with_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("txn_year", F.year("txn_date"))


def store_entity_dimensions(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Create or replace `dim_investor` and `dim_fund` ahead of an incremental fact load."""
    investor_dim = build_investor_dimension(
        staging.INVESTORS.stage(raw_tables["investors"])
    )
    warehouse.replace_all(
        {
            "dim_investor": investor_dim,
            "dim_fund": build_fund_dimension(raw_tables["funds"]),
        }
    )


def extend_dimensions(warehouse: Warehouse, transactions: DataFrame) -> Dimensions:
    """Extend `dim_date` to cover the new transactions and return the stored dimensions."""
    date_sources = [(transactions, "txn_date")]
    if (existing_dates := warehouse["dim_date"].read_if_exists()) is not None:
        date_sources.append((existing_dates, "date_day"))
    date_dim = warehouse["dim_date"].replace(build_date_spine(*date_sources))
    return Dimensions(
        warehouse["dim_investor"].read(), warehouse["dim_fund"].read(), date_dim
    )


def build_marts(warehouse: Warehouse, staged: StagingModels) -> Marts:
    """Create or replace the three dimensions, then the two facts that reference them."""
    date_sources = (staged.transactions, "txn_date"), (
        staged.nav_monthly,
        "as_of_month",
    )
    dims_to_write = Dimensions.of(staged.investors, staged.funds, *date_sources)
    written_dims = warehouse.replace_all(
        {f"dim_{name}": df for name, df in dims_to_write._asdict().items()}
    )
    dimensions = Dimensions(*written_dims.values())
    cash_flows = build_cash_flow_fact(staged.transactions, dimensions)
    positions = build_position_fact(
        staged.nav_monthly, dimensions.fund, dimensions.date
    )
    write_tasks = {
        "fct_cash_flow": partial(
            store_cash_flows, warehouse["fct_cash_flow"], cash_flows
        ),
        "fct_position_monthly": partial(
            warehouse["fct_position_monthly"].replace, positions
        ),
    }
    return Marts(**written_dims, **run_concurrently(warehouse.spark, write_tasks))


def has_missing_dimension_key(table_name: str) -> Column:
    """Return a predicate for rows with any null dimension key. Always false for non-fact tables."""
    is_unmatched = F.lit(False)
    for key in FOREIGN_KEYS.get(table_name, ()):
        is_unmatched |= F.col(key).isNull()
    return is_unmatched


def compute_control_totals(marts: Marts) -> DataFrame:
    """Compute each mart's row count, distinct grain count, count of rows missing a dimension key and net cash."""
    totals = []
    for name, df in marts._asdict().items():
        has_cash_flow = "cash_flow" in df.columns
        grain_totals = df.groupBy(*GRAINS[name]).agg(
            F.count("*").alias("rows"),
            F.count_if(has_missing_dimension_key(name)).alias("unmatched"),
            *([F.sum("cash_flow").alias("cash")] if has_cash_flow else []),
        )
        totals.append(
            grain_totals.select(
                F.lit(name).alias("table_name"),
                total("rows").alias("row_count"),
                F.count("*").alias("grain_count"),
                total("unmatched").alias("unmatched_rows"),
                *([total("cash").alias("net_cash")] if has_cash_flow else []),
            )
        )
    return union_all(totals)


def _totals_struct() -> Column:
    return F.struct(F.count("*").alias("rows"), total("amount").alias("amount"))


def require_same_totals(before: Row, fact: DataFrame) -> None:
    """Raise `ChecksFailed` if the dimension lookups changed the row count or the total `amount`."""
    after = fact.agg(_totals_struct()).first()[0]
    if before != after:
        raise ChecksFailed(
            f"the dimension lookups turned {before.asDict()} into {after.asDict()}"
        )


def marts_run(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the whole star schema from landed raw tables and return its control totals."""
    staged = staging.publish_staging(
        staging.get_landed_tables(RawTables(spark, source_dir))
    )
    marts = build_marts(Warehouse(spark, target_dir), staged)
    with tasks_for_groups(
        spark, max(staged.transactions.count(), staged.nav_monthly.count())
    ):
        return materialize(compute_control_totals(marts))


def _store_dimension(
    warehouse: Warehouse, table_name: str, df: DataFrame, *keys: str
) -> DataFrame:
    return warehouse[table_name].replace(
        df, audit=partial(require_identifiers, table_name, keys)
    )


def build_shared_calendar(raw_tables: RawTables) -> DataFrame:
    """Build a date spine covering the dates of both facts."""
    return build_date_spine(
        (raw_tables["fund_transactions"], "txn_date"),
        (raw_tables["nav_monthly"], "as_of_month"),
    )


def dim_investor(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the investor dimension, validating that its surrogate and natural keys each uniquely identify a row."""
    df = build_investor_dimension(
        staging.INVESTORS.stage(RawTables(spark, source_dir)["investors"])
    )
    return _store_dimension(
        Warehouse(spark, target_dir), "dim_investor", df, "investor_key", "investor_id"
    )


def dim_fund(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the fund dimension, validating that its surrogate and natural keys each uniquely identify a row."""
    df = build_fund_dimension(RawTables(spark, source_dir)["funds"])
    return _store_dimension(
        Warehouse(spark, target_dir), "dim_fund", df, "fund_key", "fund_id"
    )


def dim_date(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the shared date dimension, validating that its surrogate and natural keys each uniquely identify a row."""
    df = build_shared_calendar(RawTables(spark, source_dir))
    return _store_dimension(
        Warehouse(spark, target_dir), "dim_date", df, "date_key", "date_day"
    )


def fct_cash_flow(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the cash-flow fact, validating that the dimension lookups neither drop nor duplicate rows."""
    raw_tables = RawTables(spark, source_dir)
    transactions = raw_tables["fund_transactions"]
    investors = staging.INVESTORS.stage(raw_tables["investors"])
    source_totals, *date_bounds = transactions.agg(
        _totals_struct(), F.min("txn_date"), F.max("txn_date")
    ).first()
    bounds_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(date_bounds).cast("array<date>")).alias("txn_date")
    )
    fact = build_cash_flow_fact(
        transactions,
        Dimensions.of(investors, raw_tables["funds"], (bounds_df, "txn_date")),
    )
    table = Warehouse(spark, target_dir)["fct_cash_flow"]
    return store_cash_flows(
        table, fact, audit=partial(require_same_totals, source_totals)
    )


def fct_position_monthly(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly NAV per unit fact. Missing months are not filled."""
    raw_tables = RawTables(spark, source_dir)
    nav = raw_tables["nav_monthly"]
    fact = build_position_fact(
        nav,
        build_fund_dimension(raw_tables["funds"]),
        build_date_spine((nav, "as_of_month")),
    )
    return Warehouse(spark, target_dir)["fct_position_monthly"].replace(fact)
