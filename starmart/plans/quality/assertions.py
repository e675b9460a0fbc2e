"""The 33 data quality assertions on the staging models and marts."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import Check, CheckReport, Expect, evaluate
from starmart.plans.raw import ASSET_CLASSES, STATUSES, TRANSACTION_TYPES, RawTables
from starmart.plans.staging import StagingModels, get_landed_tables, publish_staging
from starmart.plans.warehouse.marts import Marts, build_marts
from starmart.session import run_concurrently, tasks_for_groups
from starmart.sources.scratch import materialize
from starmart.sources.tables import Warehouse

log = logging.getLogger(__name__)


def transaction_checks(
    model: str, transactions: DataFrame, investors: DataFrame, funds: DataFrame
) -> list[Check]:
    """Return checks that each transaction is unique, has an accepted type and references a known investor and fund."""
    expect = Expect(model, transactions)
    return [
        *expect.identifiers("transaction_id"),
        expect.accepted_values("txn_type", TRANSACTION_TYPES),
        expect.relationships("investor_id", investors),
        expect.relationships("fund_id", funds),
    ]


def cash_flow_checks(
    fact: DataFrame, dim_investor: DataFrame, dim_fund: DataFrame
) -> list[Check]:
    """Return the grain, referential integrity and not-null checks for the cash-flow fact."""
    expect = Expect("fct_cash_flow", fact)
    return [
        *expect.identifiers("transaction_id"),
        expect.grain("transaction_id"),
        expect.relationships("investor_key", dim_investor),
        expect.relationships("fund_key", dim_fund),
        expect.not_null("cash_flow"),
    ]


def staging_checks(staged: StagingModels) -> list[Check]:
    """Return the checks that validate the staging models against the sources' data contracts."""
    investors = Expect("stg_investors", staged.investors)
    funds = Expect("stg_funds", staged.funds)
    updates = Expect("stg_investor_status_updates", staged.investor_status_updates)
    return [
        *investors.identifiers("investor_id"),
        investors.not_null("state"),
        *funds.identifiers("fund_id"),
        funds.accepted_values("asset_class", ASSET_CLASSES),
        *transaction_checks(
            "stg_transactions", staged.transactions, staged.investors, staged.funds
        ),
        Expect("stg_nav_monthly", staged.nav_monthly).not_null("nav_per_unit"),
        updates.accepted_values("status", STATUSES),
    ]


def mart_checks(marts: Marts) -> list[Check]:
    """Return the checks for the star schema constraints that downstream consumers rely on."""
    positions = Expect("fct_position_monthly", marts.fct_position_monthly)
    return [
        *Expect("dim_investor", marts.dim_investor).identifiers(
            "investor_key", "investor_id"
        ),
        *Expect("dim_fund", marts.dim_fund).identifiers("fund_key", "fund_id"),
        *Expect("dim_date", marts.dim_date).identifiers("date_key", "date_day"),
        *cash_flow_checks(marts.fct_cash_flow, marts.dim_investor, marts.dim_fund),
        positions.not_null("nav_per_unit"),
        positions.relationships("fund_key", marts.dim_fund),
    ]


def run_assertions(
    warehouse: Warehouse,
    staged: StagingModels,
    get_marts: Callable[[], Marts],
    custom: Sequence[Check] = (),
    strict: bool = False,
) -> CheckReport:
    """Evaluate the built-in and any `custom` checks, write the results to `check_results` and log a summary.

    Staging is checked while `get_marts` reads or builds the marts. The report indicates whether all checks
    `passed`. With `strict`, a failure raises `ChecksFailed` after the results are stored.
    """
    steps = {
        "marts": get_marts,
        "staging": lambda: materialize(evaluate(staging_checks(staged)).results),
    }
    with tasks_for_groups(warehouse.spark, staged.transactions.count()):
        marts, staging_results = run_concurrently(warehouse.spark, steps).values()
        results = staging_results.unionByName(
            evaluate([*mart_checks(marts), *custom]).results
        )
        report = CheckReport(warehouse["check_results"].replace(results))
    log.log(
        logging.INFO if report.passed else logging.WARNING,
        "assertions: %s",
        report.describe(),
    )
    if strict:
        report.raise_if_failed()
    return report


def check_suite(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    custom: Sequence[Check] = (),
    strict: bool = False,
) -> DataFrame:
    """Build the staging models and marts, and return the failure count for each assertion."""
    warehouse = Warehouse(spark, target_dir)
    staged = publish_staging(get_landed_tables(RawTables(spark, source_dir)))
    return run_assertions(
        warehouse, staged, partial(build_marts, warehouse, staged), custom, strict
    ).results
