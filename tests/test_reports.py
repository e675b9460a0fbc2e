"""End-to-end report tests on a dataset small enough to verify by hand. All names are fictional."""

from datetime import date, datetime

import pytest

from starmart.plans.history.snapshots import snapshot_hard_deletes
from starmart.plans.quality.violations import check_grain
from starmart.plans.reports.accounts import holdings_valuation
from starmart.plans.reports.compliance import unaccredited_subscriptions
from starmart.plans.reports.investors import (
    investor_report_legacy,
    investor_summary,
    reconcile_reports,
)
from starmart.plans.warehouse.lifecycle import fct_commitment_lifecycle
from tests.books import write_raw_tables
from tests.helpers import assert_rows_equal

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
NOON = datetime(2024, 1, 1, 12)
LATER = datetime(2024, 2, 1, 23)
NEXT_YEAR = datetime(2025, 3, 1)
ANA, BO, CY, ART, CREDIT = 1, 2, 3, 10, 20


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("by-hand"),
        investors=[
            (ANA, "Ana", "Keel", " ny", JAN, None, None),
            (BO, "Bo", None, "NJ", JAN, None, None),
            (CY, "Cy", "Idle", "CA", JAN, None, None),
        ],
        funds=[
            (ART, "Easel", "Art", *[None] * 4),
            (CREDIT, "Tally", "Private Credit", *[None] * 4),
        ],
        nav_monthly=[
            (ART, FEB, 10.0),
            (ART, MAR, 25.0),
            (ART, MAR, 20.0),
            (ART, APR, 0.0),
        ],
        fund_transactions=[
            (1, ANA, ART, JAN, "subscription", 500, NOON),
            (2, ANA, ART, JAN, "capital_call", 100, NOON),
            (3, ANA, ART, FEB, "capital_call", 400, LATER),
            (4, ANA, ART, MAR, "distribution", 300, LATER),
            (5, ANA, ART, APR, "redemption", 200, LATER),
            (6, ANA, CREDIT, APR, "distribution", 300, LATER),
            (7, ANA, 404, APR, "distribution", 999, LATER),
            (8, ANA, ART, APR, "fee", 9, LATER),
            # Bo's only transaction is a subscription; a later correction changes its fund, date and amount.
            (9, BO, ART, JAN, "subscription", 70, NOON),
            (9, BO, CREDIT, FEB, "subscription", 80, NEXT_YEAR),
            (10, CY, ART, JAN, "fee", 5, NOON),
            (11, 404, ART, JAN, "subscription", 1, NOON),
        ],
        investor_status_updates=[
            # Statuses A, B, A share a timestamp: the third update is a redelivered duplicate of the first.
            (1, ANA, "Accredited", NOON, "portal", NOON),
            (2, ANA, "Suspended", NOON, "portal", NOON),
            (3, ANA, "Accredited", NOON, "desk", LATER),
            (4, BO, "Accredited", LATER, "portal", LATER),
        ],
        investor_status_extracts=[
            (ANA, "Pending", None, NOON),
            (BO, None, None, NOON),
            (ANA, "Accredited", NOON, LATER),
            (ANA, "Accredited", LATER, NEXT_YEAR),
            (BO, None, None, NEXT_YEAR),
        ],
    )


def test_summary_zero_fills_totals_and_ignores_duplicate_status_update(spark, book):
    assert list(map(tuple, investor_summary(spark, book).collect())) == [
        (ANA, "Ana Keel", "NY", 500, 500, 1_599, 9, 1_290, 3, "Suspended"),
        (BO, None, "NJ", 150, 0, 0, 0, 0, 2, "Accredited"),
    ]


def test_legacy_report_keeps_nulls_uses_last_update_and_breaks_asset_class_ties_by_name(
    spark, book
):
    assert list(map(tuple, investor_report_legacy(spark, book).collect())) == [
        (ANA, "Ana Keel", "NY", 500, 500, 1_599, 9, 1_290, "Accredited", 3, "Art"),
        (BO, None, "NJ", 150, None, None, None, 0, "Accredited", 2, None),
    ]


def test_reconciliation_lists_differences_between_legacy_report_and_summary(
    spark, book
):
    null_total_diffs = [
        (BO, column, None, "0") for column in ("called", "distributed", "fees")
    ]
    assert_rows_equal(
        reconcile_reports(spark, book),
        [(ANA, "current_status", "Accredited", "Suspended"), *null_total_diffs],
    )


def test_holdings_valuation_uses_nav_as_of_transaction_date(spark, book):
    """January has no NAV yet. 400 buys 40 units at a NAV of 10; 200 redeems 10 units at 20, the lower March NAV."""
    assert_rows_equal(
        holdings_valuation(spark, book), [(ANA, ART, 40.0, 10.0, 1, 20.0, 600.0)]
    )


def test_unaccredited_subscriptions_use_end_of_day_status(spark, book):
    expected = [
        (1, ANA, ART, JAN, 500, "Suspended", NOON),
        (11, 404, ART, JAN, 1, None, None),
    ]
    assert_rows_equal(unaccredited_subscriptions(spark, book), expected)


def test_lifecycle_records_milestones_and_drops_superseded_investor_fund_pair(
    spark, book
):
    null_milestones = [None] * 6
    expected = [
        (ANA, ART, 500, JAN, JAN, FEB, MAR, APR, APR, 91),
        (BO, CREDIT, 80, FEB, *null_milestones),
        (404, ART, 1, JAN, *null_milestones),
    ]
    assert_rows_equal(fct_commitment_lifecycle(spark, book), expected)


def test_snapshot_has_validity_gap_when_deleted_investor_reappears(spark, book):
    expected = [
        (ANA, "Pending", None, NOON, LATER, "changed"),
        (ANA, "Accredited", NOON, LATER, None, None),
        (BO, None, None, NOON, LATER, "deleted"),
        (BO, None, None, NEXT_YEAR, None, None),
    ]
    assert_rows_equal(snapshot_hard_deletes(spark, book).drop("scd_id"), expected)


def test_grain_check_detects_join_fan_out_from_duplicate_fund(spark, tmp_path):
    transaction = (1, None, ART, JAN, "fee", 5, NOON)
    data_dir = write_raw_tables(
        tmp_path, funds=[(ART, *[None] * 6)] * 2, fund_transactions=[transaction]
    )
    assert_rows_equal(
        check_grain(spark, data_dir), [("fct_cash_flow", 1, None, None, 2)]
    )
