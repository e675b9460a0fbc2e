"""Tests that every job with an exact result matches its reference SQL on sample, edge-case and empty datasets."""

from functools import partial
from importlib import import_module

import pytest

from starmart.catalog import JOBS
from starmart.session import run_concurrently
from tests.helpers import assert_matches_sql

# Approximate and ML jobs, covered by test_estimates.py and test_learning.py.
APPROXIMATE_JOBS = {
    "approx_active_investors",
    "approx_amount_quantiles",
    "approx_column_profile",
    "fund_irr",
    "investor_segments",
    "nav_forecast",
    "redemption_propensity",
    "unusual_transactions",
}
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check_job(spark, name: str, book: str) -> None:
    job = JOBS[name]
    spec_module = import_module("..spec_sql", job.__module__)
    result_df = job(spark, book)
    assert_matches_sql(result_df, book, getattr(spec_module, name.upper()))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def sessions(spark, sample_book, awkward_book, empty_book):
    """Create one Spark session per dataset so that concurrent jobs do not share temporary views."""
    return {
        book: spark.newSession() for book in (sample_book, awkward_book, empty_book)
    }


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in APPROXIMATE_JOBS]
)
def test_job_matches_reference_sql(spark, sessions, name):
    run_concurrently(
        spark,
        {
            book: partial(check_job, session, name, book)
            for book, session in sessions.items()
        },
    )
