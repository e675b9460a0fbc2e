"""Tests that ML jobs are accurate on held-out data and handle edge-case and empty datasets."""

from datetime import date, datetime
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from starmart.plans.learning.anomalies import unusual_transactions
from starmart.plans.learning.nav_forecast import nav_forecast
from starmart.plans.learning.redemptions import redemption_propensity
from starmart.plans.learning.segments import investor_segments
from starmart.plans.raw import ASSET_CLASSES
from starmart.plans.spec_sql import (
    LATEST_TRANSACTIONS,
    ACCEPTED_ASSET_CLASSES,
    ACCEPTED_TXN_TYPES,
)
from starmart.session import run_concurrently
from tests.books import write_raw_tables
from tests.helpers import assert_matches_sql, connect, collect_rows

CUTOFF_DATE = date(2024, 7, 1)

OUTCOMES_SQL = f"""
SELECT investor_id, count(*) FILTER (txn_type = 'redemption' AND txn_date BETWEEN '{CUTOFF_DATE}' AND '2025-06-30') > 0
    AS redeemed
FROM fund_transactions WHERE investor_id IS NOT NULL GROUP BY investor_id HAVING min(txn_date) < '{CUTOFF_DATE}'"""

NAV_CHANGES_SQL = f"""
SELECT fund_id, as_of_month, lag(min(nav_per_unit)) OVER (PARTITION BY fund_id ORDER BY as_of_month)
    AS previous_nav, min(nav_per_unit) AS actual_nav
FROM nav_monthly JOIN funds USING (fund_id) WHERE nav_per_unit > 0 GROUP BY fund_id, as_of_month
QUALIFY previous_nav IS NOT NULL AND as_of_month >= '{CUTOFF_DATE}'"""


def table(data_dir: str, table_name: str) -> list[tuple]:
    return connect(data_dir).execute(f"FROM {table_name}").fetchall()


def evaluate_segments(data_dir: str, segments_df) -> tuple[float, float]:
    """Validate each row; return the unexplained variance ratio and the fraction assigned to their nearest centroid."""
    share_exprs = [
        f"coalesce(sum(amount) FILTER (asset_class = '{name}'), 0) / committed"
        for name in ASSET_CLASSES
    ]
    expected = connect(data_dir).execute(
        f"""SELECT investor_id, sum(amount) AS committed, [{", ".join(share_exprs)}]
        FROM fund_transactions JOIN funds USING (fund_id)
        WHERE txn_type = 'subscription' AND amount > 0 AND investor_id IS NOT NULL
            AND asset_class IN {ACCEPTED_ASSET_CLASSES}
        GROUP BY investor_id ORDER BY investor_id"""
    )
    expected, rows = expected.fetchall(), collect_rows(segments_df)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    features = np.array([row[2] for row in expected])
    labels = np.array([row[2] for row in rows])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    unexplained_ratio = (assigned_distances**2).sum() / (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    return unexplained_ratio, np.mean(assigned_distances <= distances.min(axis=1))


def test_segments_are_compact_and_converged(spark, larger_book, warehouse):
    unexplained_ratio, nearest_centroid_ratio = evaluate_segments(
        larger_book, investor_segments(spark, larger_book, warehouse.root)
    )
    assert unexplained_ratio <= 0.4
    assert nearest_centroid_ratio >= 0.98
    assert collect_rows(warehouse["investor_segment_profiles"].read(), "segment") == [
        (n,) for n in range(5)
    ]


@pytest.mark.parametrize("job", [investor_segments, redemption_propensity])
def test_warns_when_fit_does_not_converge(spark, sample_book, job):
    with pytest.warns(RuntimeWarning, match="did not converge"):
        job(spark, sample_book, max_iterations=1)


def test_segments_handle_edge_cases(spark, awkward_book):
    _, nearest_centroid_ratio = evaluate_segments(
        awkward_book, investor_segments(spark, awkward_book)
    )
    assert nearest_centroid_ratio >= 0.98


def test_redemption_propensity_is_accurate_without_data_leakage(
    spark, larger_book, warehouse, tmp_path
):
    scored_df = redemption_propensity(spark, larger_book, warehouse.root)
    assert_matches_sql(scored_df.drop("probability"), larger_book, OUTCOMES_SQL)
    rows = scored_df.collect()
    pos_scores, neg_scores = (
        np.array([r.probability for r in rows if r.redeemed == label])
        for label in (True, False)
    )
    auc = np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2
    assert auc >= 0.72
    assert warehouse[
        "redemption_propensity_model"
    ].read().first().area_under_roc == pytest.approx(auc, abs=1e-5)

    pre_cutoff_rows = table(
        larger_book, f"fund_transactions WHERE txn_date < '{CUTOFF_DATE}'"
    )
    pre_cutoff_dir = write_raw_tables(
        tmp_path / "past",
        funds=table(larger_book, "funds"),
        fund_transactions=pre_cutoff_rows,
    )
    pre_cutoff_df = redemption_propensity(spark, pre_cutoff_dir)
    assert collect_rows(pre_cutoff_df, "investor_id", "probability") == collect_rows(
        scored_df, "investor_id", "probability"
    )


def test_redemption_propensity_handles_edge_cases(spark, awkward_book):
    scored_df = redemption_propensity(spark, awkward_book).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(scored_df.drop("probability"), awkward_book, OUTCOMES_SQL)


def test_nav_forecast_beats_carry_forward_baseline_without_data_leakage(
    spark, larger_book, warehouse, tmp_path
):
    forecast_df = nav_forecast(spark, larger_book, warehouse.root)
    assert_matches_sql(forecast_df.drop("forecast_nav"), larger_book, NAV_CHANGES_SQL)
    previous, actual, forecast = np.array(
        collect_rows(forecast_df, "previous_nav", "actual_nav", "forecast_nav")
    ).T
    errors = [
        np.mean(abs(predicted - actual) / actual) for predicted in (forecast, previous)
    ]
    assert errors[0] <= 0.95 * errors[1]
    model_metadata = warehouse["nav_forecast_model"].read().first()
    assert [
        model_metadata.forecast_error,
        model_metadata.carry_forward_error,
    ] == pytest.approx(errors)
    assert LinearRegressionModel.load(model_metadata.path).coefficients[0] > 0

    nav_rows = table(larger_book, "nav_monthly")
    perturbed_rows = [
        (fund_id, month, nav and nav * (1 + (month >= CUTOFF_DATE)))
        for fund_id, month, nav in nav_rows
    ]
    perturbed_dir = write_raw_tables(
        tmp_path / "other",
        funds=table(larger_book, "funds"),
        nav_monthly=perturbed_rows,
    )
    cutoff_forecasts = [
        dict(
            collect_rows(
                df.where(df.as_of_month == CUTOFF_DATE), "fund_id", "forecast_nav"
            )
        )
        for df in (forecast_df, nav_forecast(spark, perturbed_dir))
    ]
    assert cutoff_forecasts[0] == pytest.approx(cutoff_forecasts[1])


def test_nav_forecast_handles_edge_cases(spark, awkward_book):
    forecast_df = nav_forecast(spark, awkward_book).where(
        "forecast_nav BETWEEN 1e-9 AND 1e9"
    )
    assert_matches_sql(forecast_df.drop("forecast_nav"), awkward_book, NAV_CHANGES_SQL)


def test_detects_injected_anomalies(spark, larger_book, tmp_path):
    clean_rows = connect(larger_book).execute(
        f"""SELECT * EXCLUDE (cash_flow) FROM ({LATEST_TRANSACTIONS}) SEMI JOIN funds USING (fund_id)
        WHERE txn_type IN {ACCEPTED_TXN_TYPES} AND amount > 0 AND investor_id IS NOT NULL ORDER BY transaction_id"""
    )
    clean_rows = clean_rows.fetchall()
    injected_ids = {row[0] for row in Random(2).sample(clean_rows, 100)}
    rows = [
        (*row[:5], row[5] * 100, row[6]) if row[0] in injected_ids else row
        for row in clean_rows
    ]
    data_dir = write_raw_tables(
        tmp_path, funds=table(larger_book, "funds"), fund_transactions=rows
    )
    anomalies = unusual_transactions(spark, data_dir).collect()
    assert (
        len(
            injected_ids
            & {row.transaction_id for row in anomalies if row.reason == "too_large"}
        )
        >= 95
    )
    assert len(anomalies) <= 150
    assert [row.rank for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )


def test_non_positive_amounts_are_flagged_but_not_ranked(spark, awkward_book):
    unranked_df = (
        unusual_transactions(spark, awkward_book)
        .where("rank IS NULL")
        .select("transaction_id", "reason")
    )
    expected_sql = f"""SELECT transaction_id, if(amount = 0, 'zero', 'negative') AS reason FROM ({LATEST_TRANSACTIONS})
        WHERE amount <= 0 AND (txn_type IN {ACCEPTED_TXN_TYPES}) IS NOT false
            AND (fund_id IN (SELECT fund_id FROM funds)) IS NOT false"""
    assert_matches_sql(unranked_df, awkward_book, expected_sql)


@pytest.mark.parametrize(
    "job",
    [investor_segments, redemption_propensity, nav_forecast, unusual_transactions],
)
def test_job_handles_empty_and_minimal_datasets(spark, empty_book, tmp_path, job):
    fund = (1, "Keel", ASSET_CLASSES[0], None, None, None, None)
    day = date(2024, 6, 1)
    loaded_at = datetime(2024, 6, 2)
    minimal_dir = write_raw_tables(
        tmp_path,
        funds=[fund],
        fund_transactions=[
            (1, 1, 1, day, "subscription", 5, loaded_at),
            (2, 1, 1, day, "fee", 0, loaded_at),
        ],
        nav_monthly=[(1, day, 10.0), (1, CUTOFF_DATE, 11.0)],
    )
    results = run_concurrently(
        spark,
        {
            data_dir: partial(job, spark, data_dir)
            for data_dir in (empty_book, minimal_dir)
        },
    )
    assert results[empty_book].isEmpty()
    assert len(results[minimal_dir].collect()) == 1
    assert results[empty_book].dtypes == results[minimal_dir].dtypes
