"""Tests that approximate results match exact reference values within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starmart.operators import summaries
from starmart.plans.quality.audits import SOURCES, approx_column_profile
from starmart.plans.raw import SCHEMAS
from starmart.plans.reports.cash_flow import (
    QUANTILES,
    approx_active_investors,
    approx_amount_quantiles,
)
from starmart.plans.reports.funds import fund_irr
from starmart.plans.spec_sql import LATEST_TRANSACTIONS
from tests.helpers import connect


@pytest.fixture(params=["larger_book", "awkward_book", "empty_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def query_by_key(data_dir: str, sql: str) -> dict[tuple, list]:
    return {
        tuple(key): values for *key, values in connect(data_dir).execute(sql).fetchall()
    }


def test_approx_active_investors_within_tolerance(spark, book):
    active_investors = query_by_key(
        book,
        """SELECT year(txn_date) * 12 + month(txn_date), asset_class, list(investor_id)
        FROM fund_transactions LEFT JOIN funds USING (fund_id)
        WHERE investor_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL""",
    )
    rows = approx_active_investors(spark, book).collect()
    assert len(rows) == len(active_investors)
    for row in rows:
        month_index = row.month_start.year * 12 + row.month_start.month
        monthly_ids = [
            active_investors.get((month_index - lag, row.asset_class), [])
            for lag in range(12)
        ]
        assert row.txn_count == len(monthly_ids[0])
        assert row.month_investors == pytest.approx(
            len(set(monthly_ids[0])), rel=0.05, abs=2
        )
        assert row.year_investors == pytest.approx(
            len(set().union(*monthly_ids)), rel=0.05, abs=2
        )


def test_approx_amount_quantiles_within_rank_tolerance(spark, book):
    amounts_by_group = query_by_key(
        book,
        """SELECT asset_class, txn_type, list(amount ORDER BY amount)
        FROM fund_transactions LEFT JOIN funds USING (fund_id) WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    rows = approx_amount_quantiles(spark, book).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row.asset_class, row.txn_type]
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        rank_tolerance = 0.001 * row.n + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.n
                <= max_rank + rank_tolerance
            )


def test_sketches_stay_accurate_when_merged_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(summaries, "FAN_IN", 4)
    n_rows, bigint_offset = (
        1_000_000,
        2**60 + 1,
    )  # A double cannot represent the offset exactly.
    df = spark.range(n_rows, numPartitions=16).select(
        (F.col("id") * 2 + bigint_offset).alias("x")
    )
    aggregates = {
        "n": summaries.count_of(),
        "hll": summaries.distinct_sketch("x"),
        "kll": summaries.quantile_sketch("x"),
    }
    merged_df = summaries.summarize(df, [], aggregates)
    estimates_df = merged_df.select(
        "n",
        F.hll_sketch_estimate("hll"),
        F.kll_sketch_get_quantile_bigint("kll", F.lit(0.9)),
    )
    row_count, approx_distinct, quantile = estimates_df.first()
    rank, remainder = divmod(quantile - bigint_offset, 2)
    assert (row_count, remainder) == (n_rows, 0)
    assert approx_distinct == pytest.approx(n_rows, rel=0.05)
    assert rank == pytest.approx(0.9 * n_rows, abs=0.001 * n_rows)


def test_approx_column_profile_within_tolerance(spark, book):
    db = connect(book)
    rows = approx_column_profile(spark, book).collect()
    assert len(rows) == sum(len(SCHEMAS[table].split(",")) for table in SOURCES)
    for table, column, row_count, null_count, approx_distinct in rows:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [(*exact_counts, exact_distinct)] = db.execute(sql).fetchall()
        assert [row_count, null_count] == exact_counts
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05)


def present_value(cash_flows: list[tuple[int, int]], rate: float) -> float:
    days = {day for day, _ in cash_flows}
    net_by_day = {
        day: sum(amount for flow_day, amount in cash_flows if flow_day == day)
        for day in days
    }
    return sum(
        amount / (1 + rate) ** ((day - min(days)) / 365)
        for day, amount in net_by_day.items()
    )


def test_present_value_changes_sign_at_fund_irr(spark, book):
    txns_by_fund = query_by_key(
        book,
        f"""SELECT fund_id, list((txn_date - DATE '2000-01-01', cash_flow, txn_type))
        FROM ({LATEST_TRANSACTIONS}) JOIN funds USING (fund_id)
        WHERE txn_date IS NOT NULL AND cash_flow <> 0 GROUP BY ALL""",
    )
    rows = fund_irr(spark, book).collect()
    assert len(rows) == len(txns_by_fund)
    for row in rows:
        txns = txns_by_fund[(row.fund_id,)]
        residual = max(
            0,
            -sum(
                amount
                for _, amount, txn_type in txns
                if txn_type in ("capital_call", "redemption")
            ),
        )
        assert (row.flow_count, row.residual) == (len(txns), residual)
        cash_flows = [
            *((day, amount) for day, amount, _ in txns),
            (max(txns)[0], residual),
        ]
        if present_value(cash_flows, -0.99) * present_value(cash_flows, 10) < 0:
            assert (
                present_value(cash_flows, row.irr - 1e-6)
                * present_value(cash_flows, row.irr + 1e-6)
                <= 0
            )
        else:
            assert row.irr is None
