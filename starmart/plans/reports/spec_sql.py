"""DuckDB reference queries defining the expected reports over the raw tables, written for clarity over performance."""

from starmart.plans.history.spec_sql import SCD2_CURRENT
from starmart.plans.spec_sql import (
    COMBINED_FEEDS,
    CURRENT_STATUSES,
    FEED_VERSIONS,
    LATEST_TRANSACTIONS,
    NET_CASH,
    REPORT_MEASURES,
    SIGNED_TRANSACTIONS,
    sum_amount_sql,
    messages,
)
from starmart.plans.warehouse.spec_sql import DIM_DATE, DIM_INVESTOR

INVESTOR_METRICS = f"""
SELECT investor_id, {REPORT_MEASURES}, count(DISTINCT fund_id) AS fund_count
FROM ({SIGNED_TRANSACTIONS}) GROUP BY investor_id"""

INVESTOR_SUMMARY = f"""
SELECT investor_id, full_name AS investor, state, money.* EXCLUDE (investor_id), status AS current_status
FROM ({INVESTOR_METRICS}) money
JOIN ({DIM_INVESTOR}) USING (investor_id) LEFT JOIN ({CURRENT_STATUSES}) USING (investor_id)
WHERE committed > 0 ORDER BY committed DESC, investor_id"""

TOP_ASSET_CLASS = """
SELECT DISTINCT ON (investor_id) investor_id, asset_class AS top_asset_class, sum(amount)::BIGINT AS distributed
FROM fund_transactions JOIN funds USING (fund_id)
WHERE txn_type = 'distribution' AND investor_id IS NOT NULL
GROUP BY investor_id, asset_class ORDER BY investor_id, distributed DESC NULLS LAST, asset_class NULLS LAST"""

INVESTOR_REPORT_LEGACY = f"""
SELECT investor_id, investor, state AS st, committed, strict.called, strict.distributed, strict.fees,
    net_cash, newest.status AS current_status, fund_count, top_asset_class
FROM ({INVESTOR_SUMMARY})
JOIN (
    SELECT investor_id, {sum_amount_sql("capital_call")} AS called, {sum_amount_sql("distribution")} AS distributed,
        {sum_amount_sql("fee")} AS fees
    FROM fund_transactions GROUP BY investor_id
) strict USING (investor_id)
LEFT JOIN (
    SELECT investor_id, first(status ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS status
    FROM investor_status_updates GROUP BY investor_id
) newest USING (investor_id)
LEFT JOIN ({TOP_ASSET_CLASS}) USING (investor_id)
ORDER BY committed DESC, investor_id"""

RECONCILE_REPORTS = f"WITH legacy AS ({INVESTOR_REPORT_LEGACY}), summary AS ({INVESTOR_SUMMARY})\n" + (
    " UNION ALL ".join(
        f"""SELECT investor_id, '{name}' AS column_name,
            legacy.{name}::TEXT AS legacy_value, summary.{name}::TEXT AS summary_value
        FROM legacy JOIN summary USING (investor_id) WHERE legacy.{name} IS DISTINCT FROM summary.{name}"""
        for name in ("called", "distributed", "fees", "current_status")
    )
)

SIGNUP_COHORTS = f"""
SELECT date_trunc('month', signup_date)::DATE AS signup_month, referral_source,
    count(DISTINCT i.investor_id) AS investor_count, count(DISTINCT t.investor_id) AS subscribed,
    count(DISTINCT t.investor_id) FILTER (txn_date - signup_date BETWEEN 0 AND 90) AS subscribed_in_90_days,
    coalesce(sum(amount), 0)::BIGINT AS committed
FROM investors i LEFT JOIN ({LATEST_TRANSACTIONS}) t ON t.investor_id = i.investor_id AND txn_type = 'subscription'
GROUP BY ALL"""

INVESTOR_FUND_POSITIONS = f"""
SELECT investor_id, fund_id,
    coalesce({sum_amount_sql("subscription")}, 0) AS committed, coalesce({sum_amount_sql("capital_call")}, 0) AS called,
    coalesce({sum_amount_sql("distribution")}, 0) AS distributed, coalesce({sum_amount_sql("redemption")}, 0) AS redeemed,
    coalesce({sum_amount_sql("fee")}, 0) AS fees, committed - called AS unfunded,
    if(called > 0, (distributed + redeemed) / called, NULL) AS returned_ratio
FROM ({LATEST_TRANSACTIONS}) WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL
GROUP BY investor_id, fund_id"""

CAPITAL_ACCOUNT_LEDGER = f"""
SELECT transaction_id, investor_id, txn_date, row_number() OVER account AS entry_no, cash_flow,
    coalesce(sum(cash_flow) OVER account, 0)::BIGINT AS balance
FROM ({LATEST_TRANSACTIONS}) WHERE investor_id IS NOT NULL AND txn_date IS NOT NULL
WINDOW account AS (PARTITION BY investor_id ORDER BY txn_date, transaction_id)"""

HOLDINGS_VALUATION = f"""
WITH trades AS (
    SELECT *, amount / (
        SELECT first(nav_per_unit ORDER BY as_of_month DESC, nav_per_unit) FROM nav_monthly n
        WHERE n.fund_id = t.fund_id AND nav_per_unit > 0 AND as_of_month <= txn_date
    ) AS units
    FROM ({LATEST_TRANSACTIONS}) t
    WHERE txn_type IN ('capital_call', 'redemption')
        AND investor_id IS NOT NULL AND fund_id IS NOT NULL AND amount IS NOT NULL
),
holdings AS (
    SELECT investor_id, fund_id,
        coalesce(sum(units) FILTER (txn_type = 'capital_call'), 0) AS units_bought,
        coalesce(sum(units) FILTER (txn_type = 'redemption'), 0) AS units_sold,
        count(*) - count(units) AS unpriced
    FROM trades GROUP BY ALL
)
SELECT holdings.*, latest_nav, (units_bought - units_sold) * latest_nav AS market_value
FROM holdings LEFT JOIN (
    SELECT fund_id, first(nav_per_unit ORDER BY as_of_month DESC, nav_per_unit) AS latest_nav
    FROM nav_monthly WHERE nav_per_unit > 0 GROUP BY fund_id
) USING (fund_id)"""

CASH_FLOW_BY_DIMENSION = f"""
SELECT date_trunc('month', txn_date)::DATE AS month_start, asset_class, state, txn_type,
    count(*) AS txn_count, sum(amount)::BIGINT AS amount, sum(cash_flow)::BIGINT AS cash_flow
FROM ({SIGNED_TRANSACTIONS}) LEFT JOIN funds USING (fund_id) LEFT JOIN ({DIM_INVESTOR}) USING (investor_id)
GROUP BY ALL"""

CASH_FLOW_ROLLUP = f"""
SELECT depth, if(depth >= 1, f.asset_class, NULL) AS asset_class, if(depth >= 2, f.manager, NULL) AS manager,
    if(depth = 3, t.fund_id, NULL) AS fund_id,
    count(*) AS txn_count, count(DISTINCT investor_id) AS investor_count, {NET_CASH} AS net_cash
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM ({SIGNED_TRANSACTIONS})) t
LEFT JOIN funds f ON f.fund_id = t.fund_id
GROUP BY 1, 2, 3, 4"""

CASH_FLOW_AS_WAS_AS_IS = f"""
SELECT past.state AS historical_state, today.state AS current_state, count(*) AS txn_count,
    count(DISTINCT t.investor_id) AS investor_count, {NET_CASH} AS net_cash
FROM ({SIGNED_TRANSACTIONS}) t
LEFT JOIN ({FEED_VERSIONS}) past ON past.investor_id = t.investor_id
    AND past.valid_from <= txn_date AND (past.is_current OR txn_date < past.valid_to)
LEFT JOIN ({SCD2_CURRENT}) today ON today.investor_id = t.investor_id
GROUP BY ALL"""

FUND_MONTH_DRILL_ACROSS = f"""
SELECT fund_id, month_start, asset_class, coalesce(txn_count, 0) AS txn_count,
    coalesce(committed, 0) AS committed, coalesce(net_cash, 0) AS net_cash, avg_nav
FROM (
    SELECT fund_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
        {sum_amount_sql("subscription")} AS committed, {NET_CASH} AS net_cash
    FROM ({SIGNED_TRANSACTIONS}) WHERE txn_date IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT fund_id, date_trunc('month', as_of_month)::DATE AS month_start, avg(nav_per_unit) AS avg_nav
    FROM nav_monthly GROUP BY ALL
) USING (fund_id, month_start)
JOIN funds USING (fund_id)"""

DATE_ROLE_PLAY = f"""
WITH calendar AS ({DIM_DATE})
SELECT transaction_id,
    trade.date_key AS trade_date_key, trade.month_start AS trade_month_start,
    trade.is_weekend AS trade_is_weekend, settle.date_key AS settle_date_key,
    settle.month_start AS settle_month_start, settle.is_weekend AS settle_is_weekend
FROM fund_transactions
LEFT JOIN calendar trade ON trade.date_day = txn_date
LEFT JOIN calendar settle ON settle.date_day = txn_date + 2"""

NAV_AVERAGE_OVER_TIME = """
SELECT fund_id, count(nav_per_unit) AS observations, avg(nav_per_unit) AS avg_nav,
    min(as_of_month) FILTER (nav_per_unit IS NOT NULL) AS first_month,
    max(as_of_month) FILTER (nav_per_unit IS NOT NULL) AS last_month
FROM nav_monthly GROUP BY fund_id"""

NAV_TOTAL_BY_MONTH = """
SELECT as_of_month, asset_class, count(DISTINCT fund_id) FILTER (nav_per_unit IS NOT NULL) AS fund_count,
    sum(nav_per_unit) AS total_nav
FROM nav_monthly LEFT JOIN funds USING (fund_id) GROUP BY ALL"""


def _monthly_nav_sql(condition: str) -> str:
    return f"""SELECT fund_id, date_trunc('month', as_of_month)::DATE AS valued, min(nav_per_unit) AS nav
    FROM nav_monthly WHERE {condition} GROUP BY ALL"""


NAV_GAP_FILL = f"""
WITH known AS ({_monthly_nav_sql("nav_per_unit IS NOT NULL")})
SELECT months.fund_id, month_start, nav AS nav_per_unit,
    date_diff('month', valued, month_start)::INT AS months_stale
FROM (
    SELECT fund_id, unnest(generate_series(min(valued), max(valued), INTERVAL 1 MONTH))::DATE AS month_start
    FROM known GROUP BY fund_id
) months
ASOF JOIN known ON known.fund_id = months.fund_id AND month_start >= valued"""

NAV_PERFORMANCE = f"""
SELECT fund_id, date_diff('month', min(valued), max(valued))::INT AS months_spanned,
    arg_max(nav, valued) / arg_min(nav, valued) AS growth,
    if(months_spanned > 0, pow(growth, 12 / months_spanned), NULL) AS annual_growth,
    max(1 - nav / peak) AS max_drawdown
FROM (
    SELECT *, max(nav) OVER (PARTITION BY fund_id ORDER BY valued) AS peak
    FROM ({_monthly_nav_sql("nav_per_unit > 0")}) SEMI JOIN funds USING (fund_id)
)
GROUP BY fund_id"""

UNACCREDITED_SUBSCRIPTIONS = f"""
FROM (
    SELECT DISTINCT ON (transaction_id)
        transaction_id, t.investor_id, fund_id, txn_date, amount, status, updated_at AS status_at
    FROM ({LATEST_TRANSACTIONS}) t
    LEFT JOIN ({messages()}) m ON m.investor_id = t.investor_id AND updated_at::DATE <= txn_date
    WHERE txn_type = 'subscription' AND t.investor_id IS NOT NULL AND txn_date IS NOT NULL
    ORDER BY transaction_id, updated_at DESC, update_id DESC
) WHERE status IS DISTINCT FROM 'Accredited'"""

ACCREDITATION_MONTH_END = f"""
SELECT month_end, accreditation, count(*) AS investor_count
FROM (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)
    )) AS month_end
    FROM investor_feed
)
JOIN ({FEED_VERSIONS}) ON valid_from <= month_end AND (is_current OR month_end < valid_to)
GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
WITH spells AS (
    FROM ({messages("status IS NOT NULL AND updated_at IS NOT NULL")})
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY investor_id ORDER BY updated_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT investor_id) AS investor_count,
    avg(stay) AS mean_days, max(stay) AS max_days
FROM (
    SELECT investor_id, status AS from_status, lead(status) OVER life AS to_status,
        epoch(lead(updated_at) OVER life - updated_at) / 86400 AS stay
    FROM spells WINDOW life AS (PARTITION BY investor_id ORDER BY updated_at, update_id)
)
WHERE to_status IS NOT NULL GROUP BY ALL"""

RECONCILE_STATUS_SOURCES = f"""
SELECT coalesce(f.investor_id, s.investor_id) AS investor_id, accreditation, status,
    CASE WHEN s.investor_id IS NULL THEN 'only_feed' WHEN f.investor_id IS NULL THEN 'only_status'
        WHEN accreditation IS DISTINCT FROM status THEN 'mismatch' ELSE 'match' END AS outcome
FROM (
    SELECT DISTINCT ON (investor_id) investor_id, accreditation FROM ({COMBINED_FEEDS})
    ORDER BY investor_id, changed_at DESC NULLS LAST, source_rank DESC, change_id DESC
) f
FULL JOIN ({CURRENT_STATUSES}) s ON s.investor_id = f.investor_id"""

REFERRAL_ROOTS = """
WITH RECURSIVE trees AS (
    SELECT investor_id, investor_id AS root_id, 0 AS depth
    FROM investors i ANTI JOIN investors p ON p.investor_id = i.referred_by_investor_id
    UNION ALL
    SELECT i.investor_id, root_id, depth + 1
    FROM trees JOIN investors i ON i.referred_by_investor_id = trees.investor_id
)
SELECT investor_id, root_id, depth, root_id IS NULL AS reaches_loop
FROM investors LEFT JOIN trees USING (investor_id)"""

REFERRAL_DOWNLINE_TOTALS = f"""
WITH RECURSIVE downlines AS (
    SELECT investor_id AS referrer, investor_id AS member FROM investors
    UNION
    SELECT referrer, investor_id FROM downlines JOIN investors ON referred_by_investor_id = member
)
SELECT referrer AS investor_id, count(*) FILTER (referred_by_investor_id = referrer) AS direct_referrals,
    count(*) AS downline_size, coalesce(sum(committed), 0)::BIGINT AS downline_committed
FROM downlines
JOIN investors i ON i.investor_id = member
LEFT JOIN (
    SELECT investor_id, {sum_amount_sql("subscription")} AS committed FROM ({LATEST_TRANSACTIONS}) GROUP BY investor_id
) money ON money.investor_id = member
WHERE member <> referrer GROUP BY referrer"""
