"""Reference DuckDB queries over the raw tables, defining each stream's expected output once all rows have arrived."""

from starmart.plans.quality.spec_sql import UNKNOWN_FUND, UNKNOWN_INVESTOR
from starmart.plans.spec_sql import (
    ALL_VERSIONS,
    CASH_FLOW,
    CURRENT_STATUSES,
    LATEST_TRANSACTIONS,
    ACCEPTED_TXN_TYPES,
    NET_CASH,
    REPORT_MEASURES,
    SIGNED_TRANSACTIONS,
    cash_flow_fact_sql,
)
from starmart.plans.warehouse.spec_sql import STG_TRANSACTIONS

STREAM_CSV_INGEST = f"SELECT *, {CASH_FLOW} AS cash_flow FROM ({STG_TRANSACTIONS})"

STREAM_STATUS_DEDUPED = """
SELECT DISTINCT investor_id, status, updated_at
FROM investor_status_updates WHERE loaded_at <= updated_at + INTERVAL 720 HOUR"""

STREAM_STATUS_CURRENT = CURRENT_STATUSES

STREAM_SCD2_MERGE = ALL_VERSIONS

STREAM_FACT_UPSERT = cash_flow_fact_sql(LATEST_TRANSACTIONS)

STREAM_DAILY_CASH_FLOW = f"""
SELECT txn_date, asset_class, count(*) AS txn_count, {NET_CASH} AS net_cash
FROM ({SIGNED_TRANSACTIONS}) LEFT JOIN funds USING (fund_id)
WHERE loaded_at::DATE - txn_date <= 30 GROUP BY ALL"""

STREAM_INVESTOR_SUMMARY = f"""
SELECT money.*, status AS current_status
FROM (
    SELECT investor_id, {REPORT_MEASURES} FROM ({LATEST_TRANSACTIONS})
    WHERE investor_id IS NOT NULL GROUP BY investor_id HAVING committed > 0
) money
LEFT JOIN ({CURRENT_STATUSES}) USING (investor_id)"""

STREAM_LOAD_CHECKS = f"""
SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (delivery > 1) AS repeated_ids,
    count(*) FILTER (txn_type NOT IN {ACCEPTED_TXN_TYPES}) AS bad_types,
    count(*) FILTER ({UNKNOWN_INVESTOR}) AS unknown_investors,
    count(*) FILTER ({UNKNOWN_FUND}) AS unknown_funds,
    count(*) - count(cash_flow) AS null_cash_flows
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS delivery
    FROM ({SIGNED_TRANSACTIONS})
)
GROUP BY 1"""
