"""Reference DuckDB queries over the raw tables that define the expected output of the data quality jobs."""

from collections.abc import Iterable

from starmart.plans.spec_sql import (
    ACCEPTED_ASSET_CLASSES,
    ACCEPTED_STATUSES,
    ACCEPTED_TXN_TYPES,
    SIGNED_TRANSACTIONS,
)
from starmart.plans.warehouse import spec_sql as marts

UNKNOWN_INVESTOR = (
    "investor_id IS NOT NULL AND investor_id NOT IN (SELECT investor_id FROM investors)"
)
UNKNOWN_FUND = "fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM funds)"


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def _parse_column_refs(refs: str) -> list[list[str]]:
    return [ref.split(".") for ref in refs.split()]


def _assertion_sql(check: str, model: str, column: str, violation_clause: str) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
        count(*) AS failures, count(*) = 0 AS passed FROM (SELECT {column} FROM {model} {violation_clause})"""


_UNIQUE_COLUMNS = _parse_column_refs(
    """stg_investors.investor_id stg_funds.fund_id stg_transactions.transaction_id
    fct_cash_flow.transaction_id dim_date.date_key dim_date.date_day dim_investor.investor_key
    dim_investor.investor_id dim_fund.fund_key dim_fund.fund_id"""
)
_NOT_NULL_COLUMNS = _parse_column_refs(
    "stg_investors.state stg_nav_monthly.nav_per_unit fct_position_monthly.nav_per_unit fct_cash_flow.cash_flow"
)
_FOREIGN_KEYS = _parse_column_refs(
    """stg_transactions.investor_id.investors stg_transactions.fund_id.funds
    fct_cash_flow.investor_key.dim_investor fct_cash_flow.fund_key.dim_fund
    fct_position_monthly.fund_key.dim_fund"""
)
_ACCEPTED_VALUES = (
    ("stg_funds", "funds", "asset_class", ACCEPTED_ASSET_CLASSES),
    ("stg_transactions", "fund_transactions", "txn_type", ACCEPTED_TXN_TYPES),
    (
        "stg_investor_status_updates",
        "investor_status_updates",
        "status",
        ACCEPTED_STATUSES,
    ),
)
_ASSERTIONS = [
    *(
        _assertion_sql("unique", m, c, f"GROUP BY 1 HAVING count({c}) > 1")
        for m, c in _UNIQUE_COLUMNS
    ),
    *(
        _assertion_sql("not_null", m, c, f"WHERE {c} IS NULL")
        for m, c in _UNIQUE_COLUMNS + _NOT_NULL_COLUMNS
    ),
    *(
        _assertion_sql(
            "accepted_values", m, c, f"WHERE {c} NOT IN {accepted} GROUP BY 1"
        )
        for m, _, c, accepted in _ACCEPTED_VALUES
    ),
    *(
        _assertion_sql(
            "relationships",
            m,
            c,
            f"ANTI JOIN {parent} USING ({c}) WHERE {c} IS NOT NULL",
        )
        for m, c, parent in _FOREIGN_KEYS
    ),
    _assertion_sql(
        "grain", "fct_cash_flow", "transaction_id", "GROUP BY 1 HAVING count(*) > 1"
    ),
]

CHECK_SUITE = f"""
WITH stg_investors AS (FROM investors), stg_funds AS (FROM funds), stg_nav_monthly AS (FROM nav_monthly),
    stg_transactions AS (FROM fund_transactions), stg_investor_status_updates AS (FROM investor_status_updates),
    dim_investor AS ({marts.DIM_INVESTOR}), dim_fund AS ({marts.DIM_FUND}), dim_date AS ({marts.DIM_DATE}),
    fct_cash_flow AS ({marts.FCT_CASH_FLOW}), fct_position_monthly AS ({marts.FCT_POSITION_MONTHLY})
{_union_all(_ASSERTIONS)}"""

CHECK_UNIQUE = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::TEXT AS value, count({column}) AS n
    FROM {table} GROUP BY {column} HAVING n > 1"""
    for table, column in _parse_column_refs(
        """investors.investor_id funds.fund_id funds.fund_name fund_transactions.transaction_id
        investor_status_updates.update_id"""
    )
)

CHECK_NOT_NULL = f"""
SELECT 'stg_investors' AS model, 'state' AS column_name, investor_id AS row_id, signup_date AS row_date
FROM investors WHERE state IS NULL
UNION ALL SELECT 'stg_nav_monthly', 'nav_per_unit', fund_id, as_of_month
FROM nav_monthly WHERE nav_per_unit IS NULL
UNION ALL SELECT 'fct_cash_flow', 'cash_flow', transaction_id, txn_date
FROM ({SIGNED_TRANSACTIONS}) WHERE cash_flow IS NULL"""

CHECK_ACCEPTED_VALUES = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS n
    FROM {table} WHERE {column} NOT IN {accepted} GROUP BY {column}"""
    for _, table, column, accepted in _ACCEPTED_VALUES
)

CHECK_RELATIONSHIPS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id, {column} AS missing_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent}_id FROM {parent}s)"""
    for table, column, row_id, parent in (
        ("fund_transactions", "investor_id", "transaction_id", "investor"),
        ("fund_transactions", "fund_id", "transaction_id", "fund"),
        ("nav_monthly", "fund_id", "fund_id", "fund"),
        ("investor_status_updates", "investor_id", "update_id", "investor"),
        ("investors", "referred_by_investor_id", "investor_id", "investor"),
    )
)

CHECK_GRAIN = f"""
FROM (
    SELECT 'fct_cash_flow' AS model, transaction_id, NULL::TEXT AS fund_key, NULL::INT AS date_key, count(*) AS n
    FROM ({marts.FCT_CASH_FLOW}) GROUP BY transaction_id
    UNION ALL SELECT 'fct_position_monthly', NULL, fund_key, date_key, count(*)
    FROM ({marts.FCT_POSITION_MONTHLY}) GROUP BY fund_key, date_key
) WHERE n > 1"""

ROW_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows FROM {table}"""
    for table in (
        "investors",
        "funds",
        "nav_monthly",
        "fund_transactions",
        "investor_status_updates",
        "investor_feed",
        "incoming_batch",
    )
)

FRESHNESS_AT_CLOSE = _union_all(
    f"""SELECT '{table}' AS table_name, max(loaded_at) AS max_loaded_at,
        epoch(TIMESTAMP '2025-07-02 03:00:00' - max_loaded_at) / 3600 AS age_hours,
        if(age_hours <= 24, 'pass', 'warn') AS status FROM {table}"""
    for table in ("fund_transactions", "investor_status_updates")
)

TRANSACTIONS_QUARANTINE = f"""
SELECT DISTINCT transaction_id, loaded_at,
    CASE WHEN loaded_at < max(loaded_at) OVER (PARTITION BY transaction_id) THEN 'superseded'
        WHEN txn_type NOT IN {ACCEPTED_TXN_TYPES} THEN 'bad_type'
        WHEN {UNKNOWN_INVESTOR} THEN 'unknown_investor'
        WHEN {UNKNOWN_FUND} THEN 'unknown_fund'
        WHEN cash_flow IS NULL THEN 'null_cash_flow'
        ELSE 'published' END AS verdict
FROM ({SIGNED_TRANSACTIONS})"""
