"""Shared business rules as DuckDB SQL fragments, reused by the other `spec_sql` modules."""

ACCEPTED_ASSET_CLASSES = "('Real Estate', 'Private Credit', 'Private Equity', 'Art', 'Legal Finance', 'Short-Term Notes')"
ACCEPTED_TXN_TYPES = (
    "('subscription', 'capital_call', 'distribution', 'redemption', 'fee')"
)
ACCEPTED_STATUSES = "('Pending', 'Accredited', 'Non-Accredited', 'Suspended')"

CASH_FLOW = """CASE txn_type
    WHEN 'capital_call' THEN -amount WHEN 'fee' THEN -amount
    WHEN 'distribution' THEN amount WHEN 'redemption' THEN amount ELSE 0 END"""
NORMALIZED_STATE = "upper(trim(state, ' ' || chr(160)))"

SIGNED_TRANSACTIONS = f"SELECT *, {CASH_FLOW} AS cash_flow FROM fund_transactions"


def latest_transactions_sql(condition: str = "true") -> str:
    """Return SQL for the most recently loaded version of each transaction among rows matching `condition`."""
    return f"""SELECT DISTINCT * FROM ({SIGNED_TRANSACTIONS}) WHERE {condition}
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id)"""


LATEST_TRANSACTIONS = latest_transactions_sql()


def sum_amount_sql(txn_type: str) -> str:
    """Return a SQL expression that sums the amounts for `txn_type`, yielding null if there are none."""
    return f"(sum(amount) FILTER (txn_type = '{txn_type}'))::BIGINT"


NET_CASH = "coalesce(sum(cash_flow), 0)::BIGINT"
REPORT_MEASURES = f"""
    coalesce({sum_amount_sql("subscription")}, 0) AS committed,
    coalesce({sum_amount_sql("capital_call")}, 0) AS called,
    coalesce({sum_amount_sql("distribution")}, 0) AS distributed,
    coalesce({sum_amount_sql("fee")}, 0) AS fees,
    {NET_CASH} AS net_cash"""


def cash_flow_fact_sql(transactions_sql: str) -> str:
    """Return SQL that builds fact rows from a query of transactions with signed cash flows."""
    return f"""SELECT transaction_id,
        if(investor_id IN (SELECT investor_id FROM investors), md5(investor_id::TEXT), NULL) AS investor_key,
        if(fund_id IN (SELECT fund_id FROM funds), md5(fund_id::TEXT), NULL) AS fund_key,
        replace(txn_date::TEXT, '-', '')::INT AS date_key, txn_date, txn_type, amount, cash_flow
    FROM ({transactions_sql})"""


def messages(condition: str = "true") -> str:
    """Return SQL that deduplicates status messages matching `condition`, keeping the lowest `update_id`."""
    return f"""SELECT investor_id, status, updated_at, min(update_id) AS update_id
    FROM investor_status_updates WHERE {condition} GROUP BY ALL"""


def current_statuses_sql(condition: str = "true") -> str:
    """Return SQL for each investor's latest status message among updates matching `condition`."""
    return f"""SELECT DISTINCT ON (investor_id) * FROM ({messages(condition)})
    ORDER BY investor_id, updated_at DESC NULLS LAST, update_id DESC"""


CURRENT_STATUSES = current_statuses_sql()

COMBINED_FEEDS = "SELECT *, 0 AS source_rank FROM investor_feed UNION ALL SELECT *, 1 FROM incoming_batch"


def daily_observations_sql(ranked_feed_sql: str) -> str:
    """Return SQL that keeps one observation per investor and day, by highest `source_rank`, then `change_id`."""
    return f"""SELECT DISTINCT ON (investor_id, changed_at)
        investor_id, full_name, email, state, accreditation, changed_at AS valid_from
    FROM ({ranked_feed_sql}) WHERE changed_at IS NOT NULL
    ORDER BY investor_id, changed_at, source_rank DESC, change_id DESC"""


def versions(observations_sql: str) -> str:
    """Return SQL that builds SCD Type 2 versions from daily observations.

    Uses gaps and islands: the difference between two row numbers is constant within a run of equal values.
    """
    return f"""SELECT md5(investor_id || '-' || valid_from) AS investor_version_key,
        investor_id, full_name, email, state, accreditation, valid_from,
        lead(valid_from, 1, DATE '9999-12-31') OVER (PARTITION BY investor_id ORDER BY valid_from) AS valid_to,
        valid_from = max(valid_from) OVER (PARTITION BY investor_id) AS is_current
    FROM (
        SELECT investor_id, email, state, accreditation,
            first(full_name ORDER BY valid_from) AS full_name, min(valid_from) AS valid_from
        FROM (
            SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY valid_from)
                - row_number() OVER (PARTITION BY investor_id, email, state, accreditation ORDER BY valid_from)
                AS run
            FROM ({observations_sql})
        )
        GROUP BY investor_id, email, state, accreditation, run
    )"""


FEED_OBSERVATIONS = daily_observations_sql(
    "SELECT *, 0 AS source_rank FROM investor_feed"
)
FEED_VERSIONS = versions(FEED_OBSERVATIONS)
ALL_VERSIONS = versions(daily_observations_sql(COMBINED_FEEDS))
