"""Reference queries in DuckDB SQL that define the expected output of the warehouse jobs from the raw tables."""

from starmart.plans.spec_sql import (
    CURRENT_STATUSES,
    LATEST_TRANSACTIONS,
    NET_CASH,
    SIGNED_TRANSACTIONS,
    NORMALIZED_STATE,
    cash_flow_fact_sql,
    latest_transactions_sql,
    messages,
)

# For each CSV field type: the regex it must match and the SQL type it must cast to.
_FIELD_TYPES = {
    "id": ("[0-9]{1,18}", "BIGINT"),
    "year": ("[0-9]{4}", "INT"),
    "number": ("-?[0-9]{1,15}([.][0-9]+)?", "TEXT"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "time": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "TIMESTAMP",
    ),
}
_CSV_FIELDS = {
    "investors": (
        "investor_id:id first_name last_name state signup_date:date referral_source referred_by_investor_id:id"
    ),
    "funds": "fund_id:id fund_name asset_class structure manager vintage_year:year inception_date:date",
    "nav_monthly": "fund_id:id as_of_month:date nav_per_unit:number",
    "transactions": "transaction_id:id investor_id:id fund_id:id txn_date:date txn_type amount:number",
    "investor_status_updates": "update_id:id investor_id:id status updated_at:time source",
}
_FIELD_AND_COMMA = """("([^"]|"")*"|[^",]*),"""


def _well_formed_rows_sql(dataset: str) -> str:
    """Build a query that parses a dataset's well-formed lines into typed rows with a line id and null field count."""
    fields = [field.partition(":") for field in _CSV_FIELDS[dataset].split()]
    columns = []
    conditions = [f"len(f) = {len(fields)}"]
    for position, (name, _, field_type) in enumerate(fields, start=1):
        value = f"f[{position}]"
        pattern, data_type = _FIELD_TYPES.get(field_type, ("(?s).*", "TEXT"))
        columns.append(f"try_cast({value} AS {data_type}) AS {name}")
        conditions.append(
            f"({value} IS NULL OR regexp_full_match({value}, '{pattern}') AND {name} IS NOT NULL)"
        )
    return f"""SELECT {", ".join(columns)}, line_id, len(f) - list_count(f) AS null_fields
    FROM (
        SELECT line_id, [
            nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN regexp_extract_all(line_text || ',', '{_FIELD_AND_COMMA}', 1)
        ] AS f
        FROM csv_lines
        WHERE dataset = '{dataset}' AND line_no <> 1
            AND regexp_full_match(line_text || ',', '({_FIELD_AND_COMMA})*')
    )
    WHERE {" AND ".join(conditions)}"""


def _raw_table_sql(dataset: str) -> str:
    return f"SELECT * EXCLUDE (line_id, null_fields) FROM ({_well_formed_rows_sql(dataset)})"


LANDED_INVESTORS_VIEW = f"""
SELECT investor_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
    {NORMALIZED_STATE} AS state, signup_date, referral_source, referred_by_investor_id
FROM investors"""

STG_INVESTORS = (
    f"WITH investors AS ({_raw_table_sql('investors')}) {LANDED_INVESTORS_VIEW}"
)

STG_FUNDS = _raw_table_sql("funds")

STG_NAV_MONTHLY = f"SELECT * REPLACE (nav_per_unit::DOUBLE AS nav_per_unit) FROM ({_raw_table_sql('nav_monthly')})"

STG_TRANSACTIONS = f"""
SELECT * REPLACE (
    split_part(amount, '.', 1)::BIGINT
        + if(split_part(amount, '.', 2) >= '5', if(amount[1] = '-', -1, 1), 0) AS amount
)
FROM ({_raw_table_sql("transactions")})"""

STG_STATUS_UPDATES = f"SELECT * RENAME (source AS source_system) FROM ({_raw_table_sql('investor_status_updates')})"

_LOADED_LINES = " UNION ALL ".join(
    f"SELECT line_id, null_fields FROM ({_well_formed_rows_sql(dataset)})"
    for dataset in _CSV_FIELDS
)
SEED_CSV_LOAD = f"""
SELECT dataset, file_name, count(loaded.line_id) AS loaded_rows,
    count(*) FILTER (loaded.line_id IS NULL AND line_no <> 1 AND line_text <> '') AS rejected_lines,
    coalesce(sum(loaded.null_fields), 0)::BIGINT AS null_fields
FROM csv_lines LEFT JOIN ({_LOADED_LINES}) loaded ON loaded.line_id = csv_lines.line_id
WHERE dataset IN {tuple(_CSV_FIELDS)}
GROUP BY dataset, file_name"""

WAREHOUSE_BUILD = f"""
WITH i AS MATERIALIZED ({_raw_table_sql("investors")}), f AS MATERIALIZED ({_raw_table_sql("funds")}),
    n AS MATERIALIZED ({_raw_table_sql("nav_monthly")}), t AS MATERIALIZED ({_raw_table_sql("transactions")}),
    s AS MATERIALIZED ({_raw_table_sql("investor_status_updates")})
SELECT unnest(['raw_investors', 'dim_investor']) AS table_name, count(*) AS row_count,
    0::BIGINT AS unmatched_rows FROM i
UNION ALL SELECT unnest(['raw_funds', 'dim_fund']), count(*), 0 FROM f
UNION ALL SELECT 'raw_nav_monthly', count(*), 0 FROM n
UNION ALL SELECT 'raw_transactions', count(*), 0 FROM t
UNION ALL SELECT 'raw_investor_status_updates', count(*), 0 FROM s
UNION ALL SELECT 'investor_status_snapshot', count(DISTINCT investor_id), 0 FROM s
UNION ALL SELECT 'dim_date', coalesce(max(d) - min(d) + 1, 0), 0
    FROM (SELECT txn_date AS d FROM t UNION ALL SELECT as_of_month FROM n)
UNION ALL SELECT 'fct_cash_flow', count(*),
        count(*) FILTER (i.investor_id IS NULL OR f.fund_id IS NULL OR txn_date IS NULL)
    FROM t LEFT JOIN i ON i.investor_id = t.investor_id LEFT JOIN f ON f.fund_id = t.fund_id
UNION ALL SELECT 'fct_position_monthly', count(*), count(*) FILTER (f.fund_id IS NULL OR as_of_month IS NULL)
    FROM n LEFT JOIN f ON f.fund_id = n.fund_id"""

DIM_INVESTOR = f"""
SELECT md5(investor_id::TEXT) AS investor_key, investor_id, first_name || ' ' || last_name AS full_name,
    {NORMALIZED_STATE} AS state, signup_date, referral_source, referred_by_investor_id
FROM investors"""

DIM_FUND = "SELECT md5(fund_id::TEXT) AS fund_key, * FROM funds"

DIM_DATE = """
SELECT replace(d::TEXT, '-', '')::INT AS date_key, d AS date_day,
    year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, d - day(d)::INT + 1 AS month_start,
    dayofweek(d)::INT AS day_of_week, dayname(d) IN ('Saturday', 'Sunday') AS is_weekend
FROM (
    SELECT min(seen) + unnest(range(max(seen) - min(seen) + 1))::INT AS d
    FROM (SELECT txn_date AS seen FROM fund_transactions UNION ALL SELECT as_of_month FROM nav_monthly)
)"""

FCT_CASH_FLOW = cash_flow_fact_sql(SIGNED_TRANSACTIONS)

FCT_POSITION_MONTHLY = """
SELECT if(fund_id IN (SELECT fund_id FROM funds), md5(fund_id::TEXT), NULL) AS fund_key,
    replace(as_of_month::TEXT, '-', '')::INT AS date_key, *
FROM nav_monthly"""

MARTS_RUN = f"""
SELECT 'fct_cash_flow' AS table_name, count(*) AS row_count, count(DISTINCT transaction_id) AS grain_count,
    count(*) - count(investor_key || fund_key || date_key) AS unmatched_rows, {NET_CASH} AS net_cash
FROM ({FCT_CASH_FLOW})
UNION ALL SELECT 'fct_position_monthly', count(*), count(DISTINCT (fund_id, as_of_month)),
    count(*) - count(fund_key), NULL FROM ({FCT_POSITION_MONTHLY})
UNION ALL SELECT 'dim_investor', count(*), count(DISTINCT investor_id), 0, NULL FROM investors
UNION ALL SELECT 'dim_fund', count(*), count(DISTINCT fund_id), 0, NULL FROM funds
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_day), 0, NULL FROM ({DIM_DATE})"""

TRANSACTIONS_SIGNED = f"SELECT * EXCLUDE (loaded_at) FROM ({SIGNED_TRANSACTIONS})"

TRANSACTIONS_BY_MONTH = f"SELECT *, date_trunc('month', txn_date)::DATE AS txn_month FROM ({TRANSACTIONS_SIGNED})"

STATUS_DEDUPED = f"""
SELECT DISTINCT update_id, investor_id, status, updated_at, source AS source_system
FROM investor_status_updates WHERE update_id IN (SELECT update_id FROM ({messages()}))"""

STATUS_CURRENT = CURRENT_STATUSES

POSITION_KEYS = """
SELECT DISTINCT md5(ifnull(investor_id::TEXT, '_null_') || '-' || ifnull(fund_id::TEXT, '_null_'))
    AS position_key, investor_id, fund_id
FROM fund_transactions"""


def _incremental_run_sql(target_table: str, source_filter: str) -> str:
    watermark = f"(SELECT max(txn_date) FROM {target_table})"
    delta = latest_transactions_sql(
        f"{source_filter} AND ({watermark} IS NULL OR txn_date > {watermark})"
    )
    return f"({delta}) UNION ALL (FROM {target_table} ANTI JOIN ({delta}) USING (transaction_id))"


_ALREADY_LOADED = "loaded_at < TIMESTAMP '2025-01-01'"

FCT_CASH_FLOW_INCREMENTAL = f"""
WITH first_run AS MATERIALIZED ({latest_transactions_sql("loaded_at < TIMESTAMP '2023-01-01'")}),
    second_run AS MATERIALIZED ({_incremental_run_sql("first_run", "loaded_at < TIMESTAMP '2024-01-01'")}),
    third_run AS MATERIALIZED ({_incremental_run_sql("second_run", _ALREADY_LOADED)})
{cash_flow_fact_sql(_incremental_run_sql("third_run", "true"))}"""

INCREMENTAL_HIGH_WATER = f"""
SELECT transaction_id, loaded_at, txn_date, high_water,
    CASE WHEN high_water IS NULL OR txn_date > high_water THEN 'new'
        WHEN txn_date > high_water - 30 THEN 'lookback' ELSE 'missed' END AS outcome
FROM (SELECT *, max(txn_date) FILTER ({_ALREADY_LOADED}) OVER () AS high_water FROM fund_transactions)
WHERE NOT {_ALREADY_LOADED}"""

INCREMENTAL_UPSERT = f"""
SELECT * EXCLUDE (cash_flow),
    CASE WHEN {_ALREADY_LOADED} THEN 'kept'
        WHEN transaction_id IN (SELECT transaction_id FROM fund_transactions WHERE {_ALREADY_LOADED}) THEN 'updated'
        ELSE 'inserted' END AS action
FROM ({LATEST_TRANSACTIONS})"""

UPDATE_INVESTOR_STATES = """
SELECT i.* REPLACE (coalesce(b.state, i.state) AS state),
    coalesce(b.state, i.state) IS DISTINCT FROM i.state AS updated
FROM investors i LEFT JOIN (
    SELECT DISTINCT ON (investor_id) investor_id, state FROM incoming_batch
    ORDER BY investor_id, changed_at DESC NULLS LAST, change_id DESC
) b ON b.investor_id = i.investor_id"""

MONTHLY_TOTALS_RESTATEMENT = f"""
SELECT fund_id, date_trunc('month', txn_date)::DATE AS month_start,
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
    coalesce(sum(cash_flow) FILTER (is_old), 0)::BIGINT AS old_net_cash,
    coalesce(sum(cash_flow) FILTER (NOT is_old), 0)::BIGINT AS new_net_cash
FROM (
    SELECT *, true AS is_old FROM ({latest_transactions_sql(_ALREADY_LOADED)})
    UNION ALL SELECT *, false FROM ({LATEST_TRANSACTIONS})
)
GROUP BY ALL
HAVING old_count <> new_count OR old_net_cash <> new_net_cash"""

_APPLIED_BY_RUN = [
    "false",
    _ALREADY_LOADED,
    *["loaded_at < TIMESTAMP '2025-04-01'"] * 2,
    *["true"] * 3,
]


def _refreshed_tables_sql(predicate: str) -> dict[str, str]:
    """Build a query per table for `key`, mutable `state` and `cash` after applying the rows matching `predicate`."""
    return {
        "transactions": f"""SELECT transaction_id AS key, loaded_at AS state, cash_flow AS cash
            FROM ({latest_transactions_sql(predicate)})""",
        "status_history": f"""SELECT DISTINCT update_id AS key, 0 AS state, 0 AS cash
            FROM investor_status_updates WHERE {predicate}""",
        "monthly_totals": f"""SELECT concat(fund_id, '/', date_trunc('month', txn_date)) AS key,
            [count(*), {NET_CASH}] AS state, {NET_CASH} AS cash FROM ({latest_transactions_sql(predicate)}) GROUP BY key""",
    }


WAREHOUSE_REFRESH = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, '{name}' AS table_name, count(*) FILTER (was.key IS NULL) AS inserted,
        count(*) FILTER (was.state <> now.state) AS updated, count(*) FILTER (now.key IS NULL) AS deleted,
        count(now.key) AS row_count,
        if('{name}' = 'status_history', NULL, coalesce(sum(now.cash), 0))::BIGINT AS net_cash
    FROM ({_refreshed_tables_sql(_APPLIED_BY_RUN[run_no - 1])[name]}) was FULL JOIN ({query}) now ON was.key = now.key"""
    for run_no in range(1, len(_APPLIED_BY_RUN))
    for name, query in _refreshed_tables_sql(_APPLIED_BY_RUN[run_no]).items()
)

_DATE_COLUMNS = {
    "investors": "signup_date",
    "funds": "inception_date",
    "nav_monthly": "as_of_month",
    "fund_transactions": "loaded_at",
    "investor_status_updates": "loaded_at",
}


def _model_row_counts_sql(phase: int, present: str, built: str) -> str:
    """Build a query for the total and unmatched row counts of each model.

    `present` and `built` are SQL boolean lists that select the rows in the raw tables and in the last
    build, respectively: `true` for rows dated before 2024, `false` for all others.
    """

    def subset_sql(table: str, before_cutoff: str) -> str:
        return f"(FROM {table} WHERE coalesce({_DATE_COLUMNS[table]} < DATE '2024-01-01', false) IN ({before_cutoff}))"

    def is_unmatched(column: str, table: str) -> str:
        return f"({column} IN (SELECT {column} FROM {subset_sql(table, built)})) IS NOT true"

    missing_fund = is_unmatched("fund_id", "funds")
    missing_investor = is_unmatched("investor_id", "investors")
    transactions = subset_sql("fund_transactions", built)
    nav = subset_sql("nav_monthly", built)
    date_spine = f"""(SELECT unnest(range(max(d) - min(d) + 1))
        FROM (SELECT txn_date AS d FROM {transactions} UNION ALL SELECT as_of_month FROM {nav}))"""
    models = {
        **{
            f"stg_{table.removeprefix('fund_')}": (subset_sql(table, present), "false")
            for table in _DATE_COLUMNS
        },
        "dim_investor": (subset_sql("investors", built), "false"),
        "dim_fund": (subset_sql("funds", built), "false"),
        "dim_date": (date_spine, "false"),
        "fct_cash_flow": (
            transactions,
            f"txn_date IS NULL OR {missing_fund} OR {missing_investor}",
        ),
        "fct_position_monthly": (nav, missing_fund),
    }
    return " UNION ALL ".join(
        f"""SELECT {phase} AS phase, '{model}' AS model, count(*) AS row_count,
            count(*) FILTER ({unmatched}) AS unmatched_rows FROM {subquery}"""
        for model, (subquery, unmatched) in models.items()
    )


WAREHOUSE_SQL_ACCESS = " UNION ALL ".join(
    [
        _model_row_counts_sql(1, present="true", built="true"),
        _model_row_counts_sql(2, present="true, false", built="true"),
        _model_row_counts_sql(3, present="true, false", built="true, false"),
        _model_row_counts_sql(4, present="false", built="true, false"),
    ]
)

FCT_COMMITMENT_LIFECYCLE = f"""
SELECT investor_id, fund_id, any_value(commitment)::BIGINT AS committed,
    min(txn_date) FILTER (txn_type = 'subscription') AS subscribed_on,
    min(txn_date) FILTER (txn_type = 'capital_call') AS first_call_on,
    min(txn_date) FILTER (calls_so_far >= commitment) AS fully_called_on,
    min(txn_date) FILTER (txn_type = 'distribution') AS first_distribution_on,
    min(txn_date) FILTER (txn_type = 'redemption') AS first_redemption_on,
    min(txn_date) FILTER (returned_so_far >= calls) AS paid_back_on,
    (paid_back_on - first_call_on)::INT AS days_to_payback
FROM (
    SELECT *, sum(amount) FILTER (txn_type = 'subscription') OVER pair AS commitment,
        sum(amount) FILTER (txn_type = 'capital_call') OVER pair AS calls,
        sum(amount) FILTER (txn_type = 'capital_call') OVER (pair ORDER BY txn_date) AS calls_so_far,
        sum(amount) FILTER (txn_type IN ('distribution', 'redemption')) OVER (pair ORDER BY txn_date) AS returned_so_far
    FROM ({LATEST_TRANSACTIONS})
    WHERE txn_date IS NOT NULL AND amount > 0 AND investor_id IS NOT NULL AND fund_id IS NOT NULL
    WINDOW pair AS (PARTITION BY investor_id, fund_id)
)
WHERE commitment IS NOT NULL GROUP BY investor_id, fund_id"""

LATE_DIMENSION_REKEY = f"""
SELECT transaction_id, investor_id, if(known_at IS NULL, NULL, md5(investor_id::TEXT)) AS investor_key,
    amount, loaded_at, known_at, if(known_at IS NULL, 'waiting', 'repaired') AS outcome
FROM ({LATEST_TRANSACTIONS})
LEFT JOIN (SELECT investor_id, min(extracted_at) AS known_at FROM investor_status_extracts GROUP BY ALL)
    USING (investor_id)
WHERE investor_id IS NOT NULL AND (known_at IS NULL OR known_at > loaded_at)"""

SEED_INFERRED_LOAD = f"""
WITH split AS (
    SELECT *, [
        nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN regexp_extract_all(line_text || ',', '{_FIELD_AND_COMMA}', 1)
    ] AS f
    FROM csv_lines WHERE regexp_full_match(line_text || ',', '({_FIELD_AND_COMMA})*')
), headers AS (
    SELECT DISTINCT dataset, file_name, line_text AS header, f AS labels
    FROM split WHERE line_no = 1 AND list_unique(f) = len(f)
), cells AS (
    SELECT *,
        if(regexp_full_match(cell, '-?{_FIELD_TYPES["id"][0]}'), try_cast(cell AS BIGINT), NULL) AS whole,
        if(regexp_full_match(cell, '{_FIELD_TYPES["number"][0]}'), try_cast(cell AS DOUBLE), NULL) AS fraction,
        if(regexp_full_match(cell, '{_FIELD_TYPES["date"][0]}'), try_cast(cell AS DATE), NULL) AS dated,
        if(regexp_full_match(cell, '{_FIELD_TYPES["time"][0]}'), try_cast(cell AS TIMESTAMP), NULL) AS timed
    FROM (
        SELECT dataset, unnest(labels) AS column_name, unnest(f) AS cell, line_id
        FROM split JOIN headers USING (dataset, file_name)
        WHERE line_no <> 1 AND line_text NOT IN ('', header) AND len(f) = len(labels)
        UNION ALL SELECT dataset, unnest(labels), NULL, NULL FROM headers
    )
), counted AS (
    SELECT dataset, column_name, count(line_id) AS row_count,
        [count(whole), count(fraction), count(dated), count(timed), count(cell)] AS fits,
        [count(DISTINCT whole), count(DISTINCT fraction), count(DISTINCT dated), count(DISTINCT timed),
            count(DISTINCT cell)] AS distincts,
        CASE WHEN dataset || '.' || column_name IN ('transactions.txn_date', 'nav_monthly.as_of_month') THEN 3
            WHEN dataset || '.' || column_name = 'investor_status_updates.updated_at' THEN 4
            WHEN fits[5] > 0 AND 100 * list_max(fits[:4]) >= 95 * fits[5] THEN list_position(fits, list_max(fits[:4]))
            ELSE 5 END AS chosen
    FROM cells GROUP BY dataset, column_name
)
SELECT dataset, column_name, ['bigint', 'double', 'date', 'timestamp', 'string'][chosen] AS data_type, row_count,
    row_count - fits[chosen] AS null_count, fits[5] - fits[chosen] AS misfit_count, distincts[chosen] AS distinct_count
FROM counted"""
