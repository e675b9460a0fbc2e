"""Expected output of the history jobs, defined as DuckDB SQL over the raw tables."""

from starmart.plans.spec_sql import (
    ALL_VERSIONS,
    FEED_VERSIONS,
    current_statuses_sql,
    daily_observations_sql,
    versions,
)

# True if batch row `b` differs from history row `h` in any tracked attribute.
TRACKED_CHANGE_CONDITION = " OR ".join(
    f"b.{column} IS DISTINCT FROM h.{column}"
    for column in ("email", "state", "accreditation")
)

_NEWEST_FIRST = "changed_at DESC NULLS LAST, change_id DESC"

SCD0 = """
SELECT DISTINCT ON (investor_id) investor_id, full_name,
    COLUMNS('^(email|state|accreditation)$') AS 'original_\\1', changed_at AS first_seen_date
FROM investor_feed ORDER BY investor_id, changed_at NULLS LAST, change_id"""

SCD1 = f"""
SELECT DISTINCT ON (investor_id) * EXCLUDE (change_id, changed_at), changed_at AS last_updated
FROM investor_feed ORDER BY investor_id, {_NEWEST_FIRST}"""

SCD2 = FEED_VERSIONS

SCD3 = f"""
SELECT investor_id, seen[1].full_name AS full_name,
    seen[1].state AS current_state, seen[2].state AS prior_state,
    seen[1].accreditation AS current_accreditation, seen[2].accreditation AS prior_accreditation,
    seen[1].changed_at AS last_updated
FROM (SELECT investor_id, list(f ORDER BY {_NEWEST_FIRST}) AS seen FROM investor_feed f GROUP BY investor_id)"""

SCD4_CURRENT = SCD1

SCD4_HISTORY = "SELECT * EXCLUDE (change_id) RENAME (changed_at AS version_date) FROM investor_feed"

SCD4 = f"""
SELECT 'history' AS table_name, * FROM ({SCD4_HISTORY}) UNION ALL SELECT 'current', * FROM ({SCD4_CURRENT})"""

SCD6 = f"""
WITH history AS ({FEED_VERSIONS})
SELECT past.investor_id, past.state AS historical_state, today.state AS current_state,
    past.accreditation AS historical_accreditation, today.accreditation AS current_accreditation,
    past.valid_from, past.valid_to, past.is_current
FROM history past JOIN history today ON today.investor_id = past.investor_id AND today.is_current"""

REAL_CHANGES = f"""
SELECT DISTINCT f.* FROM investor_feed f
SEMI JOIN ({FEED_VERSIONS}) v ON v.investor_id = f.investor_id AND v.valid_from = f.changed_at
QUALIFY change_id = max(change_id) OVER (PARTITION BY f.investor_id, changed_at)"""

SCD2_CURRENT = f"SELECT investor_id, state, accreditation, email, valid_from FROM ({SCD2}) WHERE is_current"

SCD2_AS_OF = f"""
SELECT DISTINCT ON (investor_id) investor_id, state, accreditation, email
FROM investor_feed WHERE changed_at <= DATE '2023-09-01' ORDER BY investor_id, {_NEWEST_FIRST}"""

SCD2_POINT_IN_TIME_JOIN = f"""
SELECT transaction_id, t.investor_id, txn_date, amount, investor_version_key, state, accreditation
FROM fund_transactions t
LEFT JOIN ({SCD2}) v ON v.investor_id = t.investor_id
    AND valid_from <= txn_date AND (is_current OR txn_date < valid_to)"""

SCD6_BY_CURRENT_VALUE = f"""
SELECT current_state, count(DISTINCT investor_id) AS investor_count, count(*) AS version_count,
    count(*) FILTER (historical_state IS DISTINCT FROM current_state) AS versions_elsewhere,
    min(valid_from) AS first_valid_from
FROM ({SCD6}) GROUP BY current_state"""

SCD2_DETECT_CHANGES = f"""
SELECT b.*, if(h.investor_id IS NULL, 'new', 'changed') AS change_kind
FROM incoming_batch b LEFT JOIN ({SCD2_CURRENT}) h ON h.investor_id = b.investor_id
WHERE h.investor_id IS NULL OR {TRACKED_CHANGE_CONDITION}"""

SCD2_MERGE = versions(
    f"""
WITH history AS ({FEED_VERSIONS})
SELECT investor_id, full_name, email, state, accreditation, valid_from FROM history
UNION ALL
SELECT b.* FROM ({daily_observations_sql("SELECT *, 1 AS source_rank FROM incoming_batch")}) b
ANTI JOIN history h ON h.investor_id = b.investor_id AND h.valid_from >= b.valid_from"""
)

SCD2_LATE_REPAIR = f"""
WITH stored AS ({FEED_VERSIONS}), repaired AS ({ALL_VERSIONS})
SELECT investor_id, valid_from, action, full_name, email, state, accreditation, valid_to FROM (
    SELECT *, 'deleted' AS action FROM stored ANTI JOIN repaired USING (investor_version_key)
    UNION ALL SELECT *, 'inserted' FROM repaired ANTI JOIN stored USING (investor_version_key)
    UNION ALL SELECT *, 'updated'
    FROM (FROM repaired EXCEPT FROM stored) SEMI JOIN stored USING (investor_version_key)
)"""

APPEND_OBSERVATIONS = (
    f"{SCD4_HISTORY} UNION ALL SELECT * EXCLUDE (change_id) FROM incoming_batch"
)

_TABLES = {
    "scd0": SCD0,
    "scd1": SCD1,
    "scd2": SCD2_MERGE,
    "scd3": SCD3,
    "current": SCD4_CURRENT,
    "history": SCD4_HISTORY,
    "scd6": SCD6,
}
SCD_BUILD_ALL = " UNION ALL ".join(
    f"""SELECT 'dim_investor_{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT investor_id) AS investor_count FROM ({query})"""
    for name, query in _TABLES.items()
)

_STATUS_AT_EACH_RUN = " UNION ALL ".join(
    f"""SELECT *, TIMESTAMP '{year}-01-01' AS run_time
    FROM ({current_statuses_sql(f"year(loaded_at) < {year} OR {year} = 2026")})"""
    for year in (2023, 2024, 2025, 2026)
)

SNAPSHOT_CHECK = f"""
SELECT investor_id, status, updated_at, md5(investor_id || '-' || run_time) AS scd_id,
    run_time AS valid_from, lead(run_time) OVER (PARTITION BY investor_id ORDER BY run_time) AS valid_to
FROM (
    FROM ({_STATUS_AT_EACH_RUN})
    WINDOW runs AS (PARTITION BY investor_id ORDER BY run_time)
    QUALIFY row_number() OVER runs = 1 OR status IS DISTINCT FROM lag(status) OVER runs
)"""

SNAPSHOT_TIMESTAMP = f"""
SELECT investor_id, first(status ORDER BY run_time) AS status, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY investor_id ORDER BY updated_at) AS valid_to
FROM ({_STATUS_AT_EACH_RUN}) WHERE updated_at IS NOT NULL GROUP BY investor_id, updated_at"""

SNAPSHOT_HARD_DELETES = """
WITH runs AS (
    SELECT extracted_at, row_number() OVER times AS run, lead(extracted_at) OVER times AS next_run
    FROM (SELECT DISTINCT extracted_at FROM investor_status_extracts) WINDOW times AS (ORDER BY extracted_at)
), listed AS (
    SELECT *, run - row_number() OVER (PARTITION BY investor_id, status ORDER BY run) AS stretch,
        lead(run) OVER (PARTITION BY investor_id ORDER BY run) = run + 1 AS is_listed_next
    FROM (SELECT DISTINCT * FROM investor_status_extracts) JOIN runs USING (extracted_at)
)
SELECT investor_id, status, first(updated_at ORDER BY run) AS updated_at,
    md5(investor_id || '-' || min(extracted_at)) AS scd_id, min(extracted_at) AS valid_from,
    last(next_run ORDER BY run) AS valid_to,
    CASE WHEN valid_to IS NOT NULL THEN if(last(is_listed_next ORDER BY run), 'changed', 'deleted') END AS end_reason
FROM listed GROUP BY investor_id, status, stretch"""
