"""Registry of the batch jobs and streams available to the CLI, keyed by name."""

from starmart.plans.history import dimensions, maintenance, snapshots
from starmart.plans.learning import anomalies, nav_forecast, redemptions, segments
from starmart.plans.quality import assertions, audits, quarantine, violations
from starmart.plans.reports import (
    accounts,
    cash_flow,
    compliance,
    funds,
    investors,
    referrals,
)
from starmart.plans.warehouse import (
    access,
    build,
    incremental,
    late_keys,
    lifecycle,
    load,
    marts,
    models,
    refresh,
    seeds,
)
from starmart.streaming import csv_ingest, statuses, transactions
from starmart.streaming import investors as investor_streams

JOBS = {
    job.__name__: job
    for job in (
        build.warehouse_build,
        load.seed_csv_load,
        seeds.seed_inferred_load,
        access.warehouse_sql_access,
        load.stg_investors,
        load.stg_funds,
        load.stg_transactions,
        load.stg_nav_monthly,
        load.stg_status_updates,
        marts.marts_run,
        marts.dim_investor,
        marts.dim_fund,
        marts.dim_date,
        marts.fct_cash_flow,
        marts.fct_position_monthly,
        models.landed_investors_view,
        models.transactions_signed,
        models.transactions_by_month,
        models.status_deduped,
        models.status_current,
        models.position_keys,
        incremental.fct_cash_flow_incremental,
        incremental.incremental_high_water,
        incremental.incremental_upsert,
        incremental.update_investor_states,
        incremental.monthly_totals_restatement,
        refresh.warehouse_refresh,
        lifecycle.fct_commitment_lifecycle,
        late_keys.late_dimension_rekey,
        dimensions.scd0,
        dimensions.scd1,
        dimensions.scd2,
        dimensions.scd3,
        dimensions.scd4,
        dimensions.scd4_current,
        dimensions.scd4_history,
        dimensions.scd6,
        dimensions.real_changes,
        dimensions.scd2_current,
        dimensions.scd2_as_of,
        dimensions.scd2_point_in_time_join,
        dimensions.scd6_by_current_value,
        maintenance.scd_build_all,
        maintenance.scd2_detect_changes,
        maintenance.scd2_merge,
        maintenance.scd2_late_repair,
        maintenance.append_observations,
        snapshots.snapshot_check,
        snapshots.snapshot_timestamp,
        snapshots.snapshot_hard_deletes,
        assertions.check_suite,
        violations.check_unique,
        violations.check_not_null,
        violations.check_accepted_values,
        violations.check_relationships,
        violations.check_grain,
        audits.row_counts,
        audits.freshness_at_close,
        audits.approx_column_profile,
        quarantine.transactions_quarantine,
        investors.investor_summary,
        investors.investor_report_legacy,
        investors.reconcile_reports,
        investors.investor_metrics,
        investors.top_asset_class,
        investors.signup_cohorts,
        accounts.investor_fund_positions,
        accounts.capital_account_ledger,
        accounts.holdings_valuation,
        cash_flow.cash_flow_by_dimension,
        cash_flow.cash_flow_rollup,
        cash_flow.cash_flow_as_was_as_is,
        cash_flow.fund_month_drill_across,
        cash_flow.date_role_play,
        cash_flow.approx_active_investors,
        cash_flow.approx_amount_quantiles,
        funds.nav_average_over_time,
        funds.nav_total_by_month,
        funds.nav_gap_fill,
        funds.nav_performance,
        funds.fund_irr,
        compliance.unaccredited_subscriptions,
        compliance.accreditation_month_end,
        compliance.status_transitions,
        compliance.reconcile_status_sources,
        referrals.referral_roots,
        referrals.referral_downline_totals,
        segments.investor_segments,
        redemptions.redemption_propensity,
        nav_forecast.nav_forecast,
        anomalies.unusual_transactions,
        csv_ingest.stream_csv_ingest,
        statuses.stream_status_deduped,
        statuses.stream_status_current,
        transactions.stream_fact_upsert,
        transactions.stream_daily_cash_flow,
        transactions.stream_load_checks,
        investor_streams.stream_investor_summary,
        investor_streams.stream_scd2_merge,
    )
}

STREAMS = {
    stream.__name__: stream
    for stream in (
        csv_ingest.ingest_transaction_files,
        statuses.deduplicate_statuses,
        statuses.track_current_status,
        transactions.upsert_cash_flows,
        transactions.total_daily_cash_flow,
        transactions.count_load_failures,
        investor_streams.track_investor_summary,
        investor_streams.track_investor_history,
    )
}
