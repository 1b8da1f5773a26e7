"""Test that every query expressible in SQL matches its reference SQL run in DuckDB."""

import re

import pytest

from paystrata.analytics import queries as analytics
from paystrata.analytics import sql as analytics_sql
from paystrata.plans import queries as plans
from paystrata.plans import sql as plans_sql
from paystrata.quality import queries as quality
from paystrata.quality import sql as quality_sql
from paystrata.streaming import queries as streaming
from paystrata.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    (plans.landing_batch_export, plans_sql.EXPORTED_BATCHES),
    (plans.bronze_ingest, plans_sql.LOADED_RECORDS),
    (plans.bronze_schema_replace, plans_sql.RECORDS_WITH_TERMINALS),
    (plans.bronze_incremental_ingest, plans_sql.RECORDS_BY_LOAD),
    (plans.table_history, plans_sql.LATEST_WRITES),
    (plans.silver_conform, plans_sql.CONFORMED_ROWS),
    (plans.silver_build, plans_sql.CLEAN_PAYMENTS),
    (plans.silver_quarantine, plans_sql.QUARANTINED_PAYMENTS),
    (plans.silver_quarantine_plain_nulls, plans_sql.QUARANTINED_WITH_PLAIN_NULLS),
    (plans.silver_upsert, plans_sql.MERGED_PAYMENTS),
    (plans.quarantine_replay, plans_sql.REPLAY_OUTCOMES),
    (plans.silver_apply_changes, plans_sql.PAYMENTS_AFTER_NOTICES),
    (plans.status_history, plans_sql.STATUS_PERIODS),
    (plans.gold_kpi_restatement, plans_sql.RESTATED_KPIS),
    (plans.pending_aging, plans_sql.PENDING_BY_AGE),
    (plans.pending_daily_balance, plans_sql.PENDING_BALANCE),
    (plans.gold_merchant_daily, plans_sql.MERCHANT_MART),
    (plans.gold_daily_kpis, plans_sql.KPI_MART),
    (plans.gold_daily_kpis_with_ties, plans_sql.KPI_MART_WITH_TIES),
    (plans.gold_merchant_refresh, plans_sql.REFRESHED_MERCHANT_MART),
    (plans.category_daily_rank, plans_sql.CATEGORY_RANKS),
    (plans.top_merchants, plans_sql.TOP_MERCHANTS),
    (plans.gold_business_report, plans_sql.BUSINESS_REPORT),
    (plans.medallion_full_run, plans_sql.KPI_MART_OF_LANDING),
    (plans.medallion_resume, plans_sql.TABLES_AFTER_RESTART),
    (plans.medallion_catalog_run, plans_sql.MANAGED_TABLES_BY_RUN),
    (plans.medallion_update_cycle, plans_sql.KPI_MART_AFTER_UPDATES),
    (plans.silver_own_policy, plans_sql.PAYMENTS_UNDER_CUSTOM_POLICY),
    (plans.delivery_retraction, plans_sql.RETRACTED_PAYMENTS),
    (quality.landing_folder_audit, quality_sql.FILE_TRACES),
    (quality.landing_inventory, quality_sql.BATCH_INVENTORY),
    (quality.landing_header_check, quality_sql.HEADER_VERDICTS),
    (quality.landing_malformed_records, quality_sql.MALFORMED_RECORDS),
    (quality.bronze_profile, quality_sql.FIELD_PROFILE),
    (quality.bronze_load_volumes, quality_sql.LOAD_VOLUMES),
    (quality.dq_flags, quality_sql.ROW_FLAGS),
    (quality.dq_rule_counts, quality_sql.RULE_FAILURES),
    (quality.dq_failure_hotspots, quality_sql.FAILURE_HOTSPOTS),
    (quality.dq_registry_rules, quality_sql.REGISTRY_OUTCOMES),
    (quality.dq_silent_loss_audit, quality_sql.ROWS_AT_RISK),
    (quality.duplicate_id_audit, quality_sql.DUPLICATE_IDS),
    (quality.layer_summary, quality_sql.ROW_COUNT_RECONCILIATION),
    (quality.quarantine_breakdown, quality_sql.REASON_COUNTS),
    (quality.file_quality_gate, quality_sql.FILE_VERDICTS),
    (quality.delivery_drift, quality_sql.DAILY_DRIFT),
    (quality.gold_reconciliation, quality_sql.RECONCILED_DAYS),
    (analytics.hourly_activity, analytics_sql.HOURLY_PROFILE),
    (analytics.spend_cube, analytics_sql.SLICE_CUBE),
    (analytics.kpi_trends, analytics_sql.DAILY_TRENDS),
    (analytics.late_arrival_report, analytics_sql.ARRIVAL_LAGS),
    (analytics.currency_exposure, analytics_sql.REVENUE_BY_CURRENCY),
    (analytics.fx_dated_revaluation, analytics_sql.REVALUED_PAYMENTS),
    (analytics.merchant_monthly, analytics_sql.MONTHLY_FIGURES),
    (analytics.top_merchants_per_category, analytics_sql.WEEKLY_TOP_MERCHANTS),
    (analytics.merchant_shared_users, analytics_sql.CUSTOMER_OVERLAP),
    (analytics.failure_rate_spikes, analytics_sql.FAILURE_SPIKES),
    (analytics.merchant_category_lookup, analytics_sql.REGISTERED_CATEGORIES),
    (analytics.merchant_group_rollup, analytics_sql.SPEND_BY_OWNER),
    (analytics.user_spend_profile, analytics_sql.SPEND_PROFILES),
    (analytics.cohort_retention, analytics_sql.WEEKLY_RETENTION),
    (analytics.user_spend_concentration, analytics_sql.REVENUE_CONCENTRATION),
    (analytics.amount_outliers, analytics_sql.AMOUNT_OUTLIERS),
    (analytics.double_charges, analytics_sql.REPEATED_CHARGES),
    (analytics.failed_retry_recovery, analytics_sql.RETRIED_FAILURES),
    (analytics.velocity_alerts, analytics_sql.BURSTS),
    (streaming.stream_bronze_ingest, streaming_sql.LOADED_RECORDS),
    (streaming.stream_landing_to_gold, streaming_sql.MERCHANT_MART_OF_LANDING),
    (streaming.stream_silver_route, streaming_sql.FIRST_DELIVERIES),
    (streaming.stream_merchant_daily, streaming_sql.MERCHANT_MART),
    (streaming.stream_dq_monitor, streaming_sql.RULE_FAILURES_BY_WINDOW),
    (streaming.stream_failure_alerts, streaming_sql.FAILURE_ALERTS),
    (streaming.stream_pending_settlement, streaming_sql.SETTLEMENTS),
    (streaming.stream_user_sessions, streaming_sql.SESSIONS),
]


@pytest.mark.parametrize(
    "query, statement", QUERY_SQL_PAIRS, ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
