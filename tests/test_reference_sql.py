"""Every job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from oracle import compare, duck_connection
from orderlens.plans import (
    context_jobs, context_sql, kpis, kpis_sql, menu_jobs, menu_sql, orders, orders_sql, refresh, refresh_sql, roster_jobs, roster_sql)
from orderlens.streaming import jobs as streaming_jobs
from orderlens.streaming import streaming_sql

PAIRS = [
    (orders.clean_order_exports, orders_sql.CLEAN_ORDER_EXPORTS_SQL),
    (orders.repair_order_timestamps, orders_sql.REPAIR_ORDER_TIMESTAMPS_SQL),
    (orders.delivery_time_checks, orders_sql.DELIVERY_TIME_CHECKS_SQL),
    (orders.delivery_outlier_cap, orders_sql.DELIVERY_OUTLIER_CAP_SQL),
    (orders.delivery_anomaly_rows, orders_sql.DELIVERY_ANOMALY_ROWS_SQL),
    (orders.empty_columns_by_export, orders_sql.EMPTY_COLUMNS_BY_EXPORT_SQL),
    (orders.export_missing_rates, orders_sql.EXPORT_MISSING_RATES_SQL),
    (orders.repeated_export_rows, orders_sql.REPEATED_EXPORT_ROWS_SQL),
    (orders.canonical_platforms, orders_sql.CANONICAL_PLATFORMS_SQL),
    (orders.canonical_restaurants, orders_sql.CANONICAL_RESTAURANTS_SQL),
    (orders.content_order_ids, orders_sql.CONTENT_ORDER_IDS_SQL),
    (orders.order_calendar_features, orders_sql.ORDER_CALENDAR_FEATURES_SQL),
    (orders.dim_platform, orders_sql.DIM_PLATFORM_SQL),
    (orders.dim_date, orders_sql.DIM_DATE_SQL),
    (orders.dim_restaurant, orders_sql.DIM_RESTAURANT_SQL),
    (orders.build_star_schema, orders_sql.BUILD_STAR_SCHEMA_SQL),
    (orders.fact_orders_check, orders_sql.FACT_ORDERS_CHECK_SQL),
    (kpis.kpi_refresh, kpis_sql.KPI_REFRESH_SQL),
    (kpis.kpi_orders_daily_all_accounts, kpis_sql.KPI_ORDERS_DAILY_ALL_ACCOUNTS_SQL),
    (kpis.kpi_orders_monthly, kpis_sql.KPI_ORDERS_MONTHLY_SQL),
    (kpis.kpi_orders_monthly_all_accounts, kpis_sql.KPI_ORDERS_MONTHLY_ALL_ACCOUNTS_SQL),
    (kpis.kpi_overall, kpis_sql.KPI_OVERALL_SQL),
    (kpis.kpi_overall_all_accounts, kpis_sql.KPI_OVERALL_ALL_ACCOUNTS_SQL),
    (kpis.kpi_overall_outliers_removed, kpis_sql.KPI_OVERALL_OUTLIERS_REMOVED_SQL),
    (kpis.platform_split, kpis_sql.PLATFORM_SPLIT_SQL),
    (kpis.platform_split_all_accounts, kpis_sql.PLATFORM_SPLIT_ALL_ACCOUNTS_SQL),
    (kpis.top_restaurants, kpis_sql.TOP_RESTAURANTS_SQL),
    (kpis.restaurant_order_counts, kpis_sql.RESTAURANT_ORDER_COUNTS_SQL),
    (kpis.weekly_order_counts, kpis_sql.WEEKLY_ORDER_COUNTS_SQL),
    (kpis.avg_orders_per_week, kpis_sql.AVG_ORDERS_PER_WEEK_SQL),
    (kpis.repurchase_gaps, kpis_sql.REPURCHASE_GAPS_SQL),
    (kpis.order_value_ratios, kpis_sql.ORDER_VALUE_RATIOS_SQL),
    (kpis.behavior_metrics_refresh, kpis_sql.BEHAVIOR_METRICS_REFRESH_SQL),
    (roster_jobs.roster_shifts, roster_sql.ROSTER_SHIFTS_SQL),
    (roster_jobs.unusable_roster_rows, roster_sql.UNUSABLE_ROSTER_ROWS_SQL),
    (roster_jobs.shift_type_normalization, roster_sql.SHIFT_TYPE_NORMALIZATION_SQL),
    (roster_jobs.shift_interval_matches, roster_sql.SHIFT_INTERVAL_MATCHES_SQL),
    (roster_jobs.night_shift_spanning_match, roster_sql.NIGHT_SHIFT_SPANNING_MATCH_SQL),
    (roster_jobs.day_off_orders, roster_sql.DAY_OFF_ORDERS_SQL),
    (roster_jobs.roster_enrichment, roster_sql.ROSTER_ENRICHMENT_SQL),
    (roster_jobs.workday_share, roster_sql.WORKDAY_SHARE_SQL),
    (roster_jobs.workday_share_matched_only, roster_sql.WORKDAY_SHARE_MATCHED_ONLY_SQL),
    (roster_jobs.after_shift_stats, roster_sql.AFTER_SHIFT_STATS_SQL),
    (roster_jobs.shift_type_summary, roster_sql.SHIFT_TYPE_SUMMARY_SQL),
    (roster_jobs.post_shift_orders, roster_sql.POST_SHIFT_ORDERS_SQL),
    (roster_jobs.finance_context_refresh, roster_sql.FINANCE_CONTEXT_REFRESH_SQL),
    (roster_jobs.spend_by_payday, roster_sql.SPEND_BY_PAYDAY_SQL),
    (roster_jobs.spend_by_payday_all_accounts, roster_sql.SPEND_BY_PAYDAY_ALL_ACCOUNTS_SQL),
    (roster_jobs.spend_by_pay_cycle, roster_sql.SPEND_BY_PAY_CYCLE_SQL),
    (roster_jobs.spend_by_rent_window, roster_sql.SPEND_BY_RENT_WINDOW_SQL),
    (roster_jobs.spend_by_day_of_month, roster_sql.SPEND_BY_DAY_OF_MONTH_SQL),
    (roster_jobs.spend_day_extremes, roster_sql.SPEND_DAY_EXTREMES_SQL),
    (menu_jobs.menu_keyword_flags, menu_sql.MENU_KEYWORD_FLAGS_SQL),
    (menu_jobs.menu_profile_refresh, menu_sql.MENU_PROFILE_REFRESH_SQL),
    (menu_jobs.roster_menu_join, menu_sql.ROSTER_MENU_JOIN_SQL),
    (menu_jobs.workday_food_preferences, menu_sql.WORKDAY_FOOD_PREFERENCES_SQL),
    (menu_jobs.comfort_food_score, menu_sql.COMFORT_FOOD_SCORE_SQL),
    (menu_jobs.post_shift_comfort_food, menu_sql.POST_SHIFT_COMFORT_FOOD_SQL),
    (menu_jobs.unprofiled_restaurants, menu_sql.UNPROFILED_RESTAURANTS_SQL),
    (menu_jobs.shift_timing_fix, menu_sql.SHIFT_TIMING_FIX_SQL),
    (menu_jobs.shift_timing_audit, menu_sql.SHIFT_TIMING_AUDIT_SQL),
    (streaming_jobs.incremental_export_ingest, streaming_sql.INCREMENTAL_EXPORT_INGEST_SQL),
    (streaming_jobs.streaming_daily_spend, streaming_sql.STREAMING_DAILY_SPEND_SQL),
    (streaming_jobs.streaming_order_enrichment, streaming_sql.STREAMING_ORDER_ENRICHMENT_SQL),
    (streaming_jobs.export_upsert_merge, streaming_sql.EXPORT_UPSERT_MERGE_SQL),
    (kpis.repeat_purchase_rate, kpis_sql.REPEAT_PURCHASE_RATE_SQL),
    (kpis.delivery_time_by_restaurant, kpis_sql.DELIVERY_TIME_BY_RESTAURANT_SQL),
    (orders.late_arrival_report, orders_sql.LATE_ARRIVAL_REPORT_SQL),
    (refresh.full_refresh_job, refresh_sql.FULL_REFRESH_SQL),
    (context_jobs.spending_context_effects, context_sql.SPENDING_CONTEXT_EFFECTS_SQL),
    (context_jobs.cash_flow_tests, context_sql.CASH_FLOW_TESTS_SQL),
    (context_jobs.shift_order_rates, context_sql.SHIFT_ORDER_RATES_SQL),
    (context_jobs.spend_reconciliation, context_sql.SPEND_RECONCILIATION_SQL),
    (context_jobs.monthly_spend_revisions, context_sql.MONTHLY_SPEND_REVISIONS_SQL),
    (menu_jobs.food_vocabulary_gaps, context_sql.FOOD_VOCABULARY_GAPS_SQL),
]

IDS = [job.__name__ for job, _ in PAIRS]


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_reference_sql_small(spark, small_dir, small_con, job, sql):
    assert compare(job(spark, small_dir), small_con, sql) == []


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_reference_sql_odd(spark, odd_dir, odd_con, job, sql):
    assert compare(job(spark, odd_dir), odd_con, sql) == []
