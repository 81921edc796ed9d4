"""Each query equals its independent DuckDB statement on the dirty test tables."""

from __future__ import annotations

import pytest

from bazaar.operators import demo_sql as DS
from bazaar.operators import health_sql as HS
from bazaar.operators import metrics_sql as XS
from bazaar.operators import models_sql as MS
from bazaar.operators import quality_sql as QS
from bazaar.operators import reviews_sql as RS
from bazaar.operators import timelines_sql as TS
from bazaar.plans import queries as Q
from tests.duck import assert_same_rows

PAIRS = [
    (Q.stage_orders, MS.STAGE_ORDERS_SQL), (Q.stage_customers, MS.STAGE_CUSTOMERS_SQL),
    (Q.stage_order_items, MS.STAGE_ORDER_ITEMS_SQL), (Q.stage_order_payments, MS.STAGE_ORDER_PAYMENTS_SQL),
    (Q.stage_products, MS.STAGE_PRODUCTS_SQL), (Q.stage_sellers, MS.STAGE_SELLERS_SQL),
    (Q.order_item_rollup, MS.ORDER_ITEM_ROLLUP_SQL), (Q.order_facts, MS.ORDER_FACTS_SQL),
    (Q.delivery_metrics, MS.DELIVERY_METRICS_SQL), (Q.order_calendar, MS.ORDER_CALENDAR_SQL),
    (Q.customer_dimension, MS.CUSTOMER_DIMENSION_SQL), (Q.product_dimension, MS.PRODUCT_DIMENSION_SQL),
    (Q.seller_dimension, MS.SELLER_DIMENSION_SQL), (Q.payment_dimension, MS.PAYMENT_DIMENSION_SQL),
    (Q.order_report, MS.ORDER_REPORT_SQL),
    (Q.business_kpis, XS.BUSINESS_KPIS_SQL), (Q.revenue_trend, XS.REVENUE_TREND_SQL),
    (Q.segment_breakdown, XS.SEGMENT_BREAKDOWN_SQL), (Q.top_states, XS.TOP_STATES_SQL),
    (Q.delivery_breakdown, XS.DELIVERY_BREAKDOWN_SQL), (Q.payment_breakdown, XS.PAYMENT_BREAKDOWN_SQL),
    (Q.top_categories, XS.TOP_CATEGORIES_SQL), (Q.orders_by_weekday, XS.ORDERS_BY_WEEKDAY_SQL),
    (Q.payment_share, XS.PAYMENT_SHARE_SQL), (Q.segment_share_of_leader, XS.SEGMENT_SHARE_OF_LEADER_SQL),
    (Q.state_revenue_rank, XS.STATE_REVENUE_RANK_SQL), (Q.business_overview, XS.BUSINESS_OVERVIEW_SQL),
    (Q.kpi_cube, XS.KPI_CUBE_SQL), (Q.category_display_labels, XS.CATEGORY_DISPLAY_LABELS_SQL),
    (Q.category_monthly_trend, XS.CATEGORY_MONTHLY_TREND_SQL), (Q.cohort_retention, XS.COHORT_RETENTION_SQL),
    (Q.state_month_late_share, XS.STATE_MONTH_LATE_SHARE_SQL),
    (Q.seller_delivery_performance, XS.SELLER_DELIVERY_PERFORMANCE_SQL),
    (Q.status_counts, XS.STATUS_COUNTS_SQL), (Q.delivered_totals, XS.DELIVERED_TOTALS_SQL),
    (Q.delivered_tier_counts, XS.DELIVERED_TIER_COUNTS_SQL), (Q.segment_counts, XS.SEGMENT_COUNTS_SQL),
    (Q.payment_counts, XS.PAYMENT_COUNTS_SQL), (Q.segment_revenue, XS.SEGMENT_REVENUE_SQL),
    (Q.fastest_states, XS.FASTEST_STATES_SQL), (Q.slowest_states, XS.SLOWEST_STATES_SQL),
    (Q.value_by_delivery_speed, XS.VALUE_BY_DELIVERY_SPEED_SQL), (Q.busiest_weekdays, XS.BUSIEST_WEEKDAYS_SQL),
    (Q.payment_revenue, XS.PAYMENT_REVENUE_SQL), (Q.repeat_revenue_share, XS.REPEAT_REVENUE_SHARE_SQL),
    (Q.report_suite_validation, QS.REPORT_SUITE_VALIDATION_SQL),
    (Q.validation_summary, QS.VALIDATION_SUMMARY_SQL), (Q.quality_score, QS.QUALITY_SCORE_SQL),
    (Q.quality_counters, QS.QUALITY_COUNTERS_SQL), (Q.quality_checklist, QS.QUALITY_CHECKLIST_SQL),
    (Q.console_checklist, QS.CONSOLE_CHECKLIST_SQL), (Q.null_profile, QS.NULL_PROFILE_SQL),
    (Q.value_anomalies, QS.VALUE_ANOMALIES_SQL), (Q.value_distributions, QS.VALUE_DISTRIBUTIONS_SQL),
    (Q.delivery_time_profile, QS.DELIVERY_TIME_PROFILE_SQL),
    (Q.stage_demo_orders, DS.STAGE_DEMO_ORDERS_SQL), (Q.stage_demo_customers, DS.STAGE_DEMO_CUSTOMERS_SQL),
    (Q.demo_facts, DS.DEMO_ORDER_FACTS_SQL),
    (Q.demo_status_revenue, DS.DEMO_STATUS_REVENUE_SQL), (Q.demo_daily_revenue, DS.DEMO_DAILY_REVENUE_SQL),
    (Q.demo_kpis, DS.DEMO_KPIS_SQL), (Q.demo_order_listing, DS.DEMO_ORDER_LISTING_SQL),
    (Q.demo_suite_validation, QS.DEMO_SUITE_VALIDATION_SQL), (Q.demo_gate_checks, QS.DEMO_GATE_CHECKS_SQL),
    (Q.demo_quality_counters, DS.DEMO_QUALITY_COUNTERS_SQL),
    (Q.table_inventory, HS.TABLE_INVENTORY_SQL), (Q.layer_inventory, HS.LAYER_INVENTORY_SQL),
    (Q.grain_counts, HS.GRAIN_COUNTS_SQL), (Q.production_total, HS.PRODUCTION_TOTAL_SQL),
    (Q.latest_order, HS.LATEST_ORDER_SQL), (Q.table_row_counts, HS.TABLE_ROW_COUNTS_SQL),
    (Q.run_statistics, HS.RUN_STATISTICS_SQL), (Q.latest_run, HS.LATEST_RUN_SQL),
    (Q.run_history, HS.RUN_HISTORY_SQL), (Q.recent_activity, HS.RECENT_ACTIVITY_SQL),
    (Q.run_health_score, HS.RUN_HEALTH_SCORE_SQL), (Q.threshold_check, HS.THRESHOLD_CHECK_SQL),
    (Q.latest_run_per_job, HS.LATEST_RUN_PER_JOB_SQL),
    (Q.seller_state_flows, XS.SELLER_STATE_FLOWS_SQL),
    (Q.payment_installment_profile, XS.PAYMENT_INSTALLMENT_PROFILE_SQL),
    (Q.product_sales_ranking, RS.PRODUCT_SALES_RANKING_SQL), (Q.category_affinity, RS.CATEGORY_AFFINITY_SQL),
    (Q.payment_reconciliation, RS.PAYMENT_RECONCILIATION_SQL), (Q.raw_link_audit, RS.RAW_LINK_AUDIT_SQL),
    (Q.payment_display_labels, RS.PAYMENT_DISPLAY_LABELS_SQL), (Q.console_activity, RS.CONSOLE_ACTIVITY_SQL),
    (Q.run_outages, TS.RUN_OUTAGES_SQL), (Q.notes_with_latest_run, TS.NOTES_WITH_LATEST_RUN_SQL),
    (Q.customer_address_history, TS.ADDRESS_HISTORY_SQL), (Q.revenue_anomalies, TS.REVENUE_ANOMALIES_SQL),
    (Q.fulfilment_stage_times, TS.FULFILMENT_STAGE_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_reference_sql_on_dirty_tables(spark, data_dir, query, sql):
    folder = f"{data_dir}/odd"
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query,sql", [(Q.order_report, MS.ORDER_REPORT_SQL),
                                       (Q.business_kpis, XS.BUSINESS_KPIS_SQL)],
                         ids=["order_report", "business_kpis"])
def test_matches_reference_sql_on_smallest_scale(spark, data_dir, query, sql):
    assert_same_rows(query(spark, f"{data_dir}/sf0.001"), sql, f"{data_dir}/sf0.001")
