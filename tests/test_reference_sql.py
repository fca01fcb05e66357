"""Every query with a fixed result agrees with its reference SQL, on the small and odd-row tables."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans import fact_sql, report_sql
from tests.compare import assert_same, duckdb_result

CASES = {
    "clean_orders": (jobs.clean_orders, fact_sql.CLEAN_ORDERS_SQL),
    "clean_users": (jobs.clean_users, fact_sql.CLEAN_USERS_SQL),
    "clean_sessions": (jobs.clean_sessions, fact_sql.CLEAN_SESSIONS_SQL),
    "product_catalog": (jobs.product_catalog, fact_sql.PRODUCT_CATALOG_SQL),
    "coupon_lookup": (jobs.coupon_lookup, fact_sql.COUPON_LOOKUP_SQL),
    "order_item_rollup": (jobs.order_item_rollup, fact_sql.ORDER_ITEM_ROLLUP_SQL),
    "order_top_category": (jobs.order_top_category, fact_sql.ORDER_TOP_CATEGORY_SQL),
    "payment_rollup": (jobs.payment_rollup, fact_sql.PAYMENT_ROLLUP_SQL),
    "refund_rollup": (jobs.refund_rollup, fact_sql.REFUND_ROLLUP_SQL),
    "shipment_rollup": (jobs.shipment_rollup, fact_sql.SHIPMENT_ROLLUP_SQL),
    "order_discount_signals": (jobs.order_discount_signals, fact_sql.ORDER_DISCOUNT_SIGNALS_SQL),
    "new_user_signals": (jobs.new_user_signals, fact_sql.NEW_USER_SIGNALS_SQL),
    "user_coupon_repeat": (jobs.user_coupon_repeat, fact_sql.USER_COUPON_REPEAT_SQL),
    "device_coupon_reuse": (jobs.device_coupon_reuse, fact_sql.DEVICE_COUPON_REUSE_SQL),
    "refund_history_signal": (jobs.refund_history_signal, fact_sql.REFUND_HISTORY_SIGNAL_SQL),
    "pincode_rto_signal": (jobs.pincode_rto_signal, fact_sql.PINCODE_RTO_SIGNAL_SQL),
    "pincode_reuse_signal": (jobs.pincode_reuse_signal, fact_sql.PINCODE_REUSE_SIGNAL_SQL),
    "device_reuse_signal": (jobs.device_reuse_signal, fact_sql.DEVICE_REUSE_SIGNAL_SQL),
    "net_amount_outliers": (jobs.net_amount_outliers, fact_sql.NET_AMOUNT_OUTLIERS_SQL),
    "category_amount_stats": (jobs.category_amount_stats, fact_sql.CATEGORY_AMOUNT_STATS_SQL),
    "order_risk_score": (jobs.order_risk_score, fact_sql.ORDER_RISK_SCORE_SQL),
    "recommended_action": (jobs.recommended_action, fact_sql.RECOMMENDED_ACTION_SQL),
    "validate_fact": (jobs.validate_fact, fact_sql.VALIDATE_FACT_SQL),
    "investigation_queue": (jobs.investigation_queue, report_sql.INVESTIGATION_QUEUE_SQL),
    "queue_top_1000": (jobs.queue_top_1000, report_sql.QUEUE_TOP_1000_SQL),
    "top_queue_examples": (jobs.top_queue_examples, report_sql.TOP_QUEUE_EXAMPLES_SQL),
    "queue_summary": (jobs.queue_summary, report_sql.QUEUE_SUMMARY_SQL),
    "user_risk_weekly": (jobs.user_risk_weekly, report_sql.USER_RISK_WEEKLY_SQL),
    "kpi_weekly": (jobs.kpi_weekly, report_sql.KPI_WEEKLY_SQL),
    "weekly_refund_trend": (jobs.weekly_refund_trend, report_sql.WEEKLY_REFUND_TREND_SQL),
    "weekly_kpi_changes": (jobs.weekly_kpi_changes, report_sql.WEEKLY_KPI_CHANGES_SQL),
    "weekly_band_metrics": (jobs.weekly_band_metrics, report_sql.WEEKLY_BAND_METRICS_SQL),
    "conversion_guardrails_weekly": (jobs.conversion_guardrails_weekly, report_sql.CONVERSION_GUARDRAILS_WEEKLY_SQL),
    "coupon_patterns": (jobs.coupon_patterns, report_sql.COUPON_PATTERNS_SQL),
    "pincode_patterns": (jobs.pincode_patterns, report_sql.PINCODE_PATTERNS_SQL),
    "device_patterns": (jobs.device_patterns, report_sql.DEVICE_PATTERNS_SQL),
    "patterns_summary": (jobs.patterns_summary, report_sql.PATTERNS_SUMMARY_SQL),
    "top_pattern_per_type": (jobs.top_pattern_per_type, report_sql.TOP_PATTERN_PER_TYPE_SQL),
    "top_coupons_by_risk": (jobs.top_coupons_by_risk, report_sql.TOP_COUPONS_BY_RISK_SQL),
    "executive_summary": (jobs.executive_summary, report_sql.EXECUTIVE_SUMMARY_SQL),
    "risk_by_payment_method": (jobs.risk_by_payment_method, report_sql.RISK_BY_PAYMENT_METHOD_SQL),
    "payment_method_risk": (jobs.payment_method_risk, report_sql.PAYMENT_METHOD_RISK_SQL),
    "risk_by_channel": (jobs.risk_by_channel, report_sql.RISK_BY_CHANNEL_SQL),
    "risk_by_device": (jobs.risk_by_device, report_sql.RISK_BY_DEVICE_SQL),
    "risk_by_coupon": (jobs.risk_by_coupon, report_sql.RISK_BY_COUPON_SQL),
    "controls_impact": (jobs.controls_impact, report_sql.CONTROLS_IMPACT_SQL),
    "risk_band_distribution": (jobs.risk_band_distribution, report_sql.RISK_BAND_DISTRIBUTION_SQL),
    "headline_kpis": (jobs.headline_kpis, report_sql.HEADLINE_KPIS_SQL),
    "reason_frequency": (jobs.reason_frequency, report_sql.REASON_FREQUENCY_SQL),
    "savings_estimate": (jobs.savings_estimate, report_sql.SAVINGS_ESTIMATE_SQL),
    "memo_rule_scores": (jobs.memo_rule_scores, fact_sql.MEMO_RULE_SCORES_SQL),
    "segment_risk_cube": (jobs.segment_risk_cube, report_sql.SEGMENT_RISK_CUBE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_small(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), duckdb_result(sf_small, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duckdb_result(odd_dir, sql))
