"""Reference SQL (DuckDB dialect) for the queue, weekly tables, patterns and views.

Each statement restates one published result over the raw tables; the test
suite compares the Spark results with them.  They build on the scored-order
CTEs of ``fact_sql``.
"""

from __future__ import annotations

from orderlens.plans.fact_sql import ACTION_SQL, with_scored

QUEUE_SELECT = f"""SELECT
  row_number() OVER (ORDER BY risk_score DESC, net_amount DESC, order_ts ASC NULLS LAST, order_id) AS rank,
  order_id, user_id, order_ts, net_amount, payment_method, coupon_id, shipping_pincode, risk_score, risk_band,
  reason_1, reason_2, reason_3, {ACTION_SQL} AS recommended_action, discount_pct, failed_attempts,
  device_orders_count, pincode_orders_count, days_since_signup, prior_refunds_count
FROM scored"""

INVESTIGATION_QUEUE_SQL = with_scored(QUEUE_SELECT)
QUEUE_TOP_1000_SQL = with_scored(f"SELECT * FROM ({QUEUE_SELECT}) WHERE rank <= 1000")
TOP_QUEUE_EXAMPLES_SQL = with_scored(
    "SELECT rank, order_id, risk_score, risk_band, reason_1, reason_2, reason_3, recommended_action "
    f"FROM ({QUEUE_SELECT}) WHERE rank <= 5"
)
QUEUE_SUMMARY_SQL = with_scored(
    f"""SELECT risk_band, recommended_action, count(*) AS orders, sum(net_amount) AS total_value,
  row_number() OVER (ORDER BY risk_band, count(*) DESC, recommended_action) AS view_rank
FROM (SELECT *, {ACTION_SQL} AS recommended_action FROM scored) GROUP BY 1, 2"""
)

USER_WEEKLY_SELECT = """SELECT user_id, CAST(date_trunc('week', order_ts) AS DATE) AS week_start,
  count(*) AS orders_count, sum(net_amount) AS net_revenue, CAST(sum(refund_flag) AS BIGINT) AS refunds_count,
  sum(refund_amount) AS refund_amount, CAST(sum(coupon_used_flag) AS BIGINT) AS coupon_orders_count,
  round_even(avg(discount_pct) * 100, 0) / 100 AS avg_discount_pct, CAST(sum(cod_flag) AS BIGINT) AS cod_orders_count,
  CAST(sum(rto_flag) AS BIGINT) AS rto_count, CAST(sum(failed_attempts) AS BIGINT) AS payment_failures_count,
  round_even(avg(risk_score) * 10, 0) / 10 AS risk_score_avg
FROM scored WHERE user_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2"""

USER_RISK_WEEKLY_SQL = with_scored(USER_WEEKLY_SELECT)

KPI_SELECT = f"""SELECT week_start, CAST(sum(orders_count) AS BIGINT) AS orders, sum(net_revenue) AS net_revenue,
  CAST(sum(refunds_count) AS BIGINT) AS refunds, sum(refund_amount) AS refund_amount, CAST(sum(rto_count) AS BIGINT) AS rto,
  CAST(sum(coupon_orders_count) AS BIGINT) AS coupon_orders, CAST(sum(payment_failures_count) AS BIGINT) AS payment_failures,
  avg(risk_score_avg) AS avg_risk,
  CASE WHEN sum(orders_count) = 0 THEN 0.0 ELSE round_even(sum(refunds_count) / sum(orders_count) * 10000, 0) / 10000 END
    AS refund_rate,
  CASE WHEN sum(orders_count) = 0 THEN 0.0 ELSE round_even(sum(rto_count) / sum(orders_count) * 10000, 0) / 10000 END
    AS rto_rate
FROM ({USER_WEEKLY_SELECT}) GROUP BY week_start"""

KPI_WEEKLY_SQL = with_scored(KPI_SELECT)
WEEKLY_REFUND_TREND_SQL = with_scored(f"SELECT week_start, refund_amount FROM ({KPI_SELECT})")
WEEKLY_KPI_CHANGES_SQL = with_scored(
    f"""SELECT c.week_start, c.orders, c.refund_rate, c.rto_rate, c.avg_risk,
  c.orders - p.orders AS orders_change,
  CASE WHEN p.orders <> 0 THEN (c.orders - p.orders) / p.orders END AS orders_change_pct,
  c.refund_rate - p.refund_rate AS refund_rate_change, c.rto_rate - p.rto_rate AS rto_rate_change,
  c.avg_risk - p.avg_risk AS avg_risk_change
FROM ({KPI_SELECT}) c LEFT JOIN ({KPI_SELECT}) p ON p.week_start + INTERVAL 7 DAY = c.week_start"""
)
WEEKLY_BAND_METRICS_SQL = with_scored(
    """SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, count(*) AS orders,
  CAST(sum(cod_flag) AS BIGINT) AS cod_orders,
  CASE WHEN sum(cod_flag) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE cod_flag = 1 AND rto_flag = 1) / sum(cod_flag) END
    AS cod_rto_rate,
  sum(coupon_used_flag) / count(*) AS coupon_usage_rate, avg(discount_pct) AS avg_discount_pct,
  sum(failed_attempts) / count(*) AS payment_failure_rate,
  count(*) FILTER (WHERE risk_band = 'High') AS high_orders, count(*) FILTER (WHERE risk_band = 'Medium') AS medium_orders,
  count(*) FILTER (WHERE risk_band = 'Low') AS low_orders, count(*) FILTER (WHERE risk_score >= 35) AS flagged_orders
FROM scored WHERE order_ts IS NOT NULL GROUP BY 1"""
)
CONVERSION_GUARDRAILS_WEEKLY_SQL = with_scored(
    """SELECT coalesce(s.week_start, o.week_start) AS week_start, coalesce(s.sessions, 0) AS sessions,
  coalesce(o.orders, 0) AS orders,
  CASE WHEN coalesce(s.sessions, 0) = 0 THEN 0.0 ELSE coalesce(o.orders, 0) / s.sessions END AS conversion_rate,
  coalesce(o.cancelled_orders, 0) AS cancelled_orders,
  CASE WHEN coalesce(o.orders, 0) = 0 THEN 0.0 ELSE o.cancelled_orders / o.orders END AS cancellation_rate,
  coalesce(o.paid_orders, 0) AS paid_orders,
  CASE WHEN coalesce(o.orders, 0) = 0 THEN 0.0 ELSE o.paid_orders / o.orders END AS payment_success_rate
FROM (SELECT CAST(date_trunc('week', session_ts) AS DATE) AS week_start, count(*) AS sessions
      FROM sessions_clean WHERE session_ts IS NOT NULL GROUP BY 1) s
FULL JOIN (SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, count(*) AS orders,
      count(*) FILTER (WHERE lower(order_status) = 'cancelled') AS cancelled_orders,
      count(*) FILTER (WHERE success_attempts >= 1) AS paid_orders
      FROM scored WHERE order_ts IS NOT NULL GROUP BY 1) o ON s.week_start = o.week_start"""
)

COUPON_PROFILE = """SELECT coupon_id, count(*) AS orders, sum(refund_amount) AS refund_amount,
  CAST(sum(rto_flag) AS BIGINT) AS rto, avg(risk_score) AS avg_risk, avg(discount_pct) AS avg_discount
FROM scored GROUP BY coupon_id"""
PINCODE_PROFILE = """SELECT shipping_pincode, count(*) AS orders, sum(refund_amount) AS refund_amount,
  CAST(sum(rto_flag) AS BIGINT) AS rto, avg(risk_score) AS avg_risk, avg(pincode_rto_rate) AS rto_rate
FROM scored GROUP BY shipping_pincode"""
DEVICE_PROFILE = """SELECT device_id, count(*) AS orders, count(DISTINCT user_id) AS users,
  sum(refund_amount) AS refund_amount, avg(risk_score) AS avg_risk
FROM scored GROUP BY device_id"""

COUPON_RANKED = f"""SELECT *, row_number() OVER (ORDER BY avg_risk DESC, orders DESC, coupon_id) AS pattern_rank
FROM ({COUPON_PROFILE})"""
PINCODE_RANKED = f"""SELECT *, row_number() OVER (ORDER BY avg_risk DESC, orders DESC, shipping_pincode) AS pattern_rank
FROM ({PINCODE_PROFILE})"""
DEVICE_RANKED = f"""SELECT *, row_number() OVER (ORDER BY users DESC, avg_risk DESC, device_id) AS pattern_rank
FROM ({DEVICE_PROFILE})"""

COUPON_PATTERNS_SQL = with_scored(COUPON_RANKED)
PINCODE_PATTERNS_SQL = with_scored(PINCODE_RANKED)
DEVICE_PATTERNS_SQL = with_scored(DEVICE_RANKED)
PATTERNS_SUMMARY_SQL = with_scored(
    f"""SELECT 'coupon' AS pattern_type, pattern_rank, coupon_id, NULL::VARCHAR AS shipping_pincode,
  NULL::VARCHAR AS device_id, orders, refund_amount, rto, avg_risk, avg_discount, NULL::DOUBLE AS rto_rate,
  NULL::BIGINT AS users FROM ({COUPON_RANKED}) WHERE pattern_rank <= 10
UNION ALL
SELECT 'pincode', pattern_rank, NULL, shipping_pincode, NULL, orders, refund_amount, rto, avg_risk, NULL, rto_rate, NULL
FROM ({PINCODE_RANKED}) WHERE pattern_rank <= 10
UNION ALL
SELECT 'device', pattern_rank, NULL, NULL, device_id, orders, refund_amount, NULL, avg_risk, NULL, NULL, users
FROM ({DEVICE_RANKED}) WHERE pattern_rank <= 10"""
)
TOP_PATTERN_PER_TYPE_SQL = with_scored(
    f"""SELECT 'coupon' AS pattern_type, coupon_id AS pattern_key, orders, avg_risk, refund_amount
FROM ({COUPON_RANKED}) WHERE pattern_rank = 1
UNION ALL SELECT 'pincode', shipping_pincode, orders, avg_risk, refund_amount FROM ({PINCODE_RANKED}) WHERE pattern_rank = 1
UNION ALL SELECT 'device', device_id, orders, avg_risk, refund_amount FROM ({DEVICE_RANKED}) WHERE pattern_rank = 1"""
)
TOP_COUPONS_BY_RISK_SQL = with_scored(
    f"SELECT pattern_rank, coupon_id, avg_risk, orders FROM ({COUPON_RANKED}) WHERE pattern_rank <= 10"
)

EXECUTIVE_SUMMARY_SQL = with_scored(
    """SELECT metric, value FROM (
  SELECT count(*) AS n, coalesce(sum(refund_amount), 0) AS refund, sum(rto_flag) AS rto, sum(failed_attempts) AS failed,
    sum(coupon_used_flag) AS coupon, count(*) FILTER (WHERE risk_score >= 35) AS flagged,
    count(*) FILTER (WHERE risk_band = 'High') AS high, count(*) FILTER (WHERE risk_band = 'Medium') AS medium,
    count(*) FILTER (WHERE risk_band = 'Low') AS low FROM scored) a,
LATERAL (VALUES
  ('Total Orders', CAST(n AS DOUBLE)),
  ('Refund Loss', round_even(refund * 100, 0) / 100),
  ('RTO Rate', CASE WHEN n = 0 THEN 0.0 ELSE round_even(rto / n * 10000, 0) / 10000 END),
  ('Payment Fail Rate', CASE WHEN n = 0 THEN 0.0 ELSE round_even(failed / n * 10000, 0) / 10000 END),
  ('Coupon Abuse Rate', CASE WHEN n = 0 THEN 0.0 ELSE round_even(coupon / n * 10000, 0) / 10000 END),
  ('Flagged Orders', CAST(flagged AS DOUBLE)),
  ('High Risk Orders', CAST(high AS DOUBLE)),
  ('Medium Risk Orders', CAST(medium AS DOUBLE)),
  ('Low Risk Orders', CAST(low AS DOUBLE))) v(metric, value)"""
)

RISK_BY_PAYMENT_METHOD_SQL = with_scored(
    """SELECT payment_method, count(*) AS orders, avg(risk_score) AS avg_risk, sum(refund_amount) AS refund_amount,
  CAST(sum(rto_flag) AS BIGINT) AS rto,
  row_number() OVER (ORDER BY avg(risk_score) DESC, count(*) DESC, payment_method) AS view_rank
FROM scored GROUP BY payment_method"""
)
PAYMENT_METHOD_RISK_SQL = with_scored(
    """SELECT payment_method, avg(risk_score) AS avg_risk, count(*) AS orders,
  row_number() OVER (ORDER BY avg(risk_score) DESC, count(*) DESC, payment_method) AS view_rank
FROM scored GROUP BY payment_method"""
)
RISK_BY_CHANNEL_SQL = with_scored(
    """SELECT s.channel, count(*) AS orders, avg(o.risk_score) AS avg_risk, sum(o.refund_amount) AS refund_amount,
  row_number() OVER (ORDER BY avg(o.risk_score) DESC, count(*) DESC, s.channel) AS view_rank
FROM scored o JOIN sessions_clean s ON o.session_id = s.session_id
WHERE s.channel IS NOT NULL GROUP BY s.channel"""
)
RISK_BY_DEVICE_SQL = with_scored(
    f"""SELECT device_id, orders, users, avg_risk, refund_amount,
  row_number() OVER (ORDER BY avg_risk DESC, orders DESC, device_id) AS view_rank FROM ({DEVICE_PROFILE})"""
)
RISK_BY_COUPON_SQL = with_scored(
    f"""SELECT coupon_id, orders, avg_risk, refund_amount,
  row_number() OVER (ORDER BY avg_risk DESC, orders DESC, coupon_id) AS view_rank FROM ({COUPON_PROFILE})"""
)
CONTROLS_IMPACT_SQL = with_scored(
    f"""SELECT metric, value, note FROM (
  SELECT coalesce(sum(refund_amount), 0) AS refund,
    count(*) FILTER (WHERE a IN ('MANUAL_REVIEW', 'HOLD_FOR_MANUAL_REVIEW')) AS mr,
    count(*) FILTER (WHERE a IN ('SOFT_FRICTION_OTP', 'OTP_ADDRESS_CONFIRMATION')) AS otp,
    count(*) FILTER (WHERE a = 'CALL_VERIFICATION') AS call
  FROM (SELECT *, {ACTION_SQL} AS a FROM scored)) x,
LATERAL (VALUES
  ('Projected Prevented Loss', round_even(refund * 0.2 * 0.5 * 100, 0) / 100, NULL::VARCHAR),
  ('Expected Manual Review Volume', CAST(mr AS DOUBLE), NULL),
  ('Expected OTP Volume', CAST(otp AS DOUBLE), NULL),
  ('Expected Call Verification Volume', CAST(call AS DOUBLE), NULL),
  ('Experiment Window (weeks)', NULL, '2-4'),
  ('Primary KPI 1', NULL, 'Refund Rate'),
  ('Primary KPI 2', NULL, 'RTO Rate'),
  ('Primary KPI 3', NULL, 'Flagged Order Share'),
  ('Guardrail 1', NULL, 'Conversion Rate'),
  ('Guardrail 2', NULL, 'Payment Success Rate')) v(metric, value, note)"""
)
RISK_BAND_DISTRIBUTION_SQL = with_scored(
    """SELECT b.position, b.risk_band, count(s.order_id) AS orders
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High')) b(position, risk_band)
LEFT JOIN scored s ON s.risk_band = b.risk_band GROUP BY 1, 2"""
)
HEADLINE_KPIS_SQL = with_scored(
    """SELECT count(*) AS total_orders, coalesce(sum(refund_amount), 0) AS total_refund,
  CAST(coalesce(sum(refund_flag), 0) AS BIGINT) AS refunded_orders, CAST(coalesce(sum(rto_flag), 0) AS BIGINT) AS rto_orders,
  count(*) FILTER (WHERE risk_band = 'High') AS high_orders, count(*) FILTER (WHERE risk_band = 'Medium') AS medium_orders,
  count(*) FILTER (WHERE risk_band = 'Low') AS low_orders,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(refund_flag) / count(*) END AS refund_rate,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(rto_flag) / count(*) END AS rto_rate,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE risk_band = 'High') / count(*) END AS high_risk_rate,
  coalesce(avg(risk_score), 0.0) AS avg_risk
FROM scored"""
)
REASON_FREQUENCY_SQL = with_scored(
    """SELECT row_number() OVER (ORDER BY count(*) DESC, reason) AS reason_rank, reason, count(*) AS orders
FROM (SELECT unnest([reason_1, reason_2, reason_3]) AS reason FROM scored)
WHERE reason IS NOT NULL AND reason <> '' GROUP BY reason
QUALIFY reason_rank <= 6"""
)
SAVINGS_ESTIMATE_SQL = with_scored(
    """SELECT coalesce(sum(refund_amount), 0) AS loss_proxy, 0.2 AS preventable_share, 0.5 AS capture_rate,
  coalesce(sum(refund_amount), 0) * 0.2 * 0.5 AS estimated_savings FROM scored"""
)

SEGMENT_RISK_CUBE_SQL = with_scored(
    """SELECT CASE WHEN grouping(channel) = 1 THEN 'ALL' ELSE channel END AS channel,
  CASE WHEN grouping(device_type) = 1 THEN 'ALL' ELSE device_type END AS device_type,
  CASE WHEN grouping(user_type) = 1 THEN 'ALL' ELSE user_type END AS user_type,
  count(*) AS orders, avg(risk_score) AS avg_risk, sum(refund_amount) AS refund_amount,
  CAST(sum(rto_flag) AS BIGINT) AS rto, count(*) FILTER (WHERE risk_band = 'High') AS high_orders
FROM (
  SELECT coalesce(lower(s.channel), 'unknown') AS channel, coalesce(lower(s.device_type), 'unknown') AS device_type,
    CASE WHEN o.new_user_flag = 1 THEN 'new' ELSE 'returning' END AS user_type,
    o.risk_score, o.refund_amount, o.rto_flag, o.risk_band
  FROM scored o LEFT JOIN sessions_clean s ON o.session_id = s.session_id
) GROUP BY CUBE (channel, device_type, user_type)"""
)
