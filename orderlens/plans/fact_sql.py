"""Reference SQL (DuckDB dialect) for the cleaned inputs and the scored order fact.

These statements restate the fact's definition in plain SQL over the raw
tables, registered as views under their input names.  The test suite runs
them with DuckDB and compares the Spark results against them; they are not
used by the Spark jobs.  ``SCORED_ORDERS_CTES`` is a list of common table
expressions that other reference queries prepend with ``WITH``.
"""

from __future__ import annotations

from orderlens.config import APPLIED_RULES, RuleSet

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def lower_strip(expr: str) -> str:
    return f"lower({strip(expr)})"


def num(expr: str, default: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, {default})"


def _truthy(elem: str, key: str) -> str:
    path = f"'$.{key}'"
    text = f"json_extract_string({elem}, {path})"
    return (
        f"CASE json_type({elem}, {path}) "
        f"WHEN 'VARCHAR' THEN nullif({text}, '') "
        f"WHEN 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 'true' END "
        f"WHEN 'BIGINT' THEN CASE WHEN {text}::DOUBLE <> 0 THEN {text} END "
        f"WHEN 'UBIGINT' THEN CASE WHEN {text}::DOUBLE <> 0 THEN {text} END "
        f"WHEN 'DOUBLE' THEN CASE WHEN {text}::DOUBLE <> 0 THEN {text} END "
        f"ELSE NULL END"
    )


CATALOG_CTES = f"""
feed_json AS (
  SELECT CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM product_feed
),
feed_elems AS (
  SELECT unnest(CASE
      WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.products') THEN
        CASE WHEN json_type(j, '$.products') = 'ARRAY' THEN json_extract(j, '$.products[*]') ELSE []::JSON[] END
      WHEN json_type(j) = 'OBJECT' THEN [j]
      WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
      ELSE []::JSON[] END) AS e
  FROM feed_json
),
catalog AS (
  SELECT DISTINCT
    {strip(f"coalesce({_truthy('e', 'product_id')}, {_truthy('e', 'id')}, {_truthy('e', 'sku')})")} AS product_id,
    {strip(f"coalesce({_truthy('e', 'category')}, {_truthy('e', 'product_category')}, 'unknown')")} AS category
  FROM feed_elems
  WHERE json_type(e) = 'OBJECT'
    AND coalesce({_truthy('e', 'product_id')}, {_truthy('e', 'id')}, {_truthy('e', 'sku')}) IS NOT NULL
)"""

CLEAN_CTES = f"""
orders_numbered AS (SELECT *, row_number() OVER () AS _rn FROM shop_orders),
orders_clean AS (
  SELECT order_id, user_id, session_id, order_ts,
    {num('gross_amount', '0')} AS gross_amount,
    {num('discount_amount', '0')} AS discount_amount,
    {num('net_amount', '0')} AS net_amount,
    CASE WHEN {num('gross_amount', '0')} = 0 THEN 0.0
         ELSE greatest({num('discount_amount', '0')} / {num('gross_amount', '0')} * 100, 0.0) END AS discount_pct,
    coalesce({lower_strip('payment_method')}, 'unknown') AS payment_method,
    coalesce({lower_strip('coupon_id')}, 'none') AS coupon_id,
    coalesce({lower_strip('shipping_city')}, 'unknown') AS shipping_city,
    coalesce({strip('shipping_pincode')}, 'unknown') AS shipping_pincode,
    {strip('order_status')} AS order_status
  FROM orders_numbered
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts DESC NULLS FIRST, _rn DESC) = 1
),
users_numbered AS (SELECT *, row_number() OVER () AS _rn FROM shop_users),
users_clean AS (
  SELECT user_id, signup_ts, {strip('home_city')} AS home_city, {strip('home_pincode')} AS home_pincode,
    {strip('device_id')} AS device_id
  FROM users_numbered
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_ts DESC NULLS FIRST, _rn DESC) = 1
),
sessions_numbered AS (SELECT *, row_number() OVER () AS _rn FROM shop_sessions),
sessions_clean AS (
  SELECT session_id, user_id, session_ts, {strip('device_id')} AS device_id, {strip('device_type')} AS device_type,
    {strip('channel')} AS channel, ingested_at
  FROM sessions_numbered
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY session_ts DESC NULLS FIRST, _rn DESC) = 1
),
coupon_lookup AS (
  SELECT DISTINCT coalesce({lower_strip('coupon_id')}, 'none') AS coupon_id,
    CAST(discount_pct AS DOUBLE) AS coupon_discount_pct
  FROM coupons
)"""

ROLLUP_CTES = f"""
{CATALOG_CTES},
lines AS (
  SELECT i.order_id, i.product_id, i.qty, c.category
  FROM (SELECT order_id, {strip('product_id')} AS product_id, {num('qty', '1')} AS qty FROM order_items) i
  LEFT JOIN catalog c ON i.product_id = c.product_id
),
item_rollup AS (
  SELECT order_id, count(DISTINCT product_id) AS item_count, sum(qty) AS total_qty FROM lines GROUP BY order_id
),
category_qty AS (
  SELECT order_id, coalesce({lower_strip('category')}, 'unknown') AS category, sum(qty) AS cat_qty
  FROM lines GROUP BY 1, 2
),
top_category AS (
  SELECT order_id, category AS top_category FROM category_qty
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY cat_qty DESC, category ASC) = 1
),
payment_rollup AS (
  SELECT order_id, count(*) AS payment_attempts,
    CAST(sum(CASE WHEN contains({lower_strip('status')}, 'fail') THEN 1 ELSE 0 END) AS BIGINT) AS failed_attempts,
    CAST(sum(CASE WHEN contains({lower_strip('status')}, 'success') THEN 1 ELSE 0 END) AS BIGINT) AS success_attempts
  FROM payments GROUP BY order_id
),
refund_rollup AS (
  SELECT order_id, CASE WHEN sum({num('refund_amount', '0')}) > 0 THEN 1 ELSE 0 END AS refund_flag,
    sum({num('refund_amount', '0')}) AS refund_amount
  FROM refunds GROUP BY order_id
),
shipment_rollup AS (
  SELECT order_id,
    max(CASE WHEN contains({lower_strip('status')}, 'rto') THEN 1 ELSE 0 END) AS rto_flag,
    max(CASE WHEN contains({lower_strip('status')}, 'deliver') THEN 1 ELSE 0 END) AS delivered_flag
  FROM shipments GROUP BY order_id
)"""


def _fail_score(col: str) -> str:
    return f"CASE WHEN {col} >= 3 THEN 1.0 WHEN {col} = 2 THEN 0.65 WHEN {col} = 1 THEN 0.35 ELSE 0.0 END"


def signal_ctes(rules: RuleSet, prefix: str = "") -> str:
    """CTEs ``{prefix}base`` .. ``{prefix}signals`` computing every signal under ``rules``."""
    p = prefix
    severity = (
        "0.0" if rules.severity_full_pct is None
        else f"least(discount_pct, {float(rules.severity_full_pct)}) / {float(rules.severity_full_pct)}"
    )
    rto_cond = f"pincode_rto_rate >= {rules.high_rto_rate}"
    if rules.high_rto_min_orders > 0:
        rto_cond += f" AND pincode_orders_count >= {rules.high_rto_min_orders}"
    return f"""
{p}base AS (
  SELECT o.*,
    coalesce(ir.item_count, 0) AS item_count, coalesce(ir.total_qty, 0.0) AS total_qty,
    coalesce(tc.top_category, 'unknown') AS top_category,
    coalesce(p.payment_attempts, 0) AS payment_attempts, coalesce(p.failed_attempts, 0) AS failed_attempts,
    coalesce(p.success_attempts, 0) AS success_attempts,
    CAST({_fail_score('coalesce(p.failed_attempts, 0)')} AS DOUBLE) AS payment_failed_attempts_score,
    coalesce(r.refund_flag, 0) AS refund_flag, coalesce(r.refund_amount, 0.0) AS refund_amount,
    coalesce(s.rto_flag, 0) AS rto_flag, coalesce(s.delivered_flag, 0) AS delivered_flag,
    u.signup_ts, coalesce(u.device_id, 'unknown') AS device_id,
    CASE WHEN o.discount_pct >= {rules.high_discount_pct} THEN 1 ELSE 0 END AS high_discount_flag,
    CASE WHEN o.coupon_id <> 'none' THEN 1 ELSE 0 END AS coupon_used_flag,
    CASE WHEN contains(o.payment_method, 'cod') THEN 1 ELSE 0 END AS cod_flag,
    CASE WHEN o.order_ts IS NULL OR u.signup_ts IS NULL THEN 9999
         ELSE CAST(floor(date_diff('microseconds', u.signup_ts, o.order_ts) / 86400000000.0) AS BIGINT)
    END AS days_since_signup
  FROM orders_clean o
  LEFT JOIN item_rollup ir ON o.order_id = ir.order_id
  LEFT JOIN top_category tc ON o.order_id = tc.order_id
  LEFT JOIN payment_rollup p ON o.order_id = p.order_id
  LEFT JOIN refund_rollup r ON o.order_id = r.order_id
  LEFT JOIN shipment_rollup s ON o.order_id = s.order_id
  LEFT JOIN users_clean u ON o.user_id = u.user_id
),
{p}device_coupon_users AS (
  SELECT device_id, count(DISTINCT user_id) AS coupon_users_per_device
  FROM {p}base WHERE coupon_used_flag = 1 AND user_id IS NOT NULL GROUP BY device_id
),
{p}stats AS (
  SELECT b.*,
    CASE WHEN new_user_flag = 1 AND coupon_used_flag = 1 THEN 1 ELSE 0 END AS new_user_plus_coupon
  FROM (
    SELECT b.*,
      CASE WHEN days_since_signup <= {rules.new_user_days} THEN 1 ELSE 0 END AS new_user_flag,
      {severity} AS discount_severity_score,
      CASE WHEN user_id IS NULL THEN 0 ELSE sum(coupon_used_flag) OVER (PARTITION BY user_id) END AS coupon_orders_user,
      CASE WHEN user_id IS NULL THEN 0 ELSE sum(refund_flag) OVER (PARTITION BY user_id) END AS prior_refunds_count,
      count(*) OVER (PARTITION BY device_id) AS device_orders_count,
      coalesce(d.coupon_users_per_device, 0) AS coupon_users_per_device,
      count(*) OVER (PARTITION BY shipping_pincode) AS pincode_orders_count,
      sum(rto_flag) OVER (PARTITION BY shipping_pincode) / count(*) OVER (PARTITION BY shipping_pincode)
        AS pincode_rto_rate,
      CASE WHEN count(*) OVER (PARTITION BY top_category) >= 5
            AND stddev_pop(net_amount) OVER (PARTITION BY top_category) > 0
           THEN (net_amount - avg(net_amount) OVER (PARTITION BY top_category))
                / stddev_pop(net_amount) OVER (PARTITION BY top_category)
           ELSE 0.0 END AS net_amount_z
    FROM {p}base b LEFT JOIN {p}device_coupon_users d USING (device_id)
  ) b
),
{p}signals AS (
  SELECT *,
    CASE WHEN prior_refunds_count >= {rules.refund_history_orders} THEN 1 ELSE 0 END AS refund_history_user_flag,
    least(device_orders_count, {rules.reuse_cap}) / {float(rules.reuse_cap)} AS device_reuse_score,
    least(pincode_orders_count, {rules.reuse_cap}) / {float(rules.reuse_cap)} AS pincode_reuse_score,
    CASE WHEN coupon_orders_user >= {rules.coupon_repeat_orders} THEN 1 ELSE 0 END AS coupon_repeat_user_flag,
    CASE WHEN coupon_users_per_device >= {rules.coupon_device_users} THEN 1 ELSE 0 END AS coupon_device_reuse_flag,
    CASE WHEN {rto_cond} THEN 1 ELSE 0 END AS high_rto_pincode_flag,
    CASE WHEN abs(net_amount_z) >= {rules.outlier_z} THEN 1 ELSE 0 END AS value_outlier_flag
  FROM {p}stats
)"""


def score_select(rules: RuleSet, source: str, prefix: str = "") -> str:
    """SELECT adding score, band and reasons under ``rules`` to ``source``."""
    contribs = [
        f"round({float(s.weight)} * least(greatest(coalesce(CAST({s.column} AS DOUBLE), 0.0), 0.0), 1.0), 6)"
        for s in rules.signals
    ]
    total = " + ".join(contribs)
    entries = ", ".join(
        f"{{'neg': -({c}), 'pos': {i}, 'code': '{s.code}'}}" for i, (c, s) in enumerate(zip(contribs, rules.signals))
    )
    ranked = f"list_sort(list_filter([{entries}], lambda x: x.neg < 0))"
    score = f"CAST(least(greatest(round_even(round({total}, 6), 0), 0), 100) AS INTEGER)"
    p = prefix
    return f"""
SELECT *,
  CASE WHEN {p}risk_score >= {rules.high_from} THEN 'High' WHEN {p}risk_score >= {rules.medium_from} THEN 'Medium'
       ELSE 'Low' END AS {p}risk_band,
  coalesce({p}ranked[1].code, '') AS {p}reason_1,
  coalesce({p}ranked[2].code, '') AS {p}reason_2,
  coalesce({p}ranked[3].code, '') AS {p}reason_3
FROM (SELECT *, {score} AS {p}risk_score, {ranked} AS {p}ranked FROM {source})"""


SCORED_ORDERS_CTES = f"""{CLEAN_CTES},
{ROLLUP_CTES},
{signal_ctes(APPLIED_RULES)},
scored AS ({score_select(APPLIED_RULES, 'signals')}
)"""

ACTION_SQL = """CASE
  WHEN risk_band = 'High' AND (list_has_any([reason_1, reason_2, reason_3], ['DEVICE_REUSE', 'PINCODE_REUSE']))
       AND (list_has_any([reason_1, reason_2, reason_3], ['NEW_USER_COUPON', 'NEW_USER'])) THEN 'HOLD_FOR_MANUAL_REVIEW'
  WHEN risk_band = 'High' AND list_contains([reason_1, reason_2, reason_3], 'PAYMENT_FAIL_SPIKE') THEN 'CALL_VERIFICATION'
  WHEN risk_band = 'High' AND list_contains([reason_1, reason_2, reason_3], 'HIGH_RTO_PINCODE')
       AND list_contains([reason_1, reason_2, reason_3], 'COD_ORDER') THEN 'OTP_ADDRESS_CONFIRMATION'
  WHEN risk_band = 'High' THEN 'MANUAL_REVIEW'
  WHEN risk_band = 'Medium' AND list_has_any([reason_1, reason_2, reason_3], ['HIGH_DISCOUNT', 'NEW_USER_COUPON'])
       THEN 'SOFT_FRICTION_OTP'
  WHEN risk_band = 'Medium' THEN 'MONITOR'
  ELSE 'ALLOW' END"""


def with_scored(select: str) -> str:
    """A full statement: the scored-order CTEs followed by ``select``."""
    return f"WITH {SCORED_ORDERS_CTES}\n{select}"


ORDER_RISK_SCORE_SQL = with_scored(
    "SELECT order_id, risk_score, risk_band, reason_1, reason_2, reason_3 FROM scored"
)


CLEAN_ORDERS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM orders_clean"
CLEAN_USERS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM users_clean"
CLEAN_SESSIONS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM sessions_clean"
COUPON_LOOKUP_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM coupon_lookup"
PRODUCT_CATALOG_SQL = f"WITH {CATALOG_CTES}\nSELECT * FROM catalog"

ORDER_ITEM_ROLLUP_SQL = f"WITH {ROLLUP_CTES}\nSELECT * FROM item_rollup"
ORDER_TOP_CATEGORY_SQL = f"WITH {ROLLUP_CTES}\nSELECT * FROM top_category"
PAYMENT_ROLLUP_SQL = (
    f"WITH {ROLLUP_CTES}\nSELECT *, CAST({_fail_score('failed_attempts')} AS DOUBLE) "
    "AS payment_failed_attempts_score FROM payment_rollup"
)
REFUND_ROLLUP_SQL = f"WITH {ROLLUP_CTES}\nSELECT * FROM refund_rollup"
SHIPMENT_ROLLUP_SQL = f"WITH {ROLLUP_CTES}\nSELECT * FROM shipment_rollup"

ORDER_DISCOUNT_SIGNALS_SQL = with_scored(
    "SELECT order_id, discount_pct, high_discount_flag, coupon_used_flag, cod_flag FROM scored"
)
NEW_USER_SIGNALS_SQL = with_scored(
    "SELECT order_id, days_since_signup, new_user_flag, new_user_plus_coupon FROM scored"
)
USER_COUPON_REPEAT_SQL = with_scored(
    "SELECT order_id, user_id, coupon_orders_user, coupon_repeat_user_flag FROM scored"
)
DEVICE_COUPON_REUSE_SQL = with_scored(
    "SELECT order_id, device_id, coupon_users_per_device, coupon_device_reuse_flag FROM scored"
)
REFUND_HISTORY_SIGNAL_SQL = with_scored(
    "SELECT order_id, prior_refunds_count, refund_history_user_flag FROM scored"
)
PINCODE_RTO_SIGNAL_SQL = with_scored(
    "SELECT order_id, shipping_pincode, pincode_rto_rate, high_rto_pincode_flag FROM scored"
)
PINCODE_REUSE_SIGNAL_SQL = with_scored("SELECT order_id, pincode_orders_count, pincode_reuse_score FROM scored")
DEVICE_REUSE_SIGNAL_SQL = with_scored(
    "SELECT order_id, device_id, device_orders_count, device_reuse_score FROM scored"
)
NET_AMOUNT_OUTLIERS_SQL = with_scored(
    "SELECT order_id, top_category, net_amount_z, value_outlier_flag FROM scored"
)
CATEGORY_AMOUNT_STATS_SQL = with_scored(
    """SELECT top_category, count(*) AS orders, avg(net_amount) AS mean_net_amount,
  stddev_pop(net_amount) AS std_net_amount,
  count(*) >= 5 AND stddev_pop(net_amount) > 0 AS scored,
  CAST(sum(value_outlier_flag) AS BIGINT) AS outliers
FROM scored GROUP BY top_category"""
)
RECOMMENDED_ACTION_SQL = with_scored(f"SELECT order_id, risk_band, {ACTION_SQL} AS recommended_action FROM scored")
VALIDATE_FACT_SQL = with_scored(
    """SELECT count(*) AS fact_rows, count(DISTINCT order_id) AS distinct_orders,
  count(*) - count(DISTINCT order_id) AS surplus_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
  count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) AS scores_out_of_range,
  count(*) - count(DISTINCT order_id) = 0 AND count(*) FILTER (WHERE order_id IS NULL) = 0
    AND count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) = 0 AS valid
FROM scored s LEFT JOIN coupon_lookup c ON s.coupon_id = c.coupon_id"""
)


def _memo_sql() -> str:
    from orderlens.config import MEMO_RULES

    return f"""WITH {CLEAN_CTES},
{ROLLUP_CTES},
{signal_ctes(MEMO_RULES, 'memo_')},
memo_scored AS ({score_select(MEMO_RULES, 'memo_signals', 'memo_')}),
{signal_ctes(APPLIED_RULES)},
scored AS ({score_select(APPLIED_RULES, 'signals')})
SELECT m.order_id, m.memo_risk_score AS memo_score, m.memo_risk_band AS memo_band, m.memo_reason_1,
  m.memo_reason_2, m.memo_reason_3, s.risk_score AS applied_score, s.risk_band AS applied_band
FROM memo_scored m JOIN scored s ON m.order_id = s.order_id"""


MEMO_RULE_SCORES_SQL = _memo_sql()
