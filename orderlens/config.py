"""Rule sets: signal weights, reason codes, thresholds and band limits.

Two rule sets exist.  ``APPLIED_RULES`` is the rule set the scoring job uses.
``MEMO_RULES`` is the alternative set printed in the risk memo (lower weights,
looser thresholds, a live discount-severity signal); it is only used to rescore
orders for comparison.  Both are plain frozen values, so callers can derive
their own with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signal:
    """One weighted signal: fact column, weight and the reason code it explains."""

    column: str
    weight: float
    code: str


@dataclass(frozen=True)
class RuleSet:
    """Weights in tie order plus every threshold the signals and bands use."""

    signals: tuple[Signal, ...]
    high_discount_pct: float = 50.0
    coupon_repeat_orders: int = 3
    coupon_device_users: int = 3
    new_user_days: int = 7
    high_rto_rate: float = 0.25
    high_rto_min_orders: int = 0
    outlier_z: float = 2.5
    refund_history_orders: int = 2
    reuse_cap: int = 20
    # Discount percent at which discount severity reaches 1; None keeps it at 0.
    severity_full_pct: float | None = None
    medium_from: int = 30
    high_from: int = 50


# Signal columns, weights and reason codes of the applied rule set, in tie order.
# Discount severity carries weight 12 but is never computed (always 0).
APPLIED_RULES = RuleSet(
    signals=(
        Signal("high_discount_flag", 14, "HIGH_DISCOUNT"),
        Signal("discount_severity_score", 12, "DISCOUNT_SEVERITY"),
        Signal("coupon_repeat_user_flag", 12, "COUPON_REPEAT_USER"),
        Signal("coupon_device_reuse_flag", 14, "COUPON_DEVICE_REUSE"),
        Signal("payment_failed_attempts_score", 20, "PAYMENT_FAIL_SPIKE"),
        Signal("new_user_flag", 8, "NEW_USER"),
        Signal("new_user_plus_coupon", 12, "NEW_USER_COUPON"),
        Signal("cod_flag", 6, "COD_ORDER"),
        Signal("high_rto_pincode_flag", 14, "HIGH_RTO_PINCODE"),
        Signal("pincode_reuse_score", 12, "PINCODE_REUSE"),
        Signal("device_reuse_score", 14, "DEVICE_REUSE"),
        Signal("value_outlier_flag", 8, "VALUE_OUTLIER"),
        Signal("refund_history_user_flag", 12, "REFUND_HISTORY"),
    ),
)

# The memo's printed rule set: same signals and tie order, these weights and
# thresholds, discount severity = min(discount_pct, 80) / 80, bands 35 and 60.
MEMO_RULES = RuleSet(
    signals=(
        Signal("high_discount_flag", 12, "HIGH_DISCOUNT"),
        Signal("discount_severity_score", 10, "DISCOUNT_SEVERITY"),
        Signal("coupon_repeat_user_flag", 10, "COUPON_REPEAT_USER"),
        Signal("coupon_device_reuse_flag", 12, "COUPON_DEVICE_REUSE"),
        Signal("payment_failed_attempts_score", 18, "PAYMENT_FAIL_SPIKE"),
        Signal("new_user_flag", 8, "NEW_USER"),
        Signal("new_user_plus_coupon", 10, "NEW_USER_COUPON"),
        Signal("cod_flag", 6, "COD_ORDER"),
        Signal("high_rto_pincode_flag", 12, "HIGH_RTO_PINCODE"),
        Signal("pincode_reuse_score", 10, "PINCODE_REUSE"),
        Signal("device_reuse_score", 12, "DEVICE_REUSE"),
        Signal("value_outlier_flag", 8, "VALUE_OUTLIER"),
        Signal("refund_history_user_flag", 10, "REFUND_HISTORY"),
    ),
    high_discount_pct=40.0,
    coupon_repeat_orders=2,
    coupon_device_users=2,
    new_user_days=14,
    high_rto_rate=0.20,
    high_rto_min_orders=3,
    outlier_z=2.0,
    refund_history_orders=1,
    severity_full_pct=80.0,
    medium_from=35,
    high_from=60,
)

# Score at which an order counts as flagged on the dashboards (not the Medium start).
FLAGGED_FROM = 35

# Failed payment attempts 0, 1, 2, 3+ map to these scores.
PAYMENT_FAIL_SCORES = (0.0, 0.35, 0.65, 1.0)

# Days-since-signup value used when either time is unknown.
UNKNOWN_DAYS = 9999

# Savings estimate: share of refund loss the controls could prevent, and the capture rate.
PREVENTABLE_SHARE = 0.20
CAPTURE_RATE = 0.50

# Recommended actions, in rule order.
HOLD_FOR_MANUAL_REVIEW = "HOLD_FOR_MANUAL_REVIEW"
CALL_VERIFICATION = "CALL_VERIFICATION"
OTP_ADDRESS_CONFIRMATION = "OTP_ADDRESS_CONFIRMATION"
MANUAL_REVIEW = "MANUAL_REVIEW"
SOFT_FRICTION_OTP = "SOFT_FRICTION_OTP"
MONITOR = "MONITOR"
ALLOW = "ALLOW"

# Minutes of working time that each control takes.
REVIEW_MINUTES = {
    HOLD_FOR_MANUAL_REVIEW: 15,
    MANUAL_REVIEW: 15,
    CALL_VERIFICATION: 10,
    SOFT_FRICTION_OTP: 2,
    OTP_ADDRESS_CONFIRMATION: 2,
}

# The measured value that an analyst sees beside each reason code.
EVIDENCE = {
    "HIGH_DISCOUNT": "discount_pct",
    "DISCOUNT_SEVERITY": "discount_pct",
    "COUPON_REPEAT_USER": "coupon_orders_user",
    "COUPON_DEVICE_REUSE": "coupon_users_per_device",
    "PAYMENT_FAIL_SPIKE": "failed_attempts",
    "NEW_USER": "days_since_signup",
    "NEW_USER_COUPON": "days_since_signup",
    "COD_ORDER": "net_amount",
    "HIGH_RTO_PINCODE": "pincode_rto_rate",
    "PINCODE_REUSE": "pincode_orders_count",
    "DEVICE_REUSE": "device_orders_count",
    "VALUE_OUTLIER": "net_amount_z",
    "REFUND_HISTORY": "prior_refunds_count",
}

# Fixed experiment-plan rows published with the controls impact view (metric, note).
EXPERIMENT_PLAN = (
    ("Experiment Window (weeks)", "2-4"),
    ("Primary KPI 1", "Refund Rate"),
    ("Primary KPI 2", "RTO Rate"),
    ("Primary KPI 3", "Flagged Order Share"),
    ("Guardrail 1", "Conversion Rate"),
    ("Guardrail 2", "Payment Success Rate"),
)
