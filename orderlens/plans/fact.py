"""The order fact: one row per cleaned order with rollups, signals and score.

Build order, chosen so the big shuffles line up:

1. Orders are deduplicated on ``order_id``; the four per-order rollups are
   aggregated on the same key, so their joins reuse that partitioning.
2. Users are attached on ``user_id``; per-user statistics (coupon orders,
   refunded orders) aggregate on that key as well.  Device statistics come
   from one row per user, not per order.
3. Postcode and category statistics are aggregated and joined back; AQE
   broadcasts them when their measured size allows and splits skewed
   partitions (the 'unknown' postcode) otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.config import RuleSet
from orderlens.operators import cleaning, rollups, scoring, signals
from orderlens.operators.joins import left_join_spread
from orderlens.session import stored
from orderlens.sources.product_feed import flatten_product_feed
from orderlens.sources.tables import RawInputs

ROLLUP_DEFAULTS = {
    "item_count": 0,
    "total_qty": 0.0,
    "payment_attempts": 0,
    "failed_attempts": 0,
    "success_attempts": 0,
    "payment_failed_attempts_score": 0.0,
    "refund_flag": 0,
    "refund_amount": 0.0,
    "rto_flag": 0,
    "delivered_flag": 0,
    "top_category": "unknown",
}


def product_catalog(inputs: RawInputs) -> DataFrame:
    return flatten_product_feed(inputs.product_feed)


def order_lines(inputs: RawInputs) -> DataFrame:
    return rollups.categorised_lines(inputs.items, product_catalog(inputs))


def order_rollups(inputs: RawInputs) -> dict[str, DataFrame]:
    """The five per-order rollups keyed by order_id."""
    if inputs.rollups is not None:
        return inputs.rollups
    lines = order_lines(inputs)
    return {
        "items": rollups.item_rollup(lines),
        "top_category": rollups.top_category(lines),
        "payments": rollups.payment_rollup(inputs.payments),
        "refunds": rollups.refund_rollup(inputs.refunds),
        "shipments": rollups.shipment_rollup(inputs.shipments),
    }


def orders_with_rollups(
    inputs: RawInputs, parts: tuple[str, ...] | None = None, clean: Callable[[DataFrame], DataFrame] = cleaning.clean_orders
) -> DataFrame:
    """Orders as ``clean`` gives them, with the chosen rollups attached and missing values defaulted."""
    df = clean(inputs.orders)
    ro = order_rollups(inputs)
    for name in parts or tuple(ro):
        df = df.join(ro[name], "order_id", "left")
    fills = {k: v for k, v in ROLLUP_DEFAULTS.items() if k in df.columns}
    df = df.fillna(fills)
    casts = {
        c: F.col(c).cast("bigint")
        for c in ("item_count", "payment_attempts", "failed_attempts", "success_attempts")
        if c in df.columns
    }
    casts.update({c: F.col(c).cast("int") for c in ("refund_flag", "rto_flag", "delivered_flag") if c in df.columns})
    return df.withColumns(casts) if casts else df


def signal_fact(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """Cleaned orders with user columns, rollups and every signal (not yet scored).

    All group statistics are aggregated from one base (orders, rollups, user
    columns) and joined back to it.  The base feeds four branches, so it is
    stored once in the shared checkpoint folder: the deduplication and rollup
    joins run once instead of once per branch, each branch and report reads
    only its columns, and a lost executor's work is re-read, not recomputed.
    """
    df = orders_with_rollups(inputs, clean=cleaning.latest_orders)
    df = df.withColumns(signals.order_flags(rules))
    users = cleaning.latest_users(inputs.users)
    account = users.select(
        "user_id", "signup_ts", "home_city", "home_pincode", "referral_code", F.col("created_at").alias("created_at_user")
    )
    base = left_join_spread(df, account, "user_id", "order_id")
    base = base.withColumns(
        {**signals.new_user_columns(rules), "discount_severity_score": signals.discount_severity(rules)}
    )
    base = stored(base, "order-base")
    pins = signals.pincode_stats(base.select("shipping_pincode", "rto_flag"))
    cats = signals.category_stats(base.select("top_category", "net_amount"))
    df = signals.attach_user_and_device_stats(base, users)
    df = df.join(pins, "shipping_pincode", "left")
    df = df.join(cats, "top_category", "left").withColumn("net_amount_z", signals.zscore())
    df = df.drop("category_orders", "category_mean", "category_std")
    return df.withColumns(signals.threshold_flags(rules))


def scored_orders(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """The scored order fact under ``rules``: signals plus risk_score, risk_band, reason_1..3."""
    return scoring.add_score(signal_fact(inputs, rules), rules)


FACT_COLUMNS = (
    "order_id", "user_id", "session_id", "order_ts", "gross_amount", "discount_amount", "net_amount",
    "payment_method", "coupon_id", "shipping_city", "shipping_pincode", "order_status", "discount_pct",
    "signup_ts", "home_city", "home_pincode", "device_id",
    "session_ts", "device_id_session", "device_type", "channel",
    "item_count", "total_qty", "top_category", "payment_attempts", "failed_attempts", "success_attempts",
    "payment_failed_attempts_score", "refund_flag", "refund_amount", "rto_flag", "delivered_flag",
    "coupon_discount_pct", "high_discount_flag", "coupon_used_flag", "cod_flag", "days_since_signup",
    "new_user_flag", "new_user_plus_coupon", "prior_refunds_count", "refund_history_user_flag",
    "device_orders_count", "device_reuse_score", "pincode_orders_count", "pincode_reuse_score",
    "coupon_orders_user", "coupon_repeat_user_flag", "coupon_users_per_device", "coupon_device_reuse_flag",
    "pincode_rto_rate", "high_rto_pincode_flag", "net_amount_z", "value_outlier_flag",
    "discount_severity_score", "risk_score", "risk_band", "reason_1", "reason_2", "reason_3",
    "created_at", "created_at_user", "referral_code", "user_id_session", "landing_path", "ingested_at",
)


def with_session(df: DataFrame, inputs: RawInputs) -> DataFrame:
    """Attach the columns of the converting session (text stripped, case kept)."""
    latest = inputs.sessions if inputs.one_version else cleaning.latest_sessions(inputs.sessions)
    sessions = latest.select(
        "session_id",
        "session_ts",
        F.col("device_id").alias("device_id_session"),
        "device_type",
        "channel",
        F.col("user_id").alias("user_id_session"),
        "landing_path",
        "ingested_at",
    )
    return left_join_spread(df, sessions, "session_id", "order_id")


def fact_orders_enriched(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """The published fact: scored orders with session columns and the coupon percent.

    A coupon code listed with two percents duplicates its orders here; the
    fact validation catches exactly that.
    """
    return enrich(scored_orders(inputs, rules), inputs)


def enrich(scored: DataFrame, inputs: RawInputs) -> DataFrame:
    """Scored orders → the published fact columns (session columns and coupon percent added)."""
    df = with_session(scored, inputs)
    df = df.join(cleaning.coupon_lookup(inputs.coupons), "coupon_id", "left")
    return df.select(*FACT_COLUMNS)
