"""Cleaned views of the raw inputs: orders, users, sessions and the coupon lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import lower_text, strip_sql
from orderlens.operators.dedup import keep_latest

CLEAN_ORDER_COLUMNS = (
    "order_id", "user_id", "session_id", "order_ts", "gross_amount", "discount_amount", "net_amount",
    "discount_pct", "payment_method", "coupon_id", "shipping_city", "shipping_pincode", "order_status",
)


def _num_sql(col: str, default: str) -> str:
    v = f"try_cast(`{col}` AS double)"
    return f"coalesce(nanvl({v}, {default}), {default})"


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Row-level cleaning of orders, no deduplication.

    Payment method and city are lowercased ('unknown' for null); the coupon
    code is lowercased ('none' for null, a blank code stays ''); the postcode
    keeps its case ('unknown' for null); amounts that are null or NaN become 0
    and ``discount_pct`` is derived from them (0 when gross is 0, floored at
    0, no upper cap).
    """
    gross, disc = _num_sql("gross_amount", "0D"), _num_sql("discount_amount", "0D")
    extra = [f"`{c}`" for c in ("created_at", "_src_file", "_src_row") if c in orders.columns]
    return orders.selectExpr(
        "order_id",
        "user_id",
        "session_id",
        "order_ts",
        f"{gross} AS gross_amount",
        f"{disc} AS discount_amount",
        f"{_num_sql('net_amount', '0D')} AS net_amount",
        f"greatest(CASE WHEN {gross} = 0D THEN 0D ELSE {disc} / {gross} * 100D END, 0D) AS discount_pct",
        f"coalesce(lower({strip_sql('payment_method')}), 'unknown') AS payment_method",
        f"coalesce(lower({strip_sql('coupon_id')}), 'none') AS coupon_id",
        f"coalesce(lower({strip_sql('shipping_city')}), 'unknown') AS shipping_city",
        f"coalesce({strip_sql('shipping_pincode')}, 'unknown') AS shipping_pincode",
        f"{strip_sql('order_status')} AS order_status",
        *extra,
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Latest version of each order (null ``order_ts`` latest, then table order), cleaned, with every column."""
    return keep_latest(normalize_orders(orders), ["order_id"], "order_ts").drop("_src_file", "_src_row")


def clean_orders(orders: DataFrame) -> DataFrame:
    """The columns of ``latest_orders`` that scoring needs."""
    return latest_orders(orders).select(*CLEAN_ORDER_COLUMNS)


def latest_users(users: DataFrame) -> DataFrame:
    """Latest version of each account by ``signup_ts`` (null latest, then table order), with every column."""
    return keep_latest(users, ["user_id"], "signup_ts").drop("_src_file", "_src_row")


def clean_users(users: DataFrame) -> DataFrame:
    """The columns of ``latest_users`` that scoring needs."""
    return latest_users(users).select("user_id", "signup_ts", "home_city", "home_pincode", "device_id")


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """Latest version of each session by ``session_ts`` (null latest, then table order), with every column."""
    return keep_latest(sessions, ["session_id"], "session_ts").drop("_src_file", "_src_row")


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """``latest_sessions`` without the landing path."""
    return latest_sessions(sessions).select("session_id", "user_id", "session_ts", "device_id", "device_type", "channel", "ingested_at")


def coupon_lookup(coupons: DataFrame) -> DataFrame:
    """Distinct (normalised code, percent) pairs; a code with two percents keeps both."""
    pct = F.col("discount_pct").try_cast("double") if "discount_pct" in coupons.columns else F.lit(None)
    return coupons.select(
        F.coalesce(lower_text("coupon_id"), F.lit("none")).alias("coupon_id"),
        pct.cast("double").alias("coupon_discount_pct"),
    ).distinct()
