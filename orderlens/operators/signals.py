"""Risk signals of the order fact.

Order-level flags are plain column expressions.  Group statistics (per user,
device, postcode and top category) span the whole input with no time frame:
an order's own and later orders count, so the scores are retrospective.  They
are computed as aggregations joined back to the orders, never as windows over
a key, because a hot key ('unknown' device or postcode, a farm device, a
dominant category) would otherwise land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import UNKNOWN_DAYS, RuleSet
from orderlens.functions.text import strip_text
from orderlens.functions.timecols import days_between
from orderlens.operators.joins import left_join_spread

UNKNOWN = "unknown"


def order_flags(rules: RuleSet) -> dict[str, Column]:
    """Discount, coupon-use and cash-on-delivery flags of one order."""
    return {
        "high_discount_flag": (F.col("discount_pct") >= F.lit(rules.high_discount_pct)).cast("int"),
        "coupon_used_flag": (F.col("coupon_id") != F.lit("none")).cast("int"),
        "cod_flag": F.coalesce(F.col("payment_method").contains("cod").cast("int"), F.lit(0)),
    }


def discount_severity(rules: RuleSet) -> Column:
    """Discount scaled to [0, 1] over ``severity_full_pct``; 0 when the rule set has none."""
    if rules.severity_full_pct is None:
        return F.lit(0.0)
    full = float(rules.severity_full_pct)
    return F.least(F.col("discount_pct"), F.lit(full)) / F.lit(full)


def new_user_columns(rules: RuleSet, order_ts: str = "order_ts", signup_ts: str = "signup_ts") -> dict[str, Column]:
    """Days from signup to order (9999 when unknown) and the two new-user flags."""
    days = F.coalesce(days_between(signup_ts, order_ts), F.lit(UNKNOWN_DAYS).cast("bigint"))
    new = (days <= F.lit(rules.new_user_days)).cast("int")
    return {
        "days_since_signup": days,
        "new_user_flag": new,
        "new_user_plus_coupon": ((new == 1) & (F.col("coupon_used_flag") == 1)).cast("int"),
    }


def user_device(users: DataFrame) -> DataFrame:
    """(user_id, device_id) of cleaned users; device stripped, case kept, 'unknown' when null."""
    return users.select("user_id", F.coalesce(strip_text("device_id"), F.lit(UNKNOWN)).alias("device_id"))


def user_and_device_stats(orders: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user and per-device statistics of the orders.

    ``orders`` needs user_id, coupon_used_flag and refund_flag.  Devices are a
    user attribute, so device statistics are aggregated from one row per user
    (plus one row for orders without a user) rather than from orders: the
    device shuffle moves users, not orders.

    Returns ``(per_user, per_device)``: per_user has user_id, device_id,
    coupon_orders_user, prior_refunds_count, device_orders_count and
    coupon_users_per_device; per_device has device_id, device_orders_count and
    coupon_users_per_device.
    """
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_orders"),
        F.sum("coupon_used_flag").cast("bigint").alias("coupon_orders_user"),
        F.sum("refund_flag").cast("bigint").alias("prior_refunds_count"),
    )
    # Null user_id forms its own group here; it never matches a user and maps to 'unknown'.
    with_device = per_user.join(user_device(users), "user_id", "left").withColumn(
        "device_id", F.coalesce(F.col("device_id"), F.lit(UNKNOWN))
    )
    per_device = with_device.groupBy("device_id").agg(
        F.sum("user_orders").cast("bigint").alias("device_orders_count"),
        F.count(
            F.when(F.col("user_id").isNotNull() & (F.col("coupon_orders_user") > 0), F.col("user_id"))
        ).alias("coupon_users_per_device"),
    )
    per_user_out = with_device.join(per_device, "device_id", "left").select(
        "user_id",
        "device_id",
        F.when(F.col("user_id").isNull(), F.lit(0)).otherwise(F.col("coupon_orders_user")).cast("bigint").alias(
            "coupon_orders_user"
        ),
        F.when(F.col("user_id").isNull(), F.lit(0)).otherwise(F.col("prior_refunds_count")).cast("bigint").alias(
            "prior_refunds_count"
        ),
        "device_orders_count",
        "coupon_users_per_device",
    )
    return per_user_out, per_device


def attach_user_and_device_stats(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add device_id and the per-user and per-device statistics to every order.

    Orders with a user join the per-user table on user_id.  Orders without a
    user are dealt by order and take the 'unknown' device row, a one-row table
    broadcast by an equi-join, so null keys never pile into one shuffle partition.
    """
    per_user, per_device = user_and_device_stats(
        orders.select("user_id", "coupon_used_flag", "refund_flag"), users
    )
    known = per_user.where(F.col("user_id").isNotNull())
    unknown_row = per_device.where(F.col("device_id") == F.lit(UNKNOWN)).select(
        F.col("device_id").alias("_nouser_device"),
        F.col("device_orders_count").alias("_nouser_device_orders"),
        F.col("coupon_users_per_device").alias("_nouser_coupon_users"),
    )
    joined = left_join_spread(orders, known, "user_id", "order_id").withColumn(
        "_nouser_key", F.when(F.col("user_id").isNull(), F.lit(UNKNOWN))
    )
    joined = joined.join(
        F.broadcast(unknown_row), F.col("_nouser_key") == F.col("_nouser_device"), "left"
    )
    return joined.withColumns(
        {
            "device_id": F.coalesce(F.col("device_id"), F.lit(UNKNOWN)),
            "coupon_orders_user": F.coalesce(F.col("coupon_orders_user"), F.lit(0).cast("bigint")),
            "prior_refunds_count": F.coalesce(F.col("prior_refunds_count"), F.lit(0).cast("bigint")),
            "device_orders_count": F.coalesce(
                F.col("device_orders_count"), F.col("_nouser_device_orders"), F.lit(0).cast("bigint")
            ),
            "coupon_users_per_device": F.coalesce(
                F.col("coupon_users_per_device"), F.col("_nouser_coupon_users"), F.lit(0).cast("bigint")
            ),
        }
    ).drop("_nouser_key", "_nouser_device", "_nouser_device_orders", "_nouser_coupon_users")


def pincode_stats(orders: DataFrame) -> DataFrame:
    """Orders and RTO rate per shipping postcode ('unknown' is one postcode)."""
    return orders.groupBy("shipping_pincode").agg(
        F.count(F.lit(1)).alias("pincode_orders_count"),
        (F.sum("rto_flag") / F.count(F.lit(1))).alias("pincode_rto_rate"),
    )


def category_stats(orders: DataFrame, value_col: str = "net_amount") -> DataFrame:
    """Order count, mean and population standard deviation of ``value_col`` per top category."""
    return orders.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("category_orders"),
        F.avg(value_col).alias("category_mean"),
        F.stddev_pop(value_col).alias("category_std"),
    )


def zscore(value_col: str = "net_amount") -> Column:
    """Population z-score within the category; 0 below 5 orders or with zero spread."""
    ok = (F.col("category_orders") >= 5) & (F.col("category_std") > 0)
    return F.when(ok, (F.col(value_col) - F.col("category_mean")) / F.col("category_std")).otherwise(F.lit(0.0))


def threshold_flags(rules: RuleSet) -> dict[str, Column]:
    """Flags and capped scores derived from the group statistics."""
    cap = float(rules.reuse_cap)
    rto_ok = F.col("pincode_rto_rate") >= F.lit(rules.high_rto_rate)
    if rules.high_rto_min_orders > 0:
        rto_ok = rto_ok & (F.col("pincode_orders_count") >= F.lit(rules.high_rto_min_orders))
    return {
        "refund_history_user_flag": (F.col("prior_refunds_count") >= F.lit(rules.refund_history_orders)).cast("int"),
        "device_reuse_score": F.least(F.col("device_orders_count").cast("double"), F.lit(cap)) / F.lit(cap),
        "pincode_reuse_score": F.least(F.col("pincode_orders_count").cast("double"), F.lit(cap)) / F.lit(cap),
        "coupon_repeat_user_flag": (F.col("coupon_orders_user") >= F.lit(rules.coupon_repeat_orders)).cast("int"),
        "coupon_device_reuse_flag": (F.col("coupon_users_per_device") >= F.lit(rules.coupon_device_users)).cast("int"),
        "high_rto_pincode_flag": rto_ok.cast("int"),
        "value_outlier_flag": (F.abs(F.col("net_amount_z")) >= F.lit(rules.outlier_z)).cast("int"),
    }
