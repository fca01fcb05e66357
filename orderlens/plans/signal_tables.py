"""Per-order signal tables, each built from only the inputs it needs.

These publish one signal family at order grain (one row per cleaned order)
for analysts and for checking the score's ingredients.  They share operators
with the full fact, so the values are identical to the fact's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.config import RuleSet
from orderlens.operators import cleaning, rollups, signals
from orderlens.plans import fact as fact_plan
from orderlens.sources.tables import RawInputs


def _orders(inputs: RawInputs, rules: RuleSet, parts: tuple[str, ...] = ()) -> DataFrame:
    df = fact_plan.orders_with_rollups(inputs, parts) if parts else cleaning.clean_orders(inputs.orders)
    return df.withColumns(signals.order_flags(rules))


def order_discount_signals(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    return _orders(inputs, rules).select(
        "order_id", "discount_pct", "high_discount_flag", "coupon_used_flag", "cod_flag"
    )


def new_user_signals(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    users = cleaning.clean_users(inputs.users).select("user_id", "signup_ts")
    df = _orders(inputs, rules).join(users, "user_id", "left").withColumns(signals.new_user_columns(rules))
    return df.select("order_id", "days_since_signup", "new_user_flag", "new_user_plus_coupon")


def _user_device(inputs: RawInputs, rules: RuleSet, parts: tuple[str, ...] = ()) -> DataFrame:
    df = _orders(inputs, rules, parts)
    if "refund_flag" not in df.columns:
        df = df.withColumn("refund_flag", F.lit(0))
    return signals.attach_user_and_device_stats(df, cleaning.clean_users(inputs.users))


def user_coupon_repeat(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _user_device(inputs, rules)
    return df.select(
        "order_id", "user_id", "coupon_orders_user",
        (F.col("coupon_orders_user") >= rules.coupon_repeat_orders).cast("int").alias("coupon_repeat_user_flag"),
    )


def device_coupon_reuse(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _user_device(inputs, rules)
    return df.select(
        "order_id", "device_id", "coupon_users_per_device",
        (F.col("coupon_users_per_device") >= rules.coupon_device_users).cast("int").alias("coupon_device_reuse_flag"),
    )


def device_reuse_signal(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _user_device(inputs, rules)
    cap = float(rules.reuse_cap)
    return df.select(
        "order_id", "device_id", "device_orders_count",
        (F.least(F.col("device_orders_count").cast("double"), F.lit(cap)) / F.lit(cap)).alias("device_reuse_score"),
    )


def refund_history_signal(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _user_device(inputs, rules, ("refunds",))
    return df.select(
        "order_id", "prior_refunds_count",
        (F.col("prior_refunds_count") >= rules.refund_history_orders).cast("int").alias("refund_history_user_flag"),
    )


def pincode_rto_signal(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _orders(inputs, rules, ("shipments",))
    df = df.join(signals.pincode_stats(df), "shipping_pincode", "left")
    flag = F.col("pincode_rto_rate") >= F.lit(rules.high_rto_rate)
    if rules.high_rto_min_orders > 0:
        flag = flag & (F.col("pincode_orders_count") >= rules.high_rto_min_orders)
    return df.select("order_id", "shipping_pincode", "pincode_rto_rate", flag.cast("int").alias("high_rto_pincode_flag"))


def pincode_reuse_signal(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = cleaning.clean_orders(inputs.orders)
    counts = df.groupBy("shipping_pincode").agg(F.count(F.lit(1)).alias("pincode_orders_count"))
    cap = float(rules.reuse_cap)
    return df.join(counts, "shipping_pincode", "left").select(
        "order_id", "pincode_orders_count",
        (F.least(F.col("pincode_orders_count").cast("double"), F.lit(cap)) / F.lit(cap)).alias("pincode_reuse_score"),
    )


def _category_orders(inputs: RawInputs) -> DataFrame:
    return fact_plan.orders_with_rollups(inputs, ("top_category",))


def net_amount_outliers(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    df = _category_orders(inputs)
    df = df.join(signals.category_stats(df), "top_category", "left").withColumn("net_amount_z", signals.zscore())
    return df.select(
        "order_id", "top_category", "net_amount_z",
        (F.abs(F.col("net_amount_z")) >= rules.outlier_z).cast("int").alias("value_outlier_flag"),
    )


def category_amount_stats(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """Orders, mean and population spread of net amount per top category, with outlier counts."""
    df = _category_orders(inputs)
    stats = signals.category_stats(df)
    z = df.join(stats, "top_category", "left").withColumn("net_amount_z", signals.zscore())
    outliers = z.groupBy("top_category").agg(
        F.count_if(F.abs(F.col("net_amount_z")) >= rules.outlier_z).alias("outliers")
    )
    return stats.join(outliers, "top_category", "left").select(
        "top_category",
        F.col("category_orders").alias("orders"),
        F.col("category_mean").alias("mean_net_amount"),
        F.col("category_std").alias("std_net_amount"),
        ((F.col("category_orders") >= 5) & (F.col("category_std") > 0)).alias("scored"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def item_rollup(inputs: RawInputs) -> DataFrame:
    return rollups.item_rollup(fact_plan.order_lines(inputs)).select(
        "order_id", F.col("item_count").cast("bigint"), "total_qty"
    )


def top_category(inputs: RawInputs) -> DataFrame:
    return rollups.top_category(fact_plan.order_lines(inputs))
