"""Where money is lost: by account, device, postcode and coupon, by segment, and between payments and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import coerce_double, round_half_even
from orderlens.functions.text import lower_text
from orderlens.operators.ranking import running_shares
from orderlens.operators.signals import UNKNOWN, user_device
from orderlens.plans.segments import ALL


def order_loss() -> Column:
    """Refunded money, plus the net amount of a cash-on-delivery order that came back."""
    returned = (F.col("cod_flag") == 1) & (F.col("rto_flag") == 1)
    return F.col("refund_amount") + F.when(returned, F.col("net_amount")).otherwise(0.0)


def loss_concentration(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Loss of every account, device, postcode and coupon that causes any, from the greatest down.

    ``orders`` are cleaned orders with cod_flag, rto_flag and refund_amount; ``users`` are cleaned users.
    ``cumulative_share`` tells what share of its type's loss a key and all above it cause.
    """
    measured = orders.select("user_id", "shipping_pincode", "coupon_id", order_loss().alias("loss"))
    totals = [F.sum("orders").cast("bigint").alias("orders"), F.sum("loss").alias("loss")]
    # Orders are summed per account first, so a device's many orders don't meet in one task.
    per_user = measured.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("loss").alias("loss"))
    per_device = per_user.join(user_device(users), "user_id", "left").groupBy(F.coalesce("device_id", F.lit(UNKNOWN)).alias("key")).agg(*totals)
    grouped = {
        "user": per_user.where("user_id IS NOT NULL").select(F.col("user_id").cast("string").alias("key"), "orders", "loss"),
        "device": per_device,
        "pincode": measured.withColumn("orders", F.lit(1)).groupBy(F.col("shipping_pincode").alias("key")).agg(*totals),
        "coupon": measured.withColumn("orders", F.lit(1)).groupBy(F.col("coupon_id").alias("key")).agg(*totals),
    }
    every = None
    for kind, table in grouped.items():
        rows = table.select(F.lit(kind).alias("pattern_type"), F.col("key").alias("pattern_key"), "orders", F.rint(F.col("loss") * 100).cast("bigint").alias("cents"))
        every = rows if every is None else every.union(rows)
    order = [F.col("cents").desc(), F.col("pattern_key").asc()]
    ranked = running_shares(every.where("cents > 0"), "pattern_type", order, "cents", "loss_rank", "cumulative_share")
    return ranked.select("pattern_type", "pattern_key", "orders", (F.col("cents") / 100).alias("loss"), "loss_rank", "cumulative_share")


def segment_deep_dive(scored: DataFrame) -> DataFrame:
    """Orders, mean risk and loss by delivery city, payment method and top category, with every subtotal.

    'ALL' stands for all values of a column.
    """
    names = ["shipping_city", "payment_method", "top_category"]
    cube = scored.select(*names, "risk_score", order_loss().alias("loss")).cube(*names)
    found = cube.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("risk_score").alias("avg_risk"),
        F.sum("loss").alias("loss"),
        *[F.grouping(n).alias(f"_all_{n}") for n in names],
    )
    labels = [F.when(F.col(f"_all_{n}") == 1, F.lit(ALL)).otherwise(F.col(n)).alias(n) for n in names]
    return found.select(*labels, "orders", "avg_risk", "loss", (F.col("loss") / F.col("orders")).alias("loss_per_order"))


def payment_refund_reconciliation(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Money paid and refunded per order, and whether the two fit together.

    ``orders`` are cleaned orders; ``payments`` and ``refunds`` are raw, and copies of a row count once.
    Orders that only a payment or refund names are listed too, as unknown.
    """
    success = F.coalesce(lower_text("status").contains("success"), F.lit(False))
    paid = (
        payments.dropDuplicates(["payment_id"])
        .groupBy("order_id")
        .agg(F.sum(F.when(success, coerce_double("amount", 0.0))).alias("paid"), F.count_if(success).alias("charges"))
    )
    stands = F.coalesce(lower_text("refund_status") != "rejected", F.lit(True))
    refunded = (
        refunds.dropDuplicates(["refund_id"])
        .groupBy("order_id")
        .agg(F.sum(F.when(stands, coerce_double("refund_amount", 0.0))).alias("refunded"))
    )
    known = orders.select("order_id", "net_amount", lower_text("order_status").alias("order_status"), F.lit(True).alias("known_order"))
    money = lambda name: round_half_even(F.coalesce(name, F.lit(0.0)), 2).alias(name)
    joined = known.join(paid, "order_id", "full").join(refunded, "order_id", "full")
    sums = joined.select("order_id", F.coalesce("known_order", F.lit(False)).alias("known_order"), "net_amount", "order_status", "charges", money("paid"), money("refunded"))
    cancelled = F.coalesce(F.col("order_status") == "cancelled", F.lit(False))
    return sums.select(
        "order_id", "known_order", "net_amount", "paid", "refunded",
        (F.coalesce("charges", F.lit(0)) > 1).alias("charged_twice"),
        (F.col("refunded") > F.col("paid")).alias("over_refunded"),
        (cancelled & (F.col("paid") > F.col("refunded"))).alias("cancelled_unrefunded"),
    )
