"""Combinations of order attributes that go bad more often than any part of them explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import lower_text
from orderlens.plans.losses import order_loss
from orderlens.plans.segments import ALL
from orderlens.session import stored

ATTRIBUTES = ("coupon_id", "shipping_pincode", "payment_method", "channel", "device_type", "top_category")
#: A combination needs this many orders, and one in this many of all orders.
LEAST_ORDERS = 20
ONE_IN = 1000
#: Standard deviations by which bad orders must exceed what the riskiest part would give.
DEVIATIONS = 2.58


def frequent_combinations(orders: DataFrame, least: int) -> DataFrame:
    """Orders, bad orders and loss of every combination of attribute values that at least ``least`` orders share.

    A combination is no more frequent than its rarest value. Rare values are therefore merged first, which leaves
    few groups for the cube however many postcodes there are.
    """
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("v")
    # At most ONE_IN values of each attribute come to the driver.
    common = orders.select(values).groupBy("v").count().where(F.col("count") >= least).select("v.*").collect()
    kept = {a: [r["value"] for r in common if r["attribute"] == a] for a in ATTRIBUTES}
    merged = orders.select(*[F.when(F.col(a).isin(kept[a]), F.col(a)).alias(a) for a in ATTRIBUTES], "bad", "loss")
    groups = merged.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("orders"), F.count_if("bad").alias("bad_orders"), F.sum("loss").alias("loss"))
    cube = groups.cube(*ATTRIBUTES).agg(
        *[F.sum(c).alias(c) for c in ("orders", "bad_orders", "loss")], *[F.grouping(a).alias(f"_all_{a}") for a in ATTRIBUTES]
    )
    labels = [F.when(F.col(f"_all_{a}") == 1, ALL).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES]
    found = cube.where(F.col("orders") >= least).select(*labels, "orders", "bad_orders", "loss")
    return found.dropna(subset=list(ATTRIBUTES)).withColumn("bad_rate", F.col("bad_orders") / F.col("orders"))


def risky_attribute_combinations(orders: DataFrame) -> DataFrame:
    """Combinations of one to six attribute values whose bad orders clearly exceed the rate of each of their parts.

    ``orders`` are cleaned orders with top_category, channel, device_type, cod_flag, rto_flag, refund_flag and
    refund_amount. A part leaves out one value; 'ALL' stands for a value left out. Missing sessions are 'unknown'.
    """
    lost_return = (F.col("cod_flag") == 1) & (F.col("rto_flag") == 1)
    measured = orders.select(
        *[F.coalesce(lower_text(a), F.lit("unknown")).alias(a) for a in ATTRIBUTES],
        ((F.col("refund_flag") == 1) | lost_return).alias("bad"), order_loss().alias("loss"),
    )
    measured = stored(measured, "order-attributes")
    total = measured.agg(F.count(F.lit(1)).alias("orders"), F.count_if("bad").alias("bad")).first()
    least = max(LEAST_ORDERS, -(-total["orders"] // ONE_IN))
    # An order has 64 combinations, so at most 64 * ONE_IN are frequent: few enough to broadcast at any size.
    found = stored(frequent_combinations(measured, least), "order-combinations")
    without = lambda left_out: F.struct(*[F.lit(ALL).alias(a) if a == left_out else F.col(a) for a in ATTRIBUTES])
    parts = F.array_compact(F.array(*[F.when(F.col(a) != ALL, without(a)) for a in ATTRIBUTES]))
    rates = found.select(F.struct(*ATTRIBUTES).alias("part"), F.col("bad_rate").alias("part_rate"))
    riskiest = (
        found.select(*ATTRIBUTES, F.explode(parts).alias("part")).join(F.broadcast(rates), "part")
        .groupBy(*ATTRIBUTES).agg(F.max("part_rate").alias("part_rate"))
    )
    usual = F.col("orders") * F.col("part_rate")
    risky = found.join(riskiest, list(ATTRIBUTES)).where(F.col("bad_orders") - usual > DEVIATIONS * F.sqrt(usual))
    lift = F.col("bad_rate") / F.lit(total["bad"] / total["orders"] if total["bad"] else None)
    return risky.select(*ATTRIBUTES, "orders", "bad_orders", "loss", "bad_rate", lift.cast("double").alias("lift"))
