"""Refunds still to come: what recent order weeks will have refunded in the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import coerce_double
from orderlens.functions.timecols import week_start


def refund_forecast_weekly(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order week: refunds so far, and those expected from how earlier weeks went on at the same age.

    ``orders`` are cleaned orders, ``refunds`` raw ones, whose repeated rows count. The week of the latest order is
    incomplete and left out, with all refunds from then on. Refunds dated before their order count at age 0.
    Orders are summed by week before any sort, so the windows see a row per week.
    """
    dated = orders.where("order_ts IS NOT NULL").select("order_id", "net_amount", week_start("order_ts").alias("week_start"))
    last = dated.agg(F.date_sub(F.max("week_start"), 7).alias("last_week"))
    known = dated.join(F.broadcast(last), F.col("week_start") <= F.col("last_week"))
    weeks = known.groupBy("week_start", "last_week").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("order_value"))
    paid = refunds.select("order_id", week_start("refund_ts").alias("refund_week"), coerce_double("refund_amount", 0.0).alias("amount"))
    late = F.greatest(F.lit(0), F.floor(F.datediff("refund_week", "week_start") / 7)).cast("int")
    aged = known.join(paid, "order_id").where("refund_week <= last_week").groupBy("week_start", late.alias("age")).agg(F.sum("amount").alias("refunded"))

    age = F.floor(F.datediff("last_week", "week_start") / 7).cast("int").alias("age")
    weeks = weeks.select("week_start", "orders", "order_value", age)
    by_age = aged.groupBy("age").agg(F.sum("refunded").alias("refunds_at_age")).join(weeks.select("age", "order_value"), "age", "full")
    older = Window.orderBy(F.col("age").desc())
    # Order weeks at least as old as an age have had the time for refunds of that age.
    reached = F.coalesce(F.sum("order_value").over(older), F.lit(0.0))
    rates = by_age.withColumn("rate", F.when(reached != 0, F.coalesce("refunds_at_age", F.lit(0.0)) / reached).otherwise(0.0))
    further = F.coalesce(F.sum("rate").over(older.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rates = rates.select("age", further.alias("further_rate"))

    so_far = aged.groupBy("week_start").agg(F.sum("refunded").alias("refunded"))
    found = weeks.join(so_far, "week_start", "left").join(rates, "age").fillna(0.0, ["refunded"])
    found = found.withColumn("expected_further", F.col("order_value") * F.col("further_rate"))
    final = F.when(F.col("order_value") != 0, (F.col("refunded") + F.col("expected_further")) / F.col("order_value"))
    return found.select("week_start", "orders", "order_value", "refunded", "expected_further", final.alias("expected_refund_rate"))
