"""Risk and loss by channel, device type and new versus returning buyers, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import lower_text

ALL = "ALL"


def segment_risk_cube(scored_with_session: DataFrame) -> DataFrame:
    """A CUBE over (channel, device_type, user_type); 'ALL' marks a rolled-up dimension.

    Channel and device type come from the converting session, stripped and
    lowercased, 'unknown' when missing.  Spark expands the cube into one
    partial aggregation per grouping set before the shuffle, so the cost is
    one pass over the orders.
    """
    dims = scored_with_session.select(
        F.coalesce(lower_text("channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(lower_text("device_type"), F.lit("unknown")).alias("device_type"),
        F.when(F.col("new_user_flag") == 1, F.lit("new")).otherwise(F.lit("returning")).alias("user_type"),
        "risk_score", "refund_amount", "rto_flag", "risk_band",
    )
    cube = dims.cube("channel", "device_type", "user_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("risk_score").alias("avg_risk"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("rto_flag").cast("bigint").alias("rto"),
        F.count_if(F.col("risk_band") == "High").alias("high_orders"),
        F.grouping("channel").alias("_g_channel"),
        F.grouping("device_type").alias("_g_device_type"),
        F.grouping("user_type").alias("_g_user_type"),
    )
    return cube.select(
        *[
            F.when(F.col(f"_g_{d}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d)
            for d in ("channel", "device_type", "user_type")
        ],
        "orders", "avg_risk", "refund_amount", "rto", "high_orders",
    )
