"""Connected components of a user-device graph: rings of accounts sharing devices.

Labels propagate with plain joins and aggregations: each device takes the
smallest label of its users, each user the smallest label of its devices,
and a pointer-jumping step lets a user adopt the label of its label, which
cuts the rounds on long chains from linear to roughly logarithmic.  Every
round is checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor only repeats the current round.  Devices linked to more
than ``max_users`` accounts are shared infrastructure and are dropped before
propagation, which also bounds the size of any per-device group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_text
from orderlens.session import checkpoint_root


def user_device_links(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (user_id, device_id) links from accounts and sessions; null or 'unknown' devices excluded."""
    def links(df: DataFrame) -> DataFrame:
        return df.select("user_id", strip_text("device_id").alias("device_id")).where(
            F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & (F.col("device_id") != "unknown")
        )

    return links(users).unionByName(links(sessions)).distinct()


def drop_shared_devices(links: DataFrame, max_users: int) -> DataFrame:
    """Remove devices linked to more than ``max_users`` distinct users."""
    keep = links.groupBy("device_id").agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") <= max_users)
    return links.join(keep.select("device_id"), "device_id", "left_semi")


def connected_components(links: DataFrame) -> DataFrame:
    """(user_id, component) where component is the smallest user_id reachable through shared devices."""
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.checkpoint(eager=True)
    labels = links.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint(eager=True)
    while True:
        device_label = links.join(labels, "user_id").groupBy("device_id").agg(F.min("label").alias("label"))
        hooked = links.join(device_label, "device_id").groupBy("user_id").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("user_id").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "user_id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        new_labels = jumped.checkpoint(eager=True)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), "user_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def device_user_rings(users: DataFrame, sessions: DataFrame, max_users: int = 100) -> DataFrame:
    """One row per linked user: ring_id (smallest user_id in the ring) and ring_size."""
    links = drop_shared_devices(user_device_links(users, sessions), max_users)
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return comp.join(sizes, "component").select(
        "user_id", F.col("component").alias("ring_id"), F.col("ring_size").cast("bigint")
    )


def ring_risk_rollup(rings: DataFrame, scored: DataFrame, min_size: int = 2) -> DataFrame:
    """Orders, coupon orders, refunds, returns and risk per ring of at least ``min_size`` users."""
    multi = rings.where(F.col("ring_size") >= min_size)
    per_ring = (
        scored.join(multi.select("user_id", "ring_id"), "user_id")
        .groupBy("ring_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("coupon_used_flag").cast("bigint").alias("coupon_orders"),
            F.sum("refund_amount").alias("refund_amount"),
            F.sum("rto_flag").cast("bigint").alias("rto"),
            F.avg("risk_score").alias("avg_risk"),
            F.count_if(F.col("risk_band") == "High").alias("high_orders"),
        )
    )
    ring_ids = multi.select("ring_id", "ring_size").distinct()
    j = ring_ids.join(per_ring, "ring_id", "left")
    return j.select(
        "ring_id",
        "ring_size",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("coupon_orders"), F.lit(0)).cast("bigint").alias("coupon_orders"),
        F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("refund_amount"),
        F.coalesce(F.col("rto"), F.lit(0)).cast("bigint").alias("rto"),
        "avg_risk",
        F.coalesce(F.col("high_orders"), F.lit(0)).cast("bigint").alias("high_orders"),
    )
