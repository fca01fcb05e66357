"""Loss prevented by controls: control against treatment arms, or before against after a launch.

Arms are assigned per account by a salted hash of ``user_id`` (stable across
runs and independent of partitioning); orders without an account form their
own 'unassigned' group and are excluded from the comparison.  Alternatively
``launch_ts`` splits orders into a 'before' (control) and 'after'
(treatment) period.  Loss is refunded amount; returns count as an
operational loss indicator.  The 'difference' row states how much lower the
treatment's loss per order is than the control's, and the implied prevented
loss over the treatment's orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import safe_rate


def assign_arm(treatment_share: float = 0.5, salt: int = 17, launch_ts: datetime | None = None) -> F.Column:
    if launch_ts is not None:
        return (
            F.when(F.col("order_ts").isNull(), F.lit("unassigned"))
            .when(F.col("order_ts") >= F.lit(launch_ts).cast("timestamp_ntz"), F.lit("treatment"))
            .otherwise(F.lit("control"))
        )
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col("user_id")), F.lit(10_000))
    return (
        F.when(F.col("user_id").isNull(), F.lit("unassigned"))
        .when(bucket < F.lit(int(treatment_share * 10_000)), F.lit("treatment"))
        .otherwise(F.lit("control"))
    )


def control_treatment_loss(orders: DataFrame, treatment_share: float = 0.5, salt: int = 17,
                           launch_ts: datetime | None = None) -> DataFrame:
    """Per arm: orders, refunded orders, refund loss, returns, loss per order; plus a difference row.

    ``orders`` are cleaned orders carrying ``refund_flag``, ``refund_amount`` and ``rto_flag``.
    """
    arms = orders.withColumn("arm", assign_arm(treatment_share, salt, launch_ts)).groupBy("arm").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("refund_flag").cast("bigint").alias("refunded_orders"),
        F.sum("refund_amount").alias("refund_loss"),
        F.sum("rto_flag").cast("bigint").alias("rto_orders"),
    )
    arms = arms.withColumns(
        {
            "loss_per_order": safe_rate("refund_loss", "orders"),
            "refund_rate": safe_rate("refunded_orders", "orders"),
            "rto_rate": safe_rate("rto_orders", "orders"),
            "prevented_loss": F.lit(None).cast("double"),
        }
    )

    def arm(name: str, col: str) -> F.Column:
        return F.max(F.when(F.col("arm") == name, F.col(col)))

    def gap(col: str) -> F.Column:
        return arm("control", col) - arm("treatment", col)

    diff = arms.agg(
        F.lit("difference").alias("arm"),
        arm("treatment", "orders").alias("orders"),
        gap("refunded_orders").alias("refunded_orders"),
        gap("refund_loss").alias("refund_loss"),
        gap("rto_orders").alias("rto_orders"),
        gap("loss_per_order").alias("loss_per_order"),
        gap("refund_rate").alias("refund_rate"),
        gap("rto_rate").alias("rto_rate"),
        (gap("loss_per_order") * arm("treatment", "orders")).alias("prevented_loss"),
    )
    return arms.unionByName(diff)


def experiment_arms(users: DataFrame, rings: DataFrame, salt: int = 17) -> DataFrame:
    """The arm of every account for a trial of a control; accounts that share devices get the same one.

    The arm follows from the ring's id alone, so it stays as other accounts come and go. ``users`` are
    cleaned users, ``rings`` the result of ``device_user_rings``; a user without ring is one of their own.
    """
    placed = users.select("user_id").join(rings.select("user_id", "ring_id"), "user_id", "left")
    placed = placed.withColumn("ring_id", F.coalesce("ring_id", "user_id"))
    half = F.pmod(F.xxhash64(F.lit(salt), F.col("ring_id")), F.lit(2)) == 0
    return placed.withColumn("arm", F.when(half, "treatment").otherwise("control"))


#: The orders that each planned control is for, by their signals at order time.
TRIALS = {
    "COUPON_RESTRICTION": "coupon_used_flag = 1 AND coupon_device_reuse_flag = 1",
    "NEW_USER_OTP": "new_user_plus_coupon = 1",
    "COD_CONFIRMATION": "cod_flag = 1 AND high_rto_pincode_flag = 1",
    "MANUAL_REVIEW": "risk_band = 'High'",
}
TRIAL_SIGNALS = ("coupon_used_flag", "coupon_device_reuse_flag", "new_user_plus_coupon", "cod_flag", "high_rto_pincode_flag")
#: Four times (1.96 + 0.84) squared: both arms together, 5% significance, 80% power. Then the drop to be shown.
POWER_FACTOR = 31.4
EXPECTED_DROP = 0.1


def trial_sample_size(orders: DataFrame, arms: DataFrame) -> DataFrame:
    """Per planned control, the rings and weeks that a trial needs to show a tenth fewer bad orders.

    ``orders`` are the order-time fact, whose first and last time give the weeks that they cover; ``arms`` is the
    result of ``experiment_arms``. Accounts of a ring share an arm, so the spread is measured between rings, not orders.
    """
    covered = orders.agg(F.timestamp_diff("MICROSECOND", F.min("order_ts"), F.max("order_ts")).alias("us")).first()["us"]
    weeks = (covered or 0) / (7 * 86_400_000_000)
    targets = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in TRIALS.items()]))
    meant = orders.where("user_id IS NOT NULL").select("user_id", "bad", targets.alias("controls")).where(F.size("controls") > 0)
    placed = meant.join(arms.select("user_id", "ring_id"), "user_id")
    per_ring = placed.select("ring_id", "bad", F.explode("controls").alias("control")).groupBy("control", "ring_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("b")
    )
    sums = per_ring.groupBy("control").agg(
        F.sum("n").alias("orders"), F.count(F.lit(1)).alias("rings"), F.sum("b").alias("bad"),
        *[F.sum(F.col(x).cast("double") * F.col(y)).alias(x + y) for x, y in ("bb", "bn", "nn")],
    )
    every = orders.sparkSession.createDataFrame([(name,) for name in TRIALS], "control string")
    p = F.col("bad_rate")
    # The sum of (b - p n) squared over rings.
    spread = (F.col("bb") - 2 * p * F.col("bn") + p * p * F.col("nn")) / (F.col("rings") - 1)
    shown = EXPECTED_DROP * p * F.col("orders") / F.col("rings")
    found = every.join(sums, "control", "left").fillna(0, ["orders", "rings", "bad"])
    found = found.withColumn("bad_rate", F.when(F.col("orders") > 0, F.col("bad") / F.col("orders")))
    found = found.withColumn("rings_needed", F.when((F.col("rings") > 1) & (p > 0), POWER_FACTOR * spread / (shown * shown)))
    found = found.withColumn("weeks_needed", F.col("rings_needed") / F.col("rings") * F.lit(weeks))
    drop = EXPECTED_DROP * F.sqrt(F.col("weeks_needed") / 4)
    return found.select("control", "orders", "rings", "bad_rate", "rings_needed", "weeks_needed", drop.alias("drop_shown_in_4_weeks"))
