"""How well the score would have worked at order time, for choosing the cutoff at which orders are held.

The scored fact looks at the whole period.  Here every order is scored from what was known when it was
placed: itself, orders placed strictly earlier, and their refunds and returns dated strictly earlier.

Everything that a statistic counts is an event with a key, a time and amounts.  An order's statistic is the sum
over earlier events of its key: whole hours are summed first and then accumulated, so a task sorts one hour of
a hot key and never the whole key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import config
from orderlens.config import RuleSet
from orderlens.functions.numeric import coerce_double
from orderlens.functions.text import lower_text
from orderlens.operators import cleaning, scoring, signals
from orderlens.operators.joins import left_join_spread
from orderlens.plans.fact import orders_with_rollups
from orderlens.session import stored
from orderlens.sources.tables import RawInputs

EARLIER = "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"


def sums_before(orders: DataFrame, key: str, events: list[DataFrame], names: tuple[str, ...]) -> DataFrame:
    """Per order, the sums of ``names`` over the events of its ``key`` dated before ``order_ts``.

    ``events`` have the key, ``at`` and some of ``names``; orders without a key get no row.
    """
    none = [F.lit(0.0).alias(n) for n in names]
    asked = orders.select("order_id", key, F.col("order_ts").alias("at"), *none)
    told = [
        e.select(F.lit(None).cast("bigint").alias("order_id"), key, "at",
                 *[(F.col(n).cast("double") if n in e.columns else F.lit(0.0)).alias(n) for n in names])
        for e in events
    ]
    rows = reduce(DataFrame.union, told, asked).where(F.col(key).isNotNull()).withColumn("hour", F.date_trunc("hour", "at"))
    past = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "hour").agg(*[F.sum(n).alias(n) for n in names])
    hours = hours.select(key, "hour", *[F.coalesce(F.sum(n).over(past), F.lit(0.0)).alias(f"past_{n}") for n in names])
    within = [F.expr(f"coalesce(sum({n}) OVER (PARTITION BY {key}, hour ORDER BY at {EARLIER}), 0D)").alias(n) for n in names]
    found = rows.select("order_id", key, "hour", *within).where(F.col("order_id").isNotNull()).join(hours, [key, "hour"])
    return found.select("order_id", *[(F.col(n) + F.col(f"past_{n}")).alias(n) for n in names])


def refund_changes(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """When orders became refunded (+1) or, by a reversal, no longer were (-1), at the earliest when placed."""
    dated = orders.select("order_id", "user_id", "order_ts").join(refunds.where("refund_ts IS NOT NULL"), "order_id")
    steps = dated.groupBy("order_id", "user_id", F.greatest("order_ts", "refund_ts").alias("at")).agg(
        F.sum(coerce_double("refund_amount", 0.0)).alias("amount")
    )
    in_order = Window.partitionBy("order_id").orderBy("at")
    steps = steps.withColumn("refunded", (F.sum("amount").over(in_order) > 0).cast("int"))
    return steps.withColumn("refunded", F.col("refunded") - F.lag("refunded", 1, 0).over(in_order)).where("refunded != 0")


def order_time_fact(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """Every dated order with its signals, score, band and reasons at order time, whether it turned out bad, and its loss."""
    users = cleaning.clean_users(inputs.users)
    account = users.select("user_id", "signup_ts").join(signals.user_device(users), "user_id")
    orders = orders_with_rollups(inputs).where("order_ts IS NOT NULL").withColumns(signals.order_flags(rules))
    orders = left_join_spread(orders, account, "user_id", "order_id").fillna(signals.UNKNOWN, ["device_id"])
    orders = orders.withColumns(
        {**signals.new_user_columns(rules), "discount_severity_score": signals.discount_severity(rules)}
    )
    # What was already known of the order itself: refunds and returns dated before it.
    ids = orders.select("order_id", "order_ts")
    own_refunds = inputs.refunds.join(ids, "order_id").where("refund_ts < order_ts").groupBy("order_id").agg(
        (F.sum(coerce_double("refund_amount", 0.0)) > 0).cast("int").alias("own_refunded")
    )
    returns = inputs.shipments.where(lower_text("status").contains("rto")).groupBy("order_id").agg(
        F.min("shipment_ts").alias("returned_at")
    )
    orders = stored(orders.join(own_refunds, "order_id", "left").join(returns, "order_id", "left"), "order-time-base")

    placed = orders.withColumn("at", F.col("order_ts")).withColumn("orders", F.lit(1))
    coupon_orders = placed.where("coupon_used_flag = 1")
    first_coupon = coupon_orders.where("user_id IS NOT NULL").groupBy("user_id", "device_id").agg(F.min("at").alias("at"))
    returned = orders.where("returned_at IS NOT NULL").withColumn("at", F.greatest("order_ts", "returned_at"))
    amounts = placed.withColumns({"total": F.col("net_amount"), "squares": F.col("net_amount") * F.col("net_amount")})
    known = [
        sums_before(orders, "user_id", [coupon_orders.withColumn("coupons", F.lit(1)),
                                        refund_changes(orders, inputs.refunds)], ("coupons", "refunded")),
        sums_before(orders, "device_id", [placed.select("device_id", "at", F.lit(1).alias("device_orders")),
                                          first_coupon.withColumn("coupon_users", F.lit(1))],
                    ("device_orders", "coupon_users")),
        sums_before(orders, "shipping_pincode", [placed.select("shipping_pincode", "at", F.lit(1).alias("pin_orders")),
                                                 returned.withColumn("pin_returns", F.lit(1))],
                    ("pin_orders", "pin_returns")),
        sums_before(orders, "top_category", [amounts], ("orders", "total", "squares")),
    ]
    df = reduce(lambda left, right: left.join(right, "order_id", "left"), known, orders)
    first = first_coupon.select("user_id", F.col("at").alias("first_coupon_ts"))
    df = left_join_spread(df, first, "user_id", "order_id")

    has_user, coupon = F.col("user_id").isNotNull().cast("int"), F.col("coupon_used_flag")
    n, total = F.col("orders") + 1, F.col("total") + F.col("net_amount")
    squares = F.col("squares") + F.col("net_amount") * F.col("net_amount")
    variance = squares / n - (total / n) * (total / n)
    # Below this share of the mean square, a variance is only rounding of equal amounts.
    spread = F.when(variance > squares / n * 1e-12, F.sqrt(variance)).otherwise(0.0)
    df = df.withColumns(
        {
            "coupon_orders_user": has_user * (F.coalesce("coupons", F.lit(0.0)) + coupon),
            "prior_refunds_count": has_user * (F.coalesce("refunded", F.lit(0.0)) + F.coalesce("own_refunded", F.lit(0))),
            "device_orders_count": F.col("device_orders") + 1,
            "coupon_users_per_device": F.col("coupon_users")
            + F.when((coupon == 1) & (F.col("first_coupon_ts") == F.col("order_ts")), 1).otherwise(0),
            "pincode_orders_count": F.col("pin_orders") + 1,
            "pincode_rto_rate": (F.col("pin_returns") + F.coalesce((F.col("returned_at") < F.col("order_ts")).cast("int"), F.lit(0)))
            / (F.col("pin_orders") + 1),
            "category_orders": n,
            "category_mean": total / n,
            "category_std": spread,
        }
    ).withColumn("net_amount_z", signals.zscore())
    scored = scoring.add_score(df.withColumns(signals.threshold_flags(rules)), rules)
    lost_return = (F.col("cod_flag") == 1) & (F.col("rto_flag") == 1)
    return scored.withColumns(
        {
            "bad": (F.col("refund_flag") == 1) | lost_return,
            "loss": F.col("refund_amount") + F.when(lost_return, F.col("net_amount")).otherwise(0.0),
        }
    )


def order_time_scores(inputs: RawInputs, rules: RuleSet = config.APPLIED_RULES) -> DataFrame:
    """The score, band, reasons and outcome columns of ``order_time_fact``."""
    return order_time_fact(inputs, rules).select(
        "order_id", "order_ts", "risk_score", "risk_band", "reason_1", "reason_2", "reason_3", "bad", "loss"
    )


def cutoff_table(scores: DataFrame) -> DataFrame:
    """For each cutoff from 0 to 100: orders scoring at least that, the good ones among them, and the loss caught."""
    by_score = scores.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("bad")).alias("good"), F.sum("loss").alias("loss")
    )
    reached = by_score.withColumn("cutoff", F.explode(F.sequence(F.lit(0), "risk_score"))).groupBy("cutoff").agg(
        F.sum("n").alias("flagged_orders"), F.sum("good").alias("flagged_good_orders"), F.sum("loss").alias("caught_loss")
    )
    cutoffs = scores.sparkSession.range(101).select(F.col("id").cast("int").alias("cutoff"))
    return cutoffs.join(reached, "cutoff", "left").fillna(0)
