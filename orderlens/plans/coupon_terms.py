"""Orders that used a coupon against its terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import UNKNOWN_DAYS
from orderlens.functions.text import lower_text
from orderlens.operators.signals import UNKNOWN

#: Days after signup up to which an account counts as new.
NEW_USER_DAYS = 7


def coupon_eligibility_breaches(orders: DataFrame, lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per order that breaks its coupon's dates, minimum cart, new-user or category rule.

    ``orders`` are cleaned orders with days_since_signup, ``lines`` order lines with their category. A
    missing term sets no limit. Of a code listed more than once, any row can allow an order.
    """
    terms = F.struct(
        "start_date",
        "end_date",
        F.nanvl("min_cart_value", F.lit(None).cast("double")).alias("least"),
        F.coalesce(F.col("new_user_only") == 1, F.lit(False)).alias("new_only"),
        F.nullif(lower_text("allowed_category"), F.lit("")).alias("category"),
    )
    listed = coupons.where("coupon_id IS NOT NULL").groupBy(lower_text("coupon_id").alias("coupon_id")).agg(F.collect_set(terms).alias("terms"))
    used = orders.where("coupon_id != 'none'").join(listed, "coupon_id")
    category = F.coalesce(lower_text("category"), F.lit(UNKNOWN))
    categories = lines.groupBy("order_id").agg(F.collect_set(category).alias("categories"))
    day = F.to_date("order_ts")
    old_account = (F.col("days_since_signup") > NEW_USER_DAYS) & (F.col("days_since_signup") != UNKNOWN_DAYS)
    some_known = F.exists("categories", lambda c: c != UNKNOWN)
    breaks = {
        "outside_dates": lambda t: F.coalesce(day < t["start_date"], F.lit(False)) | F.coalesce(day > t["end_date"], F.lit(False)),
        "below_min_cart": lambda t: (F.col("gross_amount") > 0) & (F.col("gross_amount") < t["least"]),
        "not_new_user": lambda t: t["new_only"] & old_account,
        "wrong_category": lambda t: some_known & ~F.array_contains("categories", t["category"]),
    }
    by_all = lambda broken: F.forall("terms", lambda t: F.coalesce(broken(t), F.lit(False)))
    judged = used.join(categories, "order_id", "left").select("order_id", "coupon_id", *[by_all(b).alias(name) for name, b in breaks.items()])
    return judged.where(" OR ".join(breaks))
