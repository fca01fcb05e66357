"""Per-order rollups of order lines, payment attempts, refunds and shipments.

Each rollup is one aggregation keyed by ``order_id``.  Spark combines rows
map-side before the shuffle, and because every rollup is hash-partitioned on
the same key, the joins that attach them to the order fact reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import PAYMENT_FAIL_SCORES
from orderlens.functions.numeric import coerce_double
from orderlens.functions.text import lower_text, strip_text


def categorised_lines(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order lines joined to every catalogue pair of their product.

    Repeated lines stay repeated, lines without a match (or without a product)
    stay once with a null category; ``qty`` null or NaN becomes 1.
    """
    lines = items.select(
        "order_id",
        strip_text("product_id").alias("product_id"),
        coerce_double("qty", 1.0).alias("qty"),
    )
    cat = catalog.select(strip_text("product_id").alias("product_id"), "category")
    return lines.join(cat, "product_id", "left")


def item_rollup(lines: DataFrame) -> DataFrame:
    """``item_count`` (distinct non-null products) and ``total_qty`` per order."""
    return lines.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("item_count"),
        F.sum("qty").alias("total_qty"),
    )


def top_category(lines: DataFrame) -> DataFrame:
    """Category with the largest summed quantity per order; ties go to the first alphabetically.

    Categories are lowercased and stripped; a missing one is ``'unknown'``.
    """
    per_cat = lines.groupBy(
        "order_id", F.coalesce(lower_text("category"), F.lit("unknown")).alias("category")
    ).agg(F.sum("qty").alias("cat_qty"))
    return per_cat.groupBy("order_id").agg(
        F.min_by("category", F.struct(-F.col("cat_qty"), F.col("category"))).alias("top_category")
    )


def failed_attempts_score(failed: str = "failed_attempts") -> F.Column:
    """0, 1, 2, 3+ failed attempts → 0, 0.35, 0.65, 1."""
    c = F.coalesce(F.col(failed), F.lit(0))
    s0, s1, s2, s3 = PAYMENT_FAIL_SCORES
    return (
        F.when(c >= 3, F.lit(s3)).when(c == 2, F.lit(s2)).when(c == 1, F.lit(s1)).otherwise(F.lit(s0))
    )


def payment_flags(payments: DataFrame, status_col: str = "status") -> DataFrame:
    """Payment rows with ``is_failed`` / ``is_success`` from the stripped, lowercased status."""
    s = lower_text(status_col)
    return payments.withColumns(
        {
            "is_failed": F.coalesce(s.contains("fail").cast("int"), F.lit(0)),
            "is_success": F.coalesce(s.contains("success").cast("int"), F.lit(0)),
        }
    )


def payment_rollup(payments: DataFrame, status_col: str = "status") -> DataFrame:
    """Attempts, failures, successes and the failed-attempt score per order (repeats counted)."""
    agg = payment_flags(payments, status_col).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.sum("is_failed").cast("bigint").alias("failed_attempts"),
        F.sum("is_success").cast("bigint").alias("success_attempts"),
    )
    return agg.withColumn("payment_failed_attempts_score", failed_attempts_score())


def refund_rollup(refunds: DataFrame) -> DataFrame:
    """Summed ``refund_amount`` per order (null/NaN as 0); flag 1 when the sum is above 0."""
    agg = refunds.groupBy("order_id").agg(F.sum(coerce_double("refund_amount", 0.0)).alias("refund_amount"))
    return agg.select("order_id", (F.col("refund_amount") > 0).cast("int").alias("refund_flag"), "refund_amount")


def shipment_rollup(shipments: DataFrame, status_col: str = "status") -> DataFrame:
    """Any return-to-origin and any delivery per order, from substring tests on the status."""
    s = lower_text(status_col)
    return shipments.groupBy("order_id").agg(
        F.coalesce(F.max(s.contains("rto").cast("int")), F.lit(0)).alias("rto_flag"),
        F.coalesce(F.max(s.contains("deliver").cast("int")), F.lit(0)).alias("delivered_flag"),
    )
