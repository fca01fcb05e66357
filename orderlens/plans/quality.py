"""Input data-quality profiles: repeats, key nulls, surplus keys and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key column profiled for each raw input.
KEY_COLUMNS = {
    "shop_users": "user_id",
    "shop_sessions": "session_id",
    "shop_orders": "order_id",
    "order_items": "order_id",
    "payments": "payment_id",
    "shipments": "shipment_id",
    "refunds": "refund_id",
    "coupons": "coupon_id",
    "product_feed": "feed_id",
}


def table_quality(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, exact repeats (all columns, nulls equal), null keys, distinct keys, surplus key rows.

    One grouping on every column collapses exact repeats (grouping treats
    nulls as equal); the profile is then a single aggregation of those groups.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stats = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeat_rows"),
        "null_keys",
        "distinct_keys",
        (F.col("rows") - F.col("null_keys") - F.col("distinct_keys")).alias("surplus_key_rows"),
    )


def input_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """One profile row per raw input, values as stored (no stripping)."""
    parts = [table_quality(df, name, KEY_COLUMNS[name]) for name, df in raw.items()]
    return reduce(DataFrame.unionByName, parts)


def late_arrival_audit(sessions: DataFrame, payments: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Daily rows, late rows (delay above ``late_seconds``) and the largest delay per table."""

    def daily(df: DataFrame, name: str, event_col: str) -> DataFrame:
        delay_us = F.timestamp_diff("MICROSECOND", F.col(event_col), F.col("ingested_at"))
        return (
            df.select(F.to_date(event_col).alias("event_date"), delay_us.alias("_delay_us"))
            .groupBy("event_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_delay_us") > F.lit(late_seconds * 1_000_000)).alias("late_rows"),
                F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
            )
            .select(F.lit(name).alias("table_name"), "event_date", "rows", "late_rows", "max_delay_seconds")
        )

    return daily(sessions, "shop_sessions", "session_ts").unionByName(daily(payments, "payments", "payment_ts"))
