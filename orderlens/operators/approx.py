"""Approximate distinct counts and quantiles for fast screens at scale.

Both use mergeable sketches (HyperLogLog and Greenwald-Khanna) that Spark
aggregates partially on every task and merges after the shuffle, so a hot
key costs one small sketch per task rather than a pile of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_text
from orderlens.functions.timecols import week_start


def device_users_estimate(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per session device: estimated distinct accounts and exact sessions.

    The sketch lists its members while they are few, so small devices are exact and cost little; beyond
    that its relative error is about 0.8 / sqrt(2 ** ``lg_k``).
    """
    rows = sessions.select(strip_text("device_id").alias("device_id"), "user_id").where(
        F.col("device_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return rows.groupBy("device_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("sessions"),
    )


def weekly_active_users_estimate(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per Monday week of sessions with a user: exact distinct sessions, estimated distinct accounts."""
    rows = sessions.where(F.col("user_id").isNotNull()).select(
        week_start("session_ts").alias("week_start"), "session_id", "user_id"
    )
    # Counted apart: beside an exact distinct count, Spark would build one sketch per session.
    sessions_per_week = rows.select("week_start", "session_id").distinct().groupBy("week_start").agg(
        F.count("session_id").alias("sessions")
    )
    users_per_week = rows.groupBy("week_start").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )
    joined = sessions_per_week.join(users_per_week, sessions_per_week.week_start.eqNullSafe(users_per_week.week_start))
    return joined.select(sessions_per_week.week_start, "sessions", "users_estimate")


def amount_quantiles(orders: DataFrame, group_col: str, value_col: str,
                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group: rank error at most n / ``accuracy`` (exact for small groups)."""
    agg = orders.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group_col, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
