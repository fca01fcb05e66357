"""Joins for tables in which many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread(rows: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key``; rows without a key are dealt by ``spread_by`` instead of meeting in one task.

    Such rows match nothing and keep nulls in the columns of ``other``, as in a plain left join. The hash that
    deals them is a second join key, equal on both sides whenever ``key`` is.
    """
    dealt = rows.withColumn("_dealt", F.xxhash64(F.coalesce(F.col(key), F.col(spread_by))))
    return dealt.join(other.withColumn("_dealt", F.xxhash64(key)), [key, "_dealt"], "left").drop("_dealt")
