"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: list[str],
    time_col: str | None,
    order_cols: tuple[str, ...] = ("_src_file", "_src_row"),
) -> DataFrame:
    """One row per key: the latest ``time_col``, a null time counting as latest.

    Remaining ties go to the row later in table order (``order_cols``).  The
    plan is a shuffle on the key and a per-key ``row_number``; Spark adds a
    partial group limit before the shuffle, so only one candidate per key and
    map task crosses the network.
    """
    order: list[Column] = []
    if time_col is not None:
        order.append(F.col(time_col).desc_nulls_first())
    order.extend(F.col(c).desc_nulls_last() for c in order_cols if c in df.columns)
    if not order:
        order.append(F.monotonically_increasing_id().desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")
