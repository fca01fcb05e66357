"""Gapless global ranking without a single-partition sort.

A window with no partition key would move every row into one task.  Instead
the rows are range-partitioned on the full sort key (Spark samples the key to
pick boundaries, so even a value shared by a third of the rows is split on
the later keys), sorted inside each partition and numbered locally.  The
numbered data is checkpointed to the shared checkpoint folder so both passes
see identical partitions; one count per partition gives the offsets, which
are broadcast back (one row per partition, a bound fixed by the caller).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..N following ``order``, which must be a total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def top_rows(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order`` with ranks 1..n (a top-k, no full sort)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def dense_order_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """1..N rank over a small grouped table (one row per group key)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def running_shares(df: DataFrame, within: str, order: list[Column], amount: str, rank_col: str, share_col: str) -> DataFrame:
    """Per value of ``within``: rank 1..N by ``order`` and the share of the whole-number ``amount`` reached so far.

    ``order`` must be total within a group. As in ``global_rank`` rows are range-partitioned and numbered
    locally, so one large group doesn't end in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(within), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(within, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount"))
    group = Window.partitionBy(within)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        within,
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_amount_before"),
        F.sum("_amount").over(group).alias("_total"),
    )
    local = Window.partitionBy(within, "_part").orderBy(*order)
    placed = ranged.withColumns(
        {
            "_row": F.row_number().over(local),
            "_reached": F.sum(amount).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    return (
        placed.join(F.broadcast(offsets), [within, "_part"])  # a row per partition and group
        .withColumn(rank_col, (F.col("_rows_before") + F.col("_row")).cast("bigint"))
        .withColumn(share_col, (F.col("_amount_before") + F.col("_reached")) / F.col("_total"))
        .drop("_part", "_row", "_reached", "_rows_before", "_amount_before", "_total")
    )
