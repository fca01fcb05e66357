"""Plan checks: no Python evaluation and no single-partition step over order-sized data."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.joins import left_join_spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scored_fact_stays_in_the_jvm_and_distributed(spark, sf_small):
    plan = _plan(jobs.order_risk_score(spark, sf_small))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_queue_rank_has_no_single_partition_sort_of_orders(spark, sf_small):
    plan = _plan(jobs.investigation_queue(spark, sf_small))
    assert "EvalPython" not in plan
    # The only single-partition step ranks one row per range partition (the offsets).
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "order_id" not in line


def test_summary_reads_only_its_columns_of_the_stored_orders(spark, sf_small):
    plan = _plan(jobs.executive_summary(spark, sf_small))
    reads = [line.rsplit("ReadSchema:", 1)[1] for line in plan.splitlines() if "order-base" in line]
    assert reads
    for columns in reads:
        assert "referral_code" not in columns and "shipping_city" not in columns and "created_at" not in columns


def test_rows_without_a_key_are_dealt_over_the_join(spark):
    rows = spark.range(2000).selectExpr("id AS order_id", "CASE WHEN id % 10 = 0 THEN id END AS user_id")
    users = spark.range(0, 2000, 20).selectExpr("id AS user_id", "id * 2 AS twice")
    joined = left_join_spread(rows, users.hint("merge"), "user_id", "order_id")
    assert joined.count() == 2000
    assert joined.where("twice IS NOT NULL AND twice = 2 * user_id").count() == 100
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.where("user_id IS NULL").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 600
