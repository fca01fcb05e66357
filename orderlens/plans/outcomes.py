"""What became of scored orders: loss that controls would have prevented, and the score read as a probability.

Both start from ``order_time_scores``, so no order is judged by what happened after it was placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.operators.scoring import recommended_action

#: The latest days of orders, which test the probabilities that earlier orders teach.
TEST_DAYS = 28
SCORES = range(101)


def monthly_loss_prevented(scores: DataFrame) -> DataFrame:
    """Per calendar month: the loss, the orders that a control would have stopped or checked, and the loss prevented by it."""
    controlled = ~recommended_action().isin(config.ALLOW, config.MONITOR)
    months = scores.groupBy(F.trunc("order_ts", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("loss").alias("baseline_loss"),
        F.count_if(controlled).alias("controlled_orders"),
        F.count_if(controlled & ~F.col("bad")).alias("controlled_good_orders"),
        (F.sum(F.when(controlled, F.col("loss")).otherwise(0.0)) * config.CAPTURE_RATE).alias("prevented_loss"),
    )
    return months.withColumn("post_control_loss", F.col("baseline_loss") - F.col("prevented_loss"))


def rising_rates(counts: list[tuple[int, int]]) -> list[float]:
    """For (orders, bad orders) in order of score, the never-falling rates with the least squared error.

    Neighbours whose rates fall are pooled until none do. Comparisons are of whole numbers, hence exact.
    """
    pools: list[list[int]] = []
    for orders, bad in counts:
        pools.append([orders, bad, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [bad / orders for orders, bad, width in pools for _ in range(width)]


def score_calibration(scores: DataFrame) -> DataFrame:
    """For every score the probability that an order goes bad, learned from earlier orders, beside what the latest ones did.

    Orders of the last TEST_DAYS days are only counted. A score that no earlier order had takes the value of the
    next lower one that some had, or else of the lowest.
    """
    latest = scores.agg(F.max("order_ts").alias("latest"))
    split = scores.join(F.broadcast(latest), F.lit(True)).withColumn("test", F.col("order_ts") > F.col("latest") - F.expr(f"INTERVAL {TEST_DAYS} DAYS"))
    rows = split.groupBy("risk_score").agg(
        F.count_if(~F.col("test")).alias("orders"), F.count_if(~F.col("test") & F.col("bad")).alias("bad"),
        F.count_if("test").alias("tests"), F.count_if(F.col("test") & F.col("bad")).alias("bad_tests"),
    ).collect()  # a row per score, 101 at most
    found = {r["risk_score"]: r for r in rows}
    known = sorted(s for s, r in found.items() if r["orders"])
    rate = dict(zip(known, rising_rates([(found[s]["orders"], found[s]["bad"]) for s in known])))
    near = lambda s: rate[max((k for k in known if k <= s), default=known[0])] if known else None
    count = lambda s, name: found[s][name] if s in found else 0
    return scores.sparkSession.createDataFrame(
        [(s, count(s, "orders"), near(s), count(s, "tests"), count(s, "bad_tests")) for s in SCORES],
        "risk_score int, training_orders bigint, bad_probability double, test_orders bigint, test_bad_orders bigint",
    )


def bad_probabilities(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """order_id and bad_probability of every order."""
    return scores.join(F.broadcast(calibration), "risk_score").select("order_id", "bad_probability")
