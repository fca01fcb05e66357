"""Which flagged orders the analysts check each week, so that their time covers the most expected loss."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import config
from orderlens.functions.timecols import week_start
from orderlens.operators.ranking import running_shares
from orderlens.operators.scoring import recommended_action
from orderlens.session import stored

#: Minutes on either side of a week's budget in which orders are chosen exactly. Beyond them the loss per minute decides:
#: at worst that leaves one order's time unused, under 1% of a budget larger than this.
OPEN_MINUTES = 2000


def best_choice(minutes: np.ndarray, values: np.ndarray, room: int) -> np.ndarray:
    """Which items give the greatest sum of ``values`` within ``room`` minutes."""
    best, taken = np.zeros(room + 1), np.zeros((len(minutes), room + 1), bool)
    for i, (m, value) in enumerate(zip(minutes, values)):
        if m <= room:
            with_it = best[: room + 1 - m] + value
            taken[i, m:] = with_it > best[m:]
            best[m:] = np.maximum(best[m:], with_it)
    chosen = np.zeros(len(minutes), bool)
    for i in reversed(range(len(minutes))):
        chosen[i] = taken[i, room]
        room -= minutes[i] * chosen[i]
    return chosen


def weekly_review_plan(orders: DataFrame, minutes: Mapping[str, int] = config.REVIEW_MINUTES, budget_share: float = 0.5) -> DataFrame:
    """The orders to check in each week, within ``budget_share`` of the minutes that all its flagged orders take.

    ``orders`` have order_id, order_ts, net_amount, bad_probability, and the band and reasons at order time. Those
    whose action takes no minutes, or without a positive amount, are never chosen. An unknown probability counts as 0.

    Orders are ranked by expected loss per minute over all tasks. A task gets only a week's orders around the point
    where the budget ends, some thousands at most, or a whole week when its budget is small.
    """
    needed = F.coalesce(*[F.when(F.col("recommended_action") == action, n) for action, n in minutes.items()])
    flagged = (
        orders.where("net_amount > 0 AND order_ts IS NOT NULL")
        .select("order_id", week_start("order_ts").alias("week_start"), recommended_action().alias("recommended_action"),
                F.coalesce(F.col("bad_probability") * F.col("net_amount"), F.lit(0.0)).alias("expected_loss"))
        .withColumn("minutes", needed.cast("int")).where("minutes IS NOT NULL")
    )
    flagged = stored(flagged.select("order_id", "week_start", "recommended_action", "minutes", "expected_loss"), "review-candidates")
    total = flagged.groupBy("week_start").agg(F.sum("minutes").alias("total"))
    by_gain = [(F.col("expected_loss") / F.col("minutes")).desc(), F.col("order_id").asc()]
    ranked = running_shares(flagged, "week_start", by_gain, "minutes", "place", "share").join(F.broadcast(total), "week_start")
    reached, budget = F.rint(F.col("share") * F.col("total")), F.floor(F.col("total") * F.lit(budget_share))
    ranked = ranked.select(*flagged.columns, reached.cast("bigint").alias("reached"), budget.cast("bigint").alias("budget"))

    certain = F.col("reached") <= F.col("budget") - OPEN_MINUTES
    spent = ranked.groupBy("week_start").agg(F.coalesce(F.sum(F.when(certain, F.col("minutes"))), F.lit(0)).alias("spent"))
    undecided = ranked.where(~certain & ((F.col("reached") <= F.col("budget") + OPEN_MINUTES) | (F.col("budget") <= OPEN_MINUTES)))
    undecided = undecided.join(F.broadcast(spent), "week_start").select(*flagged.columns, (F.col("budget") - F.col("spent")).alias("room"))

    def choose(week: pd.DataFrame) -> pd.DataFrame:
        chosen = best_choice(week["minutes"].to_numpy(), week["expected_loss"].to_numpy(), int(week["room"].iloc[0]))
        return week.loc[chosen].drop(columns="room")

    return ranked.where(certain).select(*flagged.columns).union(undecided.groupBy("week_start").applyInPandas(choose, flagged.schema))
