"""Scores at order time equal the ordinary scores of a world that ends when the order is placed."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans.backtest import cutoff_table, order_time_scores
from orderlens.plans.fact import scored_orders
from orderlens.sources.tables import RawInputs, load_inputs


def test_score_ignores_all_that_comes_later(spark, sf_small):
    inputs = load_inputs(spark, sf_small)
    scores = {r["order_id"]: r for r in order_time_scores(inputs).collect()}
    latest = sorted(scores.values(), key=lambda r: (r["order_ts"], r["order_id"]))
    for probe in (latest[len(latest) // 3], latest[-1]):
        now = F.lit(probe["order_ts"]).cast("timestamp_ntz")
        past = (F.col("order_ts") < now) | (F.col("order_id") == probe["order_id"])
        cleaned = scored_orders(inputs).where(past).select("order_id", "order_ts")
        known = {
            "shop_orders": inputs.orders.join(cleaned, ["order_id", "order_ts"], "left_semi").drop("_src_file", "_src_row"),
            "refunds": inputs.refunds.where(F.col("refund_ts") < now),
            "shipments": inputs.shipments.where(F.col("shipment_ts") < now),
            "shop_users": inputs.users.drop("_src_file", "_src_row"),
            "order_items": inputs.items, "payments": inputs.payments, "product_feed": inputs.product_feed,
        }
        want = scored_orders(RawInputs.from_frames(known)).where(F.col("order_id") == probe["order_id"]).first()
        assert probe["risk_score"] == want["risk_score"]


def test_cutoffs(spark):
    rows = [(1, 0, False, 0.0), (2, 40, True, 10.0), (3, 40, False, 0.0), (4, 100, True, 5.0)]
    scores = spark.createDataFrame(rows, "order_id long, risk_score int, bad boolean, loss double")
    got = {r["cutoff"]: tuple(r)[1:] for r in cutoff_table(scores).collect()}
    assert len(got) == 101
    assert (got[0], got[1], got[40], got[41], got[100]) == ((4, 2, 15.0), (3, 1, 15.0), (3, 1, 15.0), (1, 0, 5.0), (1, 0, 5.0))
