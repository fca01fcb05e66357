"""Losses, coupon terms, refund guardrails and trial arms on small rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from orderlens.plans import controls, coupon_terms, losses

MONDAY = datetime(2026, 3, 2)


def _rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_loss_concentration(spark):
    orders = spark.createDataFrame(
        [
            (1, "p1", "none", 100.0, 1, 1, 0.0),  # came back unpaid
            (1, "p1", "save", 50.0, 0, 1, 20.0),
            (2, "p2", "save", 70.0, 0, 0, 30.0),
            (None, "p2", "none", 10.0, 1, 0, 0.0),
            (None, "p3", "none", 10.0, 0, 0, 30.0),
        ],
        "user_id bigint, shipping_pincode string, coupon_id string, net_amount double, cod_flag int, rto_flag int, refund_amount double",
    )
    users = spark.createDataFrame([(1, "d"), (2, " d ")], "user_id bigint, device_id string")
    got = {k: (r.orders, r.loss, r.loss_rank, round(r.cumulative_share, 6)) for k, r in _rows(losses.loss_concentration(orders, users), "pattern_type", "pattern_key").items()}
    assert got == {
        ("user", "1"): (2, 120.0, 1, 0.8), ("user", "2"): (1, 30.0, 2, 1.0),
        ("device", "d"): (3, 150.0, 1, round(150 / 180, 6)), ("device", "unknown"): (2, 30.0, 2, 1.0),
        ("pincode", "p1"): (2, 120.0, 1, round(120 / 180, 6)), ("pincode", "p2"): (2, 30.0, 2, round(150 / 180, 6)), ("pincode", "p3"): (1, 30.0, 3, 1.0),
        ("coupon", "none"): (3, 130.0, 1, round(130 / 180, 6)), ("coupon", "save"): (2, 50.0, 2, 1.0),
    }


def test_segment_deep_dive_has_every_subtotal(spark):
    scored = spark.createDataFrame(
        [("a", "cod", "toys", 10, 5.0, 1, 1, 100.0), ("a", "upi", "toys", 30, 0.0, 0, 1, 100.0)],
        "shipping_city string, payment_method string, top_category string, risk_score int, refund_amount double, cod_flag int, rto_flag int, net_amount double",
    )
    got = _rows(losses.segment_deep_dive(scored), "shipping_city", "payment_method", "top_category")
    assert len(got) == 12
    assert tuple(got["ALL", "ALL", "ALL"])[3:] == (2, 20.0, 105.0, 52.5)
    assert tuple(got["a", "upi", "ALL"])[3:] == (1, 30.0, 0.0, 0.0)


def test_payment_refund_reconciliation(spark):
    orders = spark.createDataFrame([(1, 10.0, " Cancelled"), (2, 20.0, None)], "order_id bigint, net_amount double, order_status string")
    payments = spark.createDataFrame(
        [(1, 1, "SUCCESS ", 10.0), (1, 1, "SUCCESS ", 10.0), (2, 2, "success", 20.0), (3, 2, "success", float("nan")), (4, 3, "FAILED", 5.0)],
        "payment_id bigint, order_id bigint, status string, amount double",
    )
    refunds = spark.createDataFrame(
        [(1, 1, " Rejected", 10.0), (2, 2, None, 20.5), (3, 9, "done", None)],
        "refund_id bigint, order_id bigint, refund_status string, refund_amount double",
    )
    got = {k[0]: tuple(r)[1:] for k, r in _rows(losses.payment_refund_reconciliation(orders, payments, refunds), "order_id").items()}
    assert got == {
        1: (True, 10.0, 10.0, 0.0, False, False, True),
        2: (True, 20.0, 20.0, 20.5, True, True, False),
        3: (False, None, 0.0, 0.0, False, False, False),
        9: (False, None, 0.0, 0.0, False, False, False),
    }


def test_coupon_eligibility_breaches(spark):
    orders = spark.createDataFrame(
        [
            (1, "new", MONDAY, 50.0, 30),  # too old an account, too small a cart
            (2, "new", MONDAY, 500.0, 9999),  # nothing known against it
            (3, "new", None, 0.0, 1),
            (4, "toys", MONDAY, 50.0, 1),  # only books
            (5, "toys", MONDAY, 50.0, 1),  # one toy is enough
            (6, "toys", MONDAY, 50.0, 1),  # unknown goods
            (7, "twice", MONDAY, 50.0, 1),  # the second row allows it
            (8, "other", MONDAY, 1.0, 99),
            (9, "past", MONDAY, 50.0, 1),
        ],
        "order_id bigint, coupon_id string, order_ts timestamp_ntz, gross_amount double, days_since_signup bigint",
    )
    lines = spark.createDataFrame([(4, "books"), (5, "Books"), (5, "toys "), (6, None)], "order_id bigint, category string")
    old = date(2026, 3, 1)
    coupons = spark.createDataFrame(
        [
            (" NEW", None, None, 100.0, 1, " "), ("toys", None, None, float("nan"), 0, "Toys"), ("twice", None, old, None, None, None),
            ("TWICE", None, None, None, None, None), ("past", None, old, None, None, None), (None, None, old, None, None, None),
        ],
        "coupon_id string, start_date date, end_date date, min_cart_value double, new_user_only int, allowed_category string",
    )
    got = {k[0]: tuple(r)[2:] for k, r in _rows(coupon_terms.coupon_eligibility_breaches(orders, lines, coupons), "order_id").items()}
    assert got == {1: (False, True, True, False), 4: (False, False, False, True), 9: (True, False, False, False)}


def test_arms_follow_rings_and_are_balanced(spark):
    users = spark.range(4000).withColumnRenamed("id", "user_id")
    rings = spark.range(1000).selectExpr("id AS user_id", "id - id % 2 AS ring_id")
    got = controls.experiment_arms(users, rings).collect()
    arms = {}
    for r in got:
        arms.setdefault(r["ring_id"], set()).add(r["arm"])
    assert len(got) == 4000 and len(arms) == 3500 and all(len(a) == 1 for a in arms.values())
    assert abs(sum(a == {"treatment"} for a in arms.values()) / 3500 - 0.5) <= 2 / 3500**0.5
