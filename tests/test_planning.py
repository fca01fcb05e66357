"""Alarms, forecasts, risky combinations, trial sizes and review plans against brute force on made-up orders."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from orderlens import config
from orderlens.plans import alarms, combinations, controls, forecast, review

START = datetime(2026, 3, 2)


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def _same(got: dict, want: dict):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(_close(a, b) for a, b in zip(got[key], row, strict=True)), (key, got[key], row)


def test_alarms_equal_a_plain_loop(spark):
    r = random.Random(1)
    orders = [(None, "cod", "cancelled", 1, 1, 5)]
    for day in range(70):
        for _ in range(r.randint(0, 9)):  # refunds rise after day 45
            orders.append((START + timedelta(days=day, hours=r.randrange(24)), r.choice(["cod", "upi"]), r.choice([None, "Cancelled", "placed"]),
                           int(r.random() < (0.1 if day < 45 else 0.6)), int(r.random() < 0.1), r.choice([0, 0, 0, 2])))
    frame = spark.createDataFrame(orders, "order_ts timestamp_ntz, payment_method string, order_status string, refund_flag int, rto_flag int, failed_attempts bigint")
    counted = {"refund": lambda o: o[3] == 1, "rto": lambda o: o[4] == 1, "payment_failure": lambda o: o[5] > 0, "cancellation": lambda o: o[2] == "Cancelled"}
    want = {}
    for (kpi, rule), method in itertools.product(counted.items(), ("ALL", "cod", "upi")):
        mine = [o for o in orders if o[0] and method in ("ALL", o[1])]
        before, level = [], 0.0
        for day in sorted({o[0].date() for o in mine}):
            today = [rule(o) for o in mine if o[0].date() == day]
            n, expected = len(today), None
            if len(before) >= 28:
                expected = sum(b for b, _ in before) / sum(m for _, m in before)
            level = 0.0 if expected is None else max(0.0, level + sum(today) * math.log(2) - n * expected)
            want[kpi, method, day] = (n, sum(today) / n, expected, level, level > 5)
            before.append((sum(today), n))
            level = 0.0 if level > 5 else level
    got = {tuple(x)[:3]: tuple(x)[3:] for x in alarms.kpi_alarms_daily(frame).collect()}
    _same(got, want)
    assert any(v[4] for (kpi, method, day), v in got.items() if kpi == "refund" and day > date(2026, 4, 16))
    assert alarms.kpi_alarms_daily(frame.limit(0)).count() == 0


def test_refund_forecast_equals_brute_force(spark):
    r = random.Random(2)
    weeks = [0, 1, 3, 4, 6, 8]  # week 8 is incomplete
    orders = [(i, START + timedelta(weeks=r.choice(weeks), hours=r.randrange(168)), float(r.randint(0, 90))) for i in range(80)]
    orders += [(80, START + timedelta(weeks=8), 5.0), (81, None, 7.0)]
    at = {i: ts for i, ts, _ in orders}
    refunds = [(i, (at[i] or START) + timedelta(days=r.randint(-9, 40)), r.choice([None, 3.0, 8.0, -1.0])) for i in r.choices(range(82), k=60)]
    refunds += [refunds[0], (999, START, 50.0)]
    week = lambda ts: (ts - START).days // 7
    last = 7
    value, n, paid = {}, {}, {}
    for _, ts, amount in orders:
        if ts and week(ts) <= last:
            value[week(ts)] = value.get(week(ts), 0.0) + amount
            n[week(ts)] = n.get(week(ts), 0) + 1
    for i, ts, amount in refunds:
        if at.get(i) and week(at[i]) <= last and week(ts) <= last:
            key = week(at[i]), max(0, week(ts) - week(at[i]))
            paid[key] = paid.get(key, 0.0) + (amount or 0.0)
    def rate(k):
        old = [w for w in value if w <= last - k]
        total = sum(value[w] for w in old)
        return sum(paid.get((w, k), 0.0) for w in old) / total if total else 0.0
    want = {}
    for w in value:
        so_far = sum(v for (x, _), v in paid.items() if x == w)
        more = value[w] * sum(rate(k) for k in range(last - w + 1, last - min(value) + 1))
        want[(START + timedelta(weeks=w)).date()] = (n[w], value[w], so_far, more, (so_far + more) / value[w] if value[w] else None)
    found = forecast.refund_forecast_weekly(
        spark.createDataFrame(orders, "order_id bigint, order_ts timestamp_ntz, net_amount double"),
        spark.createDataFrame(refunds, "order_id bigint, refund_ts timestamp_ntz, refund_amount double"),
    )
    _same({x[0]: tuple(x)[1:] for x in found.collect()}, want)


def test_risky_combinations_equal_brute_force(spark):
    r = random.Random(3)
    names = combinations.ATTRIBUTES
    rows = []
    for i in range(1500):
        values = [r.choice(["none", "save"]), r.choice(["p1", "P1 ", "p2", f"rare{i}"]), r.choice(["cod", "upi"]), r.choice(["ads", None]), r.choice(["app", "web"]), "toys"]
        risky = values[0] == "save" and values[4] == "app"  # neither alone explains it
        rows.append((*values, int(values[2] == "cod"), int(r.random() < 0.05), int(r.random() < (0.5 if risky else 0.05)), r.random(), 10.0))
    frame = spark.createDataFrame(rows, ", ".join(f"{a} string" for a in names) + ", cod_flag int, rto_flag int, refund_flag int, refund_amount double, net_amount double")
    sums = {}
    for row in rows:
        values = [(v or "unknown").strip().lower() for v in row[:6]]
        back = row[6] and row[7]
        for left in itertools.product((0, 1), repeat=6):
            total = sums.setdefault(tuple("ALL" if a else v for a, v in zip(left, values)), [0, 0, 0.0])
            total[0] += 1
            total[1] += int(bool(row[8] or back))
            total[2] += row[9] + (10.0 if back else 0.0)
    want, everything = {}, sums[("ALL",) * 6]
    for key, (n, bad, loss) in sums.items():
        parts = [sums[(*key[:i], "ALL", *key[i + 1 :])] for i in range(6) if key[i] != "ALL"]
        if n >= 20 and parts:
            usual = n * max(p[1] / p[0] for p in parts)
            if bad - usual > 2.58 * math.sqrt(usual):
                want[key] = (n, bad, loss, bad / n, bad / n / (everything[1] / everything[0]))
    got = {tuple(x)[:6]: tuple(x)[6:] for x in combinations.risky_attribute_combinations(frame).collect()}
    assert ("save", "ALL", "ALL", "ALL", "app", "ALL") in want
    _same(got, want)
    assert combinations.risky_attribute_combinations(frame.limit(0)).count() == 0


def test_trial_sample_size_measures_the_spread_between_rings(spark):
    r = random.Random(4)
    users = [(u, u // 3) for u in range(30)]
    orders = [(r.choice([None, 99, *range(30)]), START + timedelta(days=r.randrange(50)), r.choice(["High", "Low"]), r.random() < 0.3, 1, r.randint(0, 1), 0, 1, int(i == 5)) for i in range(300)]
    frame = spark.createDataFrame(orders, "user_id bigint, order_ts timestamp_ntz, risk_band string, bad boolean, " + ", ".join(f"{s} int" for s in controls.TRIAL_SIGNALS))
    got = {x[0]: tuple(x)[1:] for x in controls.trial_sample_size(frame, spark.createDataFrame(users, "user_id bigint, ring_id bigint")).collect()}
    rules = {"COUPON_RESTRICTION": lambda o: o[5], "NEW_USER_OTP": lambda o: o[6], "COD_CONFIRMATION": lambda o: o[8], "MANUAL_REVIEW": lambda o: o[2] == "High"}
    times = [o[1] for o in orders]
    weeks, want = (max(times) - min(times)) / timedelta(weeks=1), {}
    for name, rule in rules.items():
        mine = [(dict(users)[o[0]], o[3]) for o in orders if rule(o) and o[0] in dict(users)]
        rings = {k for k, _ in mine}
        p = sum(b for _, b in mine) / len(mine) if mine else None
        want[name] = (len(mine), len(rings), p, None, None, None)
        if len(rings) > 1 and p:
            v = sum((sum(b - p for k, b in mine if k == ring)) ** 2 for ring in rings) / (len(rings) - 1)
            needed = 31.4 * v / (0.1 * p * len(mine) / len(rings)) ** 2
            span = needed / len(rings) * weeks
            want[name] = (len(mine), len(rings), p, needed, span, 0.1 * math.sqrt(span / 4))
    _same(got, want)
    assert got["NEW_USER_OTP"] == (0, 0, None, None, None, None)


def test_best_choice_equals_all_choices():
    r = np.random.default_rng(5)
    for _ in range(40):
        minutes, values = r.choice([2, 10, 15], 9), r.random(9) * 50
        room = int(r.integers(0, 60))
        choices = (np.array(c, bool) for c in itertools.product((0, 1), repeat=9))
        most = max(values[c].sum() for c in choices if minutes[c].sum() <= room)
        chosen = review.best_choice(minutes, values, room)
        assert minutes[chosen].sum() <= room and math.isclose(values[chosen].sum(), most)


@pytest.mark.parametrize("share", [0.5, 0.1])
def test_review_plan_keeps_each_budget_and_loses_under_one_percent(spark, share):
    r = random.Random(6)
    reasons = [("High", "NEW_USER", "DEVICE_REUSE"), ("High", "PAYMENT_FAIL_SPIKE", ""), ("High", "COD_ORDER", "HIGH_RTO_PINCODE"), ("High", "", ""), ("Medium", "HIGH_DISCOUNT", ""), ("Low", "", "")]
    rows = [(i, START + timedelta(weeks=0 if i < 1500 else r.randint(1, 60)), r.choice([0.0, r.expovariate(0.01)]), r.choice([None, 0.1, 0.4]), *r.choice(reasons), "") for i in range(1900)]
    rows.append((5000, None, 50.0, 0.9, "High", "", "", ""))
    frame = spark.createDataFrame(rows, "order_id bigint, order_ts timestamp_ntz, net_amount double, bad_probability double, risk_band string, reason_1 string, reason_2 string, reason_3 string")
    plan = review.weekly_review_plan(frame, budget_share=share).collect()
    assert len({p["order_id"] for p in plan}) == len(plan)
    cost = dict(zip(reasons, (15, 10, 2, 15, 2)))
    for week in {(o[1]).date() for o in rows if o[1]}:
        open_ = [(cost[o[4:7]], o[2] * (o[3] or 0.0)) for o in rows if o[1] and o[1].date() == week and o[2] > 0 and o[4:7] in cost]
        budget = int(sum(m for m, _ in open_) * share)
        best = np.zeros(budget + 1)
        for m, value in open_:
            if m <= budget:
                best[m:] = np.maximum(best[m:], best[: budget + 1 - m] + value)
        mine = [p for p in plan if p["week_start"] == week]
        assert sum(p["minutes"] for p in mine) <= budget
        assert sum(p["expected_loss"] for p in mine) >= 0.99 * best[-1]
    assert {p["minutes"] for p in plan} == {2, 10, 15} and set(config.REVIEW_MINUTES) >= {p["recommended_action"] for p in plan}
