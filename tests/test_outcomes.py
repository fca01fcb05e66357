"""Prevented loss, calibrated scores, evidence values and coordinated groups on made-up orders."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime

from orderlens.operators import coordination, scoring
from orderlens.plans import outcomes

SCORES = "order_id long, order_ts timestamp_ntz, risk_score int, risk_band string, reason_1 string, reason_2 string, reason_3 string, bad boolean, loss double"


def test_monthly_loss_prevented(spark):
    rows = [
        (1, datetime(2026, 3, 1), 80, "High", "COD_ORDER", "", "", True, 40.0),
        (2, datetime(2026, 3, 31, 23), 75, "High", "NEW_USER", "", "", False, 0.0),
        (3, datetime(2026, 3, 5), 50, "Medium", "COD_ORDER", "", "", True, 10.0),  # only monitored
        (4, datetime(2026, 4, 1), 45, "Medium", "HIGH_DISCOUNT", "", "", True, 6.0),
        (5, datetime(2026, 4, 2), 5, "Low", "", "", "", False, 0.0),
    ]
    got = {tuple(r) for r in outcomes.monthly_loss_prevented(spark.createDataFrame(rows, SCORES)).collect()}
    assert got == {(date(2026, 3, 1), 3, 50.0, 2, 1, 20.0, 30.0), (date(2026, 4, 1), 2, 6.0, 1, 0, 3.0, 3.0)}


def test_rising_rates_equal_the_minimax_of_means():
    r = random.Random(2)
    for _ in range(60):
        counts = [(n, r.randint(0, n)) for n in (r.randint(1, 6) for _ in range(r.randint(1, 12)))]
        mean = lambda a, b: sum(c[1] for c in counts[a : b + 1]) / sum(c[0] for c in counts[a : b + 1])
        n = len(counts)
        want = [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert all(abs(x - y) < 1e-12 for x, y in zip(outcomes.rising_rates(counts), want))


def test_score_calibration_learns_from_earlier_orders_only(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 4, 10)
    row = lambda i, ts, score, bad: (i, ts, score, "Low", "", "", "", bad, 0.0)
    orders = [row(1, early, 10, True), row(2, early, 20, False), row(3, early, 60, True), row(4, late, 20, True), row(5, late, 90, False)]
    scores = spark.createDataFrame(orders, SCORES)
    found = outcomes.score_calibration(scores)
    got = {r["risk_score"]: tuple(r)[1:] for r in found.collect()}
    assert len(got) == 101
    assert (got[0], got[10], got[20], got[59]) == ((0, 0.5, 0, 0), (1, 0.5, 0, 0), (1, 0.5, 1, 1), (0, 0.5, 0, 0))
    assert (got[60], got[90]) == ((1, 1.0, 0, 0), (0, 1.0, 1, 0))
    assert outcomes.bad_probabilities(scores, found).where("order_id = 5").first()[1] == 1.0
    none = outcomes.score_calibration(scores.limit(0)).collect()
    assert len(none) == 101 and {r["bad_probability"] for r in none} == {None}


def test_evidence_is_the_value_behind_the_reason(spark):
    values = {c: float(i) for i, c in enumerate(dict.fromkeys(scoring.config.EVIDENCE.values()))}
    codes = [*scoring.config.EVIDENCE, ""]
    rows = [(code, "DEVICE_REUSE", "", *values.values()) for code in codes]
    frame = spark.createDataFrame(rows, ["reason_1", "reason_2", "reason_3", *values])
    for r in scoring.with_evidence(frame).collect():
        want = values[scoring.config.EVIDENCE[r["reason_1"]]] if r["reason_1"] else None
        assert (r["evidence_1"], r["evidence_2"], r["evidence_3"]) == (want, values["device_orders_count"], None)
    assert {s.code for s in scoring.config.APPLIED_RULES.signals} == set(scoring.config.EVIDENCE)


def test_core_is_the_largest_that_meets_both_limits(spark):
    r = random.Random(5)
    for _ in range(3):
        links = {(u, f"i{i}") for u, i in itertools.product(range(7), range(5)) if r.random() < 0.55}
        good = lambda users, ids: all(sum((u, i) in links for i in ids) >= 2 for u in users) and all(sum((u, i) in links for u in users) >= 3 for i in ids)
        subsets = lambda items: itertools.chain.from_iterable(itertools.combinations(items, n) for n in range(len(items) + 1))
        users, ids = max(((u, i) for u in subsets(range(7)) for i in subsets([f"i{i}" for i in range(5)]) if good(u, i)), key=lambda x: len(x[0]) + len(x[1]))
        frame = spark.createDataFrame(sorted(links), "user_id long, identifier string")
        core = coordination.core_links(frame, 2, 3).collect()
        assert {tuple(x) for x in core} == {(u, i) for u, i in links if u in users and i in ids}


def test_planted_groups_are_found_among_chance_links(spark):
    r = random.Random(3)
    planted = [(u, i) for g in (0, 1) for u in range(100 * g, 100 * g + 8) for i in (f"d{g}", f"p{g}", f"q{g}")]
    chance = [(u, f"x{r.randrange(400)}") for u in range(300) for _ in range(2)] + [(0, "bridge"), (100, "bridge")]
    hub = [(u, "hub") for u in range(150)]
    frame = spark.createDataFrame(sorted({*planted, *chance, *hub}), "user_id long, identifier string")
    got = {r["user_id"]: tuple(r)[1:] for r in coordination.coordinated_account_groups(frame).collect()}
    assert {u for u, i in planted} <= set(got)
    assert got[3][0] == 0 and got[103][0] == 100
    assert got[3][4] == got[3][3] / (got[3][1] + got[3][2]) and got[3][1] >= 8
