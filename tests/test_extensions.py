"""Queries without reference SQL, checked against brute-force versions or their stated error bounds."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import fact_sql
from orderlens.session import stored
from tests.compare import duckdb_result


def _union_find_rings(links: pd.DataFrame, max_users: int) -> dict[int, tuple[int, int]]:
    users_per_device = links.groupby("device_id")["user_id"].nunique()
    keep = set(users_per_device[users_per_device <= max_users].index)
    links = links[links["device_id"].isin(keep)]
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in links["user_id"]:
        parent.setdefault(int(u), int(u))
    for _, group in links.groupby("device_id"):
        users = [int(u) for u in group["user_id"]]
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


@pytest.mark.parametrize("max_users", [100, 3])
def test_device_rings_match_union_find(spark, sf_mid, max_users):
    from orderlens.operators import cleaning, rings

    inputs = jobs.load_inputs(spark, sf_mid)
    users, sessions = cleaning.clean_users(inputs.users), cleaning.clean_sessions(inputs.sessions)
    got = {r["user_id"]: (r["ring_id"], r["ring_size"])
           for r in rings.device_user_rings(users, sessions, max_users).collect()}
    links = rings.user_device_links(users, sessions).toPandas()
    assert got == _union_find_rings(links, max_users)


def test_ring_rollup_covers_every_multi_user_ring(spark, sf_mid):
    rings_df = jobs.device_user_rings(spark, sf_mid)
    multi = {r["ring_id"] for r in rings_df.where("ring_size >= 2").select("ring_id").distinct().collect()}
    rollup = jobs.ring_risk_rollup(spark, sf_mid).collect()
    assert {r["ring_id"] for r in rollup} == multi
    assert all(r["orders"] >= 0 and (r["orders"] > 0 or r["avg_risk"] is None) for r in rollup)


def test_approx_device_users_within_five_percent(spark, sf_mid):
    got = {r["device_id"]: (r["users_estimate"], r["sessions"]) for r in jobs.approx_device_users(spark, sf_mid).collect()}
    exact = duckdb.connect().execute(
        f"""SELECT trim(device_id, ' ' || chr(9)) AS d, count(DISTINCT user_id), count(*)
        FROM read_parquet('{sf_mid}/shop_sessions.parquet') WHERE device_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for d, users, sessions in exact:
        est, n = got[d]
        assert n == sessions
        assert abs(est - users) <= 0.05 * users


def test_weekly_active_users_within_three_percent(spark, sf_mid):
    got = {r["week_start"]: r for r in jobs.approx_weekly_active_users(spark, sf_mid).collect()}
    exact = duckdb.connect().execute(
        f"""SELECT CAST(date_trunc('week', session_ts) AS DATE), count(DISTINCT session_id), count(DISTINCT user_id)
        FROM read_parquet('{sf_mid}/shop_sessions.parquet') WHERE user_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for week, sessions, users in exact:
        assert got[week]["sessions"] == sessions
        assert abs(got[week]["users_estimate"] - users) <= 0.03 * users


def test_quantiles_within_rank_bound(spark, sf_mid):
    got = {r["top_category"]: r for r in jobs.approx_net_amount_quantiles(spark, sf_mid).collect()}
    scored = duckdb_result(sf_mid, fact_sql.with_scored("SELECT top_category, net_amount FROM scored"))
    for cat, group in scored.groupby("top_category"):
        values = sorted(group["net_amount"])
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            allowed = 0 if n < 100 else 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= allowed, (cat, col)


def test_band_sample_bounds(spark, sf_mid):
    sample = jobs.band_stratified_sample(spark, sf_mid).toPandas()
    bands = jobs.order_risk_score(spark, sf_mid).groupBy("risk_band").count().toPandas()
    sizes = dict(zip(bands["risk_band"], bands["count"]))
    assert sample["order_id"].is_unique
    kept = sample.groupby("risk_band").size().to_dict()
    assert kept.get("High", 0) == sizes.get("High", 0)
    for band, p in (("Medium", 0.1), ("Low", 0.01)):
        n = sizes.get(band, 0)
        assert abs(kept.get(band, 0) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9
    weights = dict(zip(sample["risk_band"], sample["sample_weight"]))
    assert weights.get("High", 1.0) == 1.0 and weights.get("Medium", 10.0) == 10.0
    again = jobs.band_stratified_sample(spark, sf_mid).toPandas()
    assert set(again["order_id"]) == set(sample["order_id"])


@pytest.mark.parametrize("job, label, prob, min_auc", [
    ("refund_risk_model", "refund_flag", "refund_probability", 0.55),
    ("rto_risk_model", "rto_flag", "rto_probability", 0.58),
])
def test_models_beat_auc_floor(spark, sf_large, job, label, prob, min_auc):
    preds = stored(getattr(jobs, job)(spark, sf_large), "test-predictions")
    labels = jobs.fact_orders_enriched(spark, sf_large).select("order_id", F.col(label).cast("double").alias("label"))
    joined = preds.join(labels, "order_id")
    counts = {r["label"]: r["count"] for r in joined.groupBy("label").count().collect()}
    assert all(0.0 <= r[prob] <= 1.0 for r in preds.collect())
    assert counts[0.0] >= 30 and counts[1.0] >= 30
    auc = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="label").evaluate(joined)
    assert auc >= min_auc


def test_input_quality_report_brute_force(spark, odd_dir):
    got = {r["table_name"]: r for r in jobs.input_quality_report(spark, odd_dir).collect()}
    from orderlens.plans.quality import KEY_COLUMNS

    for name, key in KEY_COLUMNS.items():
        pdf = pd.read_parquet(f"{odd_dir}/{name}.parquet")
        rows = len(pdf)
        distinct_rows = len(pdf.astype(str).drop_duplicates())
        null_keys = int(pdf[key].isna().sum())
        distinct_keys = int(pdf[key].dropna().nunique())
        r = got[name]
        assert (r["rows"], r["exact_repeat_rows"], r["null_keys"], r["distinct_keys"], r["surplus_key_rows"]) == (
            rows, rows - distinct_rows, null_keys, distinct_keys, rows - null_keys - distinct_keys
        ), name


def test_late_arrival_audit_brute_force(spark, sf_small):
    got = {(r["table_name"], r["event_date"]): r for r in jobs.late_arrival_audit(spark, sf_small).collect()}
    for name, col in (("shop_sessions", "session_ts"), ("payments", "payment_ts")):
        pdf = pd.read_parquet(f"{sf_small}/{name}.parquet")
        delay = (pdf["ingested_at"] - pdf[col]).dt.total_seconds()
        pdf = pdf.assign(d=pdf[col].dt.date, delay=delay)
        for day, g in pdf.groupby("d"):
            r = got[(name, day)]
            assert r["rows"] == len(g)
            assert r["late_rows"] == int((g["delay"] > 3600).sum())
            assert r["max_delay_seconds"] == math.floor(g["delay"].max())


def test_control_treatment_arms_add_up(spark, sf_mid):
    rows = {r["arm"]: r for r in jobs.control_treatment_loss(spark, sf_mid).collect()}
    total = jobs.clean_orders(spark, sf_mid).count()
    assert sum(rows[a]["orders"] for a in rows if a != "difference") == total
    d = rows["difference"]
    assert d["loss_per_order"] == pytest.approx(
        rows["control"]["loss_per_order"] - rows["treatment"]["loss_per_order"]
    )


def test_batch_run_writes_five_tables(spark, sf_small):
    out = {r["table_name"]: r["rows"] for r in jobs.risk_batch_run(spark, sf_small).collect()}
    orders = jobs.clean_orders(spark, sf_small).count()
    assert out["fact_orders_enriched"] == orders and out["investigation_queue"] == orders
    assert out["patterns_summary"] <= 30
    assert out["kpi_weekly"] == jobs.kpi_weekly(spark, sf_small).count()


def test_dashboard_export_sheets(spark, sf_small):
    out = {r["sheet"]: r["rows"] for r in jobs.dashboard_export(spark, sf_small).collect()}
    assert out["Executive_Summary"] == 9 and out["Controls_Impact"] == 10
    assert out["Sample_Fact"] == min(2000, jobs.clean_orders(spark, sf_small).count())
    assert len(out) == 11


def test_land_raw_inputs_keeps_every_row(spark, odd_dir):
    out = {r["table_name"]: r["rows"] for r in jobs.land_raw_inputs(spark, odd_dir).collect()}
    for name, rows in out.items():
        assert rows == len(pd.read_parquet(f"{odd_dir}/{name}.parquet")), name


def test_missing_input_names_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        jobs.clean_orders(spark, str(tmp_path))
