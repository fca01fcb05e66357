"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import config
from orderlens.functions.timecols import days_between, parse_text_timestamp, week_start
from orderlens.operators import cleaning, rollups, scoring
from orderlens.operators.approx import device_users_estimate
from orderlens.operators.dedup import keep_latest
from orderlens.operators.merge import upsert_orders
from orderlens.operators.ranking import global_rank, top_rows
from orderlens.plans import validation
from orderlens.session import run_folder
from orderlens.sources.product_feed import flatten_product_feed
from orderlens.sources.tables import RawInputs, load_inputs, name_columns
from orderlens.streaming.store import BatchLog

SIGNALS = [s.column for s in config.APPLIED_RULES.signals]


def _fact(spark, **signals):
    row = {c: 0.0 for c in SIGNALS}
    row.update({"pincode_reuse_score": 0.05, "device_reuse_score": 0.05})
    row.update({k: float(v) for k, v in signals.items()})
    return spark.createDataFrame([row])


@pytest.mark.parametrize(
    "signals, score, band, reasons, action",
    [
        ({}, 1, "Low", ("DEVICE_REUSE", "PINCODE_REUSE", ""), "ALLOW"),
        ({"cod_flag": 1, "pincode_reuse_score": 0.25, "device_reuse_score": 0.25}, 12, "Low",
         ("COD_ORDER", "DEVICE_REUSE", "PINCODE_REUSE"), "ALLOW"),
        ({"cod_flag": 1, "pincode_reuse_score": 0.5}, 13, "Low", ("COD_ORDER", "PINCODE_REUSE", "DEVICE_REUSE"),
         "ALLOW"),
        ({"payment_failed_attempts_score": 1, "pincode_reuse_score": 0.5, "device_reuse_score": 0.25}, 30, "Medium",
         ("PAYMENT_FAIL_SPIKE", "PINCODE_REUSE", "DEVICE_REUSE"), "MONITOR"),
        ({"high_discount_flag": 1, "new_user_flag": 1, "new_user_plus_coupon": 1}, 35, "Medium",
         ("HIGH_DISCOUNT", "NEW_USER_COUPON", "NEW_USER"), "SOFT_FRICTION_OTP"),
        ({"new_user_flag": 1, "new_user_plus_coupon": 1, "coupon_device_reuse_flag": 1, "pincode_reuse_score": 0.25,
          "device_reuse_score": 1}, 51, "High", ("COUPON_DEVICE_REUSE", "DEVICE_REUSE", "NEW_USER_COUPON"),
         "HOLD_FOR_MANUAL_REVIEW"),
        ({"payment_failed_attempts_score": 1, "high_rto_pincode_flag": 1, "refund_history_user_flag": 1,
          "cod_flag": 1}, 53, "High", ("PAYMENT_FAIL_SPIKE", "HIGH_RTO_PINCODE", "REFUND_HISTORY"),
         "CALL_VERIFICATION"),
        ({"high_discount_flag": 1, "coupon_repeat_user_flag": 1, "high_rto_pincode_flag": 1,
          "refund_history_user_flag": 1}, 53, "High", ("HIGH_DISCOUNT", "HIGH_RTO_PINCODE", "COUPON_REPEAT_USER"),
         "MANUAL_REVIEW"),
        ({c: 1 for c in SIGNALS if c != "discount_severity_score"}, 100, "High",
         ("PAYMENT_FAIL_SPIKE", "HIGH_DISCOUNT", "COUPON_DEVICE_REUSE"), "CALL_VERIFICATION"),
    ],
)
def test_score_cases(spark, signals, score, band, reasons, action):
    df = scoring.add_score(_fact(spark, **signals)).withColumn("action", scoring.recommended_action())
    r = df.first()
    assert (r["risk_score"], r["risk_band"]) == (score, band)
    assert (r["reason_1"], r["reason_2"], r["reason_3"]) == reasons
    assert r["action"] == action


def test_unreachable_rto_rule_still_applies(spark):
    df = spark.createDataFrame([("High", "HIGH_RTO_PINCODE", "COD_ORDER", "")], "risk_band string, reason_1 string, "
                               "reason_2 string, reason_3 string")
    assert df.select(scoring.recommended_action()).first()[0] == "OTP_ADDRESS_CONFIRMATION"


def test_product_feed_shapes(spark):
    payloads = [
        '[{"id": 7}, 5, {"product_id": "", "sku": "s", "product_category": "Toys"}]',
        '{"products": [{"sku": " P1 ", "category": "Home"}, "junk", null]}',
        '{"id": 0, "sku": "Z9", "category": false, "product_category": "Books"}',
        "not json",
        "null",
        "42",
        "{}",
        '{"product_id": 12, "category": "Home"}',
        '{"product_id": 12, "category": "home"}',
    ]
    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "feed_id bigint, payload string")
    got = sorted(tuple(r) for r in flatten_product_feed(feed).collect())
    assert got == [("12", "Home"), ("12", "home"), ("7", "unknown"), ("P1", "Home"), ("Z9", "Books"), ("s", "Toys")]


def test_columns_are_found_under_other_spellings(spark):
    raw = spark.createDataFrame([(7, "x", " failed ", 2.0)], "` Order-ID ` bigint, `Payment ID` string, payment_status string, netAmount double")
    with pytest.raises(ValueError, match="refund_id"):
        name_columns(raw, "refunds")
    named = name_columns(raw.withColumn("payment_id", F.lit(3)), "payments").first().asDict()
    assert named == {"order_id": 7, "payment_id": 3, "status": " failed "}


def test_orders_with_a_renamed_key_are_all_kept(spark, sf_small):
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    count = lambda df: cleaning.clean_orders(RawInputs.from_frames({"shop_orders": df}).orders).count()
    assert count(orders.withColumnRenamed("order_id", " Order-ID ")) == count(orders) > 100


def test_keep_latest_null_time_wins(spark):
    rows = [(1, dt.datetime(2026, 1, 1, 9), 0), (1, dt.datetime(2026, 1, 1, 10), 1), (1, None, 2),
            (2, dt.datetime(2026, 1, 1, 9), 0), (2, dt.datetime(2026, 1, 1, 9), 5)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, _src_row bigint")
    got = {r["k"]: r["_src_row"] for r in keep_latest(df, ["k"], "ts").collect()}
    assert got == {1: 2, 2: 5}


def test_discount_pct_and_cleaning(spark):
    # Made-up order rows: padded, recased and missing values on purpose.
    rows = [
        (1, 0.0, 5.0, 1.0, " COD\t", None, None, "  "),
        (2, 100.0, -5.0, 105.0, None, " Sale10 ", "Pune", None),
        (3, 100.0, 150.0, -50.0, "upi", "", None, " 560001 "),
        (4, float("nan"), None, None, "Card", None, None, "x"),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, gross_amount double, discount_amount double, "
                                     "net_amount double, payment_method string, coupon_id string, "
                                     "shipping_city string, shipping_pincode string")
    df = df.withColumns({"user_id": F.lit(None).cast("bigint"), "session_id": F.lit(None).cast("bigint"),
                         "order_ts": F.lit(None).cast("timestamp_ntz"), "order_status": F.lit("placed"),
                         "_src_file": F.lit(""), "_src_row": F.col("order_id")})
    got = {r["order_id"]: r for r in cleaning.clean_orders(df).collect()}
    assert [got[i]["discount_pct"] for i in (1, 2, 3, 4)] == [0.0, 0.0, 150.0, 0.0]
    assert got[1]["payment_method"] == "cod" and got[2]["payment_method"] == "unknown"
    assert got[1]["coupon_id"] == "none" and got[2]["coupon_id"] == "sale10" and got[3]["coupon_id"] == ""
    assert got[1]["shipping_pincode"] == "" and got[2]["shipping_pincode"] == "unknown"
    assert got[3]["shipping_pincode"] == "560001"
    assert got[4]["net_amount"] == 0.0 and got[4]["gross_amount"] == 0.0


def test_week_start_and_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 8, 3, 23), dt.datetime(2025, 8, 3, 23) - dt.timedelta(days=7, hours=23))],
        "ts timestamp_ntz, signup timestamp_ntz",
    )
    r = df.select(week_start("ts").alias("w"), days_between("signup", "ts").alias("d")).first()
    assert r["w"] == dt.date(2025, 7, 28) and r["d"] == 7
    cases = [(dt.timedelta(days=8), 8), (dt.timedelta(hours=-1), -1)]
    for delta, want in cases:
        d = spark.createDataFrame([(dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1) + delta)], "a timestamp_ntz, "
                                  "b timestamp_ntz").select(days_between("a", "b")).first()[0]
        assert d == want


def test_text_timestamps(spark):
    texts = ["2026-07-16 04:35", "2026-07-14T13:09:05Z", "07/03/2026 17:45", "2026-03-18 20:06:01",
             "N/A", "", None, "pending", "0000-00-00 00:00:00", " 2026-02-02T15:06 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_timestamp("t")).collect()]
    assert got == [
        dt.datetime(2026, 7, 16, 4, 35), dt.datetime(2026, 7, 14, 13, 9, 5), dt.datetime(2026, 3, 7, 17, 45),
        dt.datetime(2026, 3, 18, 20, 6, 1), None, None, None, None, None, dt.datetime(2026, 2, 2, 15, 6),
    ]


def test_status_flags(spark):
    df = spark.createDataFrame([(1, "Undelivered"), (2, " RTO_DELIVERED"), (3, None)], "order_id bigint, status string")
    got = {r["order_id"]: (r["rto_flag"], r["delivered_flag"]) for r in rollups.shipment_rollup(df).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (0, 0)}
    pay = spark.createDataFrame([(1, "FAILED"), (1, "cancelled_payment_failed"), (1, " success "), (1, None)],
                                "order_id bigint, status string")
    r = rollups.payment_rollup(pay).first()
    assert (r["payment_attempts"], r["failed_attempts"], r["success_attempts"]) == (4, 2, 1)
    assert r["payment_failed_attempts_score"] == 0.65


def test_top_category_tie_and_refund_reversal(spark):
    lines = spark.createDataFrame([(1, "Toys", 2.0), (1, "Books", 1.0), (1, "books", 1.0), (2, None, 1.0)],
                                  "order_id bigint, category string, qty double")
    got = {r[0]: r[1] for r in rollups.top_category(lines).collect()}
    assert got == {1: "books", 2: "unknown"}
    refunds = spark.createDataFrame([(1, 10.0), (1, -10.0), (2, None), (3, 5.0)], "order_id bigint, refund_amount double")
    got = {r["order_id"]: (r["refund_flag"], r["refund_amount"]) for r in rollups.refund_rollup(refunds).collect()}
    assert got == {1: (0, 0.0), 2: (0, 0.0), 3: (1, 5.0)}


@pytest.mark.parametrize("n, z, flagged", [(4, 0.0, 0), (7, 2.449, 0), (8, 2.646, 1)])
def test_zscore_cases(spark, n, z, flagged):
    from orderlens.operators import signals

    rows = [(i, "toys", 10.0) for i in range(n - 1)] + [(n, "toys", 100.0)]
    df = spark.createDataFrame(rows, "order_id bigint, top_category string, net_amount double")
    df = df.join(signals.category_stats(df), "top_category").withColumn("net_amount_z", signals.zscore())
    r = df.where("order_id = %d" % n).first()
    assert r["net_amount_z"] == pytest.approx(z, abs=1e-3)
    assert int(abs(r["net_amount_z"]) >= 2.5) == flagged


def test_validation_flags_duplicate_coupon_percent(spark):
    fact = spark.createDataFrame([(1, "x", 10), (1, "x", 10), (2, "none", 5)],
                                 "order_id bigint, coupon_id string, risk_score int")
    report = validation.validate_fact(fact).first()
    assert report["surplus_rows"] == 1 and not report["valid"]
    with pytest.raises(validation.FactValidationError, match="1 surplus rows"):
        validation.raise_if_invalid(report)


def test_coupon_lookup_collapses_case_and_padding(spark):
    rows = [("SAVE10", 10.0), ("SAVE10", 10.0), (" save10 ", 10.0), ("TWO", 5.0), ("two", 6.0), (None, None)]
    df = spark.createDataFrame(rows, "coupon_id string, discount_pct double")
    got = sorted(tuple(r) for r in cleaning.coupon_lookup(df).collect())
    assert got == [("none", None), ("save10", 10.0), ("two", 5.0), ("two", 6.0)]


def test_global_rank_matches_row_number_with_hot_value(spark):
    # A third of the rows share one (score, amount) pair, so ties are split on the later keys.
    rows = [(i, 50 if i % 3 == 0 else i % 101, 10.0 if i % 3 == 0 else float(i % 17),
             None if i % 29 == 0 else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i % 500)) for i in range(3000)]
    df = spark.createDataFrame(rows, "order_id bigint, risk_score int, net_amount double, order_ts timestamp_ntz")
    order = [F.col("risk_score").desc(), F.col("net_amount").desc(), F.col("order_ts").asc_nulls_last(),
             F.col("order_id").asc()]
    got = {r["order_id"]: r["rank"] for r in global_rank(df, order, num_partitions=7).collect()}
    pdf = df.toPandas()
    pdf["ts_null"] = pdf["order_ts"].isna()
    pdf = pdf.sort_values(["risk_score", "net_amount", "ts_null", "order_ts", "order_id"],
                          ascending=[False, False, True, True, True])
    want = {oid: i + 1 for i, oid in enumerate(pdf["order_id"])}
    assert got == want
    head = {r["order_id"]: r["rank"] for r in top_rows(df, order, 25).collect()}
    assert head == {k: v for k, v in want.items() if v <= 25}


def test_text_times_outside_the_layouts_are_null(spark):
    texts = ["2026-03-01 10:20", "2026-03-01T10:20:30Z", "01/03/2026 10:20", "2026-03-01 10:20:30.5", "2026-03-01 10:20Z", "N/A"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_text_timestamp("t")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 10, 20), dt.datetime(2026, 3, 1, 10, 20, 30), dt.datetime(2026, 3, 1, 10, 20), None, None, None]


def test_leftovers_of_an_interrupted_batch_are_ignored(spark):
    log = BatchLog(run_folder(spark, "test-log"), "k bigint")
    rows = spark.range(10).withColumnRenamed("id", "k")
    # Files without a completion marker, as an interrupted write leaves them.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.folder(0)}/stopped")
    assert log.read(spark).count() == 0
    log.append(rows, 0)
    log.append(rows, 0)
    assert sorted(r.k for r in log.read(spark).collect()) == list(range(10))


def test_upsert_resumes_after_an_interrupted_batch(spark, sf_small):
    orders = load_inputs(spark, sf_small).orders
    batches = [orders.where("_src_row % 2 = 0"), orders.where("_src_row % 2 = 1")]
    store = run_folder(spark, "test-orders")
    upsert_orders(spark, store, batches[:1], 4)
    cut = upsert_orders(spark, run_folder(spark, "test-orders"), batches, 4).withColumn("bucket", F.lit(1))
    cut.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("bucket").parquet(f"{store}/v=1/stopped")
    merged = upsert_orders(spark, store, batches, 4)
    assert merged.count() == orders.select("order_id").distinct().count()


def test_small_devices_are_counted_within_five_percent(spark):
    sessions = spark.range(200_000).selectExpr("CAST(id % 20000 AS string) AS device_id", "id * 7919 AS user_id")
    assert device_users_estimate(sessions).where("abs(users_estimate - 10) > 0.5 OR sessions != 10").count() == 0
