"""Reading CSV files and product documents, and writing CSV tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from orderlens.plans import batch, snapshots
from orderlens.plans.snapshots import Snapshots
from orderlens.plans.tables_io import read_written, write_table
from orderlens.sources.product_feed import flatten_product_feed
from orderlens.sources.tables import load_inputs, load_table


def test_csv_cells(spark, tmp_path):
    (tmp_path / "shop_orders.csv").write_text(
        ' Order-ID ,created_at,order_ts,Shipping City,coupon_id,net_amount\n'
        '1,03/02/2026 10:05,2026-02-03 10:00:00.123456,"a ""b"", c\nd",n/a,12.5\n'
        '2,pending,,None,  ,NaN\n'
    )
    first, second = load_table(spark, str(tmp_path), "shop_orders", "csv").orderBy("order_id").collect()
    assert (first["shipping_city"], first["coupon_id"], first["net_amount"]) == ('a "b", c\nd', None, 12.5)
    assert first["order_ts"].microsecond == 123456 and first["created_at"].hour == 10
    # White space alone is a value, which stripping empties; the words for missing values are null.
    assert (second["shipping_city"], second["coupon_id"], second["net_amount"]) == (None, "", None)
    assert second["order_ts"] is None and second["created_at"] is None


@pytest.mark.parametrize("wrap", [lambda p: p, lambda p: {"products": p}])
def test_product_document(spark, tmp_path, wrap):
    products = [{"product_id": "A", "category": "Toys"}, {"id": 7}, None, 3, "text", {"sku": " B ", "products": None}]
    (tmp_path / "product_feed.json").write_text(json.dumps(wrap(products), indent=2))
    feed = load_table(spark, str(tmp_path), "product_feed", "csv")
    got = {tuple(r) for r in flatten_product_feed(feed).collect()}
    assert got >= {("A", "Toys"), ("7", "unknown")} and len(got) <= 3


def test_written_csv_comes_back_and_is_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 'a, "b"\nc', 0.1), (2, None, None)], "id long, text string, x double")
    rows = rows.withColumn("at", F.expr("timestamp_ntz'2026-02-03 10:00:00.123456'"))
    for _ in range(2):
        assert write_table(rows, path, "csv") == 2
    got = read_written(spark, path, rows.schema, "csv").orderBy("id").collect()
    assert [tuple(r)[:3] for r in got] == [(1, 'a, "b"\nc', 0.1), (2, "", None)]
    assert got[0]["at"].microsecond == 123456


def test_missing_file_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_users"):
        batch.csv_batch_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(FileNotFoundError, match="product_feed"):
        load_inputs(spark, str(tmp_path), "csv").product_feed


def test_batch_publishes_all_tables_or_none(spark, sf_small, tmp_path, monkeypatch):
    out = Snapshots(str(tmp_path))
    first = {tuple(r) for r in batch.risk_batch_run(load_inputs(spark, sf_small), out.root).collect()}
    assert len(first) == 5
    state = lambda: {(r["table_name"], out.read(spark, r["table_name"]).count()) for r in out.manifest(spark).collect()}
    assert state() == first
    fact = out.read(spark, "fact_orders_enriched")
    with pytest.raises(RuntimeError, match="surplus"):
        batch.publish(fact.union(fact), out.root)
    assert state() == first

    # A run that stops between two tables.
    written = []

    def write_two(df, path, fmt):
        if len(written) == 2:
            raise OSError("disk full")
        written.append(path)
        return write_table(df, path, fmt)

    smaller = fact.where("order_id % 2 = 0")
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "write_table", write_two)
        with pytest.raises(OSError):
            batch.publish(smaller, out.root)
    assert len(written) == 2 and state() == first

    second = {tuple(r) for r in batch.publish(smaller, out.root).collect()}
    assert state() == second != first
    assert out.read(spark, "fact_orders_enriched", version=1).count() == fact.count()
    with pytest.raises(FileNotFoundError):
        Snapshots(str(tmp_path / "none")).read(spark, "kpi_weekly")


def test_undeclared_columns_are_landed(spark, tmp_path):
    rows = spark.createDataFrame([(1, " x ", 2.5, "a")], "refund_id long, ` Gift-Note ` string, netAmount double, `order id` string")
    rows.write.parquet(str(tmp_path / "refunds.parquet"))
    landed = load_table(spark, str(tmp_path), "refunds", others=True)
    assert landed.select("refund_id", "gift_note", "netamount").first() == (1, "x", 2.5)
    assert "netamount" not in load_table(spark, str(tmp_path), "refunds").columns
