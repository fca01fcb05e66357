"""Loads taken in one by one end where a full rebuild does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import fact as fact_plan
from orderlens.plans import snapshots
from orderlens.plans.incremental import take_in
from orderlens.plans.snapshots import Snapshots
from orderlens.sources.tables import INPUT_NAMES, RawInputs


def test_loads_in_any_split_equal_a_rebuild(spark, sf_small, tmp_path, monkeypatch):
    frames = {name: spark.read.parquet(f"{sf_small}/{name}.parquet").coalesce(1) for name in INPUT_NAMES}
    indexed = {name: df.withColumn("_at", F.monotonically_increasing_id()) for name, df in frames.items()}
    sizes = {name: df.count() for name, df in frames.items()}
    # Every table is cut elsewhere: refunds and payments come before their orders, products after their lines.
    cut = {name: sizes[name] * (3 + i) // 13 for i, name in enumerate(INPUT_NAMES)} | {"refunds": sizes["refunds"], "product_feed": 0}
    loads = [
        RawInputs.from_frames({name: df.where(condition.format(cut[name])).drop("_at") for name, df in indexed.items()})
        for condition in ("_at < {}", "_at >= {}")
    ]
    out = Snapshots(str(tmp_path))
    take_in(loads[0], "first", out)
    early = out.read(spark, "fact_orders_enriched").count()

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "write_table", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            take_in(loads[1], "second", out)
    assert out.manifest(spark).first()["version"] == 1 and out.read(spark, "fact_orders_enriched").count() == early

    assert take_in(loads[1], "second", out).first()["version"] == 2
    assert take_in(loads[1], "second", out).first()["version"] == 2  # given again: nothing changes
    rounded = lambda df: {
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()
    }
    got = rounded(out.read(spark, "fact_orders_enriched"))
    want = rounded(fact_plan.fact_orders_enriched(RawInputs.from_frames(frames)))
    assert len(got) > early and got == want


def test_a_load_writes_its_state_and_fact_once(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlens.plans.fact.stored", lambda df, purpose: copies.append(purpose) or df)
    copies: list[str] = []
    written: list[str] = []
    write = snapshots.write_table
    monkeypatch.setattr(snapshots, "write_table", lambda df, path, fmt: written.append(path.rsplit("/", 1)[1]) or write(df, path, fmt))
    monkeypatch.setattr("orderlens.plans.incremental.stored", lambda df, purpose: copies.append(purpose) or df, raising=False)
    manifest = take_in(RawInputs.from_root(spark, sf_small), "only", Snapshots(str(tmp_path)))
    assert copies == ["order-base"]
    assert sorted(written) == sorted(r["table_name"] for r in manifest.collect()) and len(set(written)) == len(written)
