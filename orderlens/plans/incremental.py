"""The nightly batch from newly arrived rows alone.

Each load is merged into a compact state: the latest version of every order, account and session, sums per order
for payments, refunds, shipments and lines, and the product pairs seen so far. All of it merges the same way
however rows are split into loads, so the outputs are those of a full rebuild. Earlier raw rows are never read
again. The fact is then scored anew from the state, because one order can move the statistics, and with them
the scores, of every order of its category, postcode and device.

State and outputs are published as one snapshot. A load that stops midway leaves both as they were and can
simply be given again; one that was taken in already is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import coerce_double
from orderlens.functions.text import strip_text
from orderlens.operators import rollups
from orderlens.operators.dedup import keep_latest
from orderlens.plans import batch
from orderlens.plans import fact as fact_plan
from orderlens.plans.snapshots import Snapshots
from orderlens.sources.tables import RawInputs

#: Key and time of the inputs whose latest version per key counts.
VERSIONED = {"shop_orders": ("order_id", "order_ts"), "shop_users": ("user_id", "signup_ts"), "shop_sessions": ("session_id", "session_ts")}


def _sums(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in columns])


def _arrived(load: RawInputs, number: int) -> dict[str, DataFrame]:
    """The load in the shape of the state. Rows of later loads count as later in table order."""
    later = F.concat(F.lit(f"{number:012d}/"), F.coalesce("_src_file", F.lit("")))
    lines = load.items.select("order_id", strip_text("product_id").alias("product_id"), coerce_double("qty", 1.0).alias("qty"))
    return {
        **{name: load.table(name).withColumn("_src_file", later) for name in VERSIONED},
        "lines": lines,
        "payments": rollups.payment_rollup(load.payments).drop("payment_failed_attempts_score"),
        "refunds": rollups.refund_rollup(load.refunds).drop("refund_flag"),
        "shipments": rollups.shipment_rollup(load.shipments),
        "products": fact_plan.product_catalog(load),
        "coupons": load.coupons,
    }


#: How the state and a load become the new state.
MERGE: dict[str, Callable[[DataFrame], DataFrame]] = {
    **{name: lambda df, key=key, at=at: keep_latest(df, [key], at) for name, (key, at) in VERSIONED.items()},
    "lines": lambda df: df.groupBy("order_id", "product_id").agg(F.sum("qty").alias("qty")),
    "payments": _sums("payment_attempts", "failed_attempts", "success_attempts"),
    "refunds": _sums("refund_amount"),
    "shipments": lambda df: df.groupBy("order_id").agg(F.max("rto_flag").alias("rto_flag"), F.max("delivered_flag").alias("delivered_flag")),
    "products": DataFrame.distinct,
    "coupons": DataFrame.distinct,
}


def known_inputs(state: dict[str, DataFrame]) -> RawInputs:
    """The state as inputs of the fact, with its sums in place of the rows that they came from."""
    lines = rollups.categorised_lines(state["lines"], state["products"])
    ready = {
        "items": rollups.item_rollup(lines),
        "top_category": rollups.top_category(lines),
        "payments": state["payments"].withColumn("payment_failed_attempts_score", rollups.failed_attempts_score()),
        "refunds": state["refunds"].withColumn("refund_flag", (F.col("refund_amount") > 0).cast("int")),
        "shipments": state["shipments"],
    }
    return RawInputs(state.__getitem__, ready, one_version=True)


def take_in(load: RawInputs, load_id: str, outputs: Snapshots) -> DataFrame:
    """Merge one load and publish the five outputs anew; returns the manifest of the current snapshot."""
    spark = load.orders.sparkSession
    current = outputs.manifest(spark).collect()
    version = current[0]["version"] if current else 0
    loads = spark.createDataFrame([(load_id,)], "load_id string")
    if current:
        before = outputs.read(spark, "state_loads", version)
        if not before.where(F.col("load_id") == load_id).isEmpty():
            return outputs.manifest(spark, version)
        loads = before.union(loads)
    draft = outputs.draft(spark)
    state = {}
    for name, rows in _arrived(load, version + 1).items():
        rows = outputs.read(spark, f"state_{name}", version).unionByName(rows) if current else rows
        state[name] = draft.write(f"state_{name}", MERGE[name](rows))
    draft.write("state_loads", loads)
    fact = draft.write("fact_orders_enriched", fact_plan.fact_orders_enriched(known_inputs(state)))
    for name, df in batch.curated_tables(fact).items():
        if df is not fact:
            draft.write(name, df)
    return draft.publish()
