"""Batch entry points: landing the raw inputs, the nightly risk batch and the dashboard export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import top_rows
from orderlens.plans import fact as fact_plan
from orderlens.plans import patterns, queue, validation, views, weekly
from orderlens.plans.snapshots import Snapshots
from orderlens.plans.tables_io import write_table
from orderlens.session import stored
from orderlens.sources.tables import INPUT_NAMES, RawInputs, load_inputs, load_table


def _written(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, rows bigint")


def land_raw_inputs(spark: SparkSession, root: str, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Read each input, normalise names and text, parse times, and land it as a typed table.

    Landing keeps every row and, beside the declared columns, every other one.  A missing input raises
    naming it before anything is written.
    """
    frames = {name: load_table(spark, root, name, fmt, others=True) for name in INPUT_NAMES}
    counts = []
    for name, df in frames.items():
        typed = df.drop("_src_file", "_src_row")
        counts.append((name, write_table(typed, f"{output_root.rstrip('/')}/{name}")))
    return _written(spark, counts, "table_name")


def risk_batch_run(inputs: RawInputs, output_root: str) -> DataFrame:
    """Build, validate, then publish the five curated tables in place of the earlier ones.

    The scored fact is stored once in the shared checkpoint folder, so the
    validation and the four downstream tables read that copy and an executor
    loss does not recompute the whole fact.  Nothing is written to
    ``output_root`` unless validation passes, and readers of its ``Snapshots``
    go over to all five new tables at once.
    """
    return publish(stored(fact_plan.fact_orders_enriched(inputs), "fact"), output_root)


def publish(fact: DataFrame, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Validate a stored fact, then publish it and the four tables derived from it together; rows per table."""
    return Snapshots(output_root).publish(curated_tables(fact), fmt).select("table_name", "rows")


def curated_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """The five tables of the batch, from a stored fact that passes validation."""
    report = validation.validate_fact(fact).first()
    validation.raise_if_invalid(report)
    user_weekly = weekly.user_risk_weekly(fact)
    return {
        "fact_orders_enriched": fact,
        "fact_user_risk_weekly": user_weekly,
        "investigation_queue": queue.investigation_queue(fact),
        "kpi_weekly": weekly.kpi_weekly(user_weekly),
        "patterns_summary": patterns.patterns_summary(fact),
    }


def csv_batch_run(spark: SparkSession, root: str, output_root: str) -> DataFrame:
    """The batch from CSV files and one product document to CSV tables; returns the written fact."""
    inputs = load_inputs(spark, root, "csv")
    for name in INPUT_NAMES:
        inputs.table(name)  # a missing file fails here, before any work
    fact = stored(fact_plan.fact_orders_enriched(inputs), "fact")
    publish(fact, output_root, "csv")
    return Snapshots(output_root).read(spark, "fact_orders_enriched")


def sample_fact(fact: DataFrame, n: int = 2000) -> DataFrame:
    """The first ``n`` orders by time (null times last), then id."""
    order = [F.col("order_ts").asc_nulls_last(), F.col("order_id").asc()]
    return top_rows(fact, order, n, "_sample_rank").drop("_sample_rank")


def _head(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    return df.where(F.col(rank_col) <= n)


def dashboard_export(inputs: RawInputs, output_root: str, head: int = 50) -> DataFrame:
    """Write the dashboard's eleven named tables and return the rows of each.

    Summaries are written whole; ranked views are cut to their first ``head``
    rows by their own rank; the queue to its first 1,000 and the fact sample
    to its first 2,000 orders by time.
    """
    scored = fact_plan.scored_orders(inputs)
    spark = scored.sparkSession
    scored = stored(scored, "scored-orders")
    user_weekly = weekly.user_risk_weekly(scored)
    with_session = fact_plan.with_session(scored, inputs)
    sheets = {
        "Executive_Summary": views.executive_summary(scored),
        "KPI_Weekly": weekly.kpi_weekly(user_weekly),
        "Patterns": patterns.patterns_summary(scored),
        "Top_Coupons": _head(views.risk_by_coupon(scored), "view_rank", head),
        "By_Payment_Method": _head(views.risk_by_payment_method(scored), "view_rank", head),
        "By_Device": _head(views.risk_by_device(scored), "view_rank", head),
        "By_Channel": _head(views.risk_by_channel(with_session), "view_rank", head),
        "Investigation_Queue": queue.queue_head(scored, 1000),
        "Queue_Summary": queue.queue_summary(scored),
        "Controls_Impact": views.controls_impact(scored),
        # The sample is taken first, and a code listed with two percents doesn't repeat its orders.
        "Sample_Fact": fact_plan.enrich(sample_fact(scored), inputs).dropDuplicates(["order_id"]),
    }
    counts = [(name, write_table(df, f"{output_root.rstrip('/')}/{name}")) for name, df in sheets.items()]
    return _written(spark, counts, "sheet")

