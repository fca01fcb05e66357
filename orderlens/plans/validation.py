"""Grain and range checks of the scored fact; the batch stops when they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class FactValidationError(RuntimeError):
    """The scored fact breaks its grain or score range."""


def validate_fact(fact: DataFrame) -> DataFrame:
    """One row of violation counts: surplus rows per order, null ids, scores outside 0-100."""
    if "order_id" not in fact.columns:
        raise FactValidationError("the fact has no order_id column")
    a = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).alias("scores_out_of_range"),
    )
    surplus = F.col("fact_rows") - F.col("distinct_orders")
    return a.select(
        "fact_rows",
        "distinct_orders",
        surplus.alias("surplus_rows"),
        "null_order_ids",
        "scores_out_of_range",
        ((surplus == 0) & (F.col("null_order_ids") == 0) & (F.col("scores_out_of_range") == 0)).alias("valid"),
    )


def raise_if_invalid(report: Row) -> None:
    """Raise naming the surplus count (and the other violations) when the report is not valid."""
    if report["valid"]:
        return
    raise FactValidationError(
        f"fact validation failed: {report['surplus_rows']} surplus rows for repeated order_id, "
        f"{report['null_order_ids']} null order ids, {report['scores_out_of_range']} scores outside 0-100"
    )
