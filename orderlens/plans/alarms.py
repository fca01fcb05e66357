"""Daily alarms on the rates of refunds, returns, payment failures and cancellations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import lower_text
from orderlens.plans.segments import ALL

#: Earlier dates that a usual rate needs, and the level above which a date raises an alarm.
LEAST_DATES = 28
ALARM_ABOVE = 5.0


def alarm_levels(days: Column | str) -> Column:
    """The cumulative sum after each of ``days``, structs of counted, orders and expected in order of date.

    For each counted order it climbs by ln 2, and it falls by the number expected, so it stays near 0 until the rate
    nears twice the usual one. A date after an alarm starts from 0, as does one without a usual rate.
    """

    def step(levels: Column, day: Column) -> Column:
        last = F.coalesce(F.try_element_at(levels, F.lit(-1)), F.lit(0.0))
        start = F.when(last > ALARM_ABOVE, 0.0).otherwise(last)
        level = F.greatest(F.lit(0.0), start + day["counted"] * math.log(2) - day["orders"] * day["expected"])
        return F.concat(levels, F.array(F.when(day["expected"].isNull(), 0.0).otherwise(level)))

    return F.aggregate(days, F.array().cast("array<double>"), step)


def kpi_alarms_daily(orders: DataFrame) -> DataFrame:
    """Per KPI, payment method and date: the rate, the usual rate of all earlier dates, and whether it raises an alarm.

    ``orders`` are cleaned orders with refund_flag, rto_flag and failed_attempts; those without a time are left out.
    'ALL' stands for all payment methods. Only rows per date and method are sorted, never orders.
    """
    counted = {
        "refund": F.col("refund_flag") == 1,
        "rto": F.col("rto_flag") == 1,
        "payment_failure": F.col("failed_attempts") > 0,
        "cancellation": lower_text("order_status") == "cancelled",
    }
    dated = orders.where("order_ts IS NOT NULL").withColumn("order_date", F.to_date("order_ts"))
    by_date, method = F.col("order_date"), F.col("payment_method")
    days = dated.groupingSets([[by_date, method], [by_date]], by_date, method).agg(
        F.when(F.grouping("payment_method") == 1, ALL).otherwise(method).alias("method"),
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(rule).alias(kpi) for kpi, rule in counted.items()],
    )
    rows = days.unpivot(["method", "order_date", "orders"], list(counted), "kpi", "counted")
    earlier = Window.partitionBy("kpi", "method").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.when(F.count(F.lit(1)).over(earlier) >= LEAST_DATES, F.sum("counted").over(earlier) / F.sum("orders").over(earlier))
    series = rows.withColumn("expected", usual).groupBy("kpi", "method").agg(
        F.array_sort(F.collect_list(F.struct("order_date", "counted", "orders", "expected"))).alias("days")
    )
    each = series.select("kpi", "method", F.explode(F.arrays_zip("days", alarm_levels("days").alias("level"))).alias("at"))
    day, level = F.col("at.days"), F.col("at.level")
    return each.select(
        "kpi", F.col("method").alias("payment_method"), day["order_date"].alias("order_date"), day["orders"].alias("orders"),
        (day["counted"] / day["orders"]).alias("rate"), day["expected"].alias("expected_rate"),
        level.alias("alarm_level"), (level > ALARM_ABOVE).alias("alarm"),
    )
