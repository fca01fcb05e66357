"""Streaming versions of the per-order rollups, session tables and alerts.

Each job reads a folder of arriving parquet files with Structured Streaming,
keeps its progress in a checkpoint folder, and maintains a stored table
through an exactly-once ``foreachBatch`` sink.  ``trigger`` defaults to
``availableNow`` (process what has arrived, then stop), which is how a
scheduled incremental job runs; pass ``{"processingTime": "1 minute"}`` for a
continuously running one.  A micro-batch takes ``files_per_batch`` arrived files
of each source.  Every job returns the current stored result as a
DataFrame, equal to the batch result over all rows seen so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import lower_text, strip_text
from orderlens.operators import cleaning
from orderlens.operators.rollups import failed_attempts_score, payment_flags
from orderlens.plans.fact import scored_orders
from orderlens.plans.queue import with_action
from orderlens.sources.tables import ARRIVAL_SCHEMAS, SCHEMAS, RawInputs, conform, standardize
from orderlens.streaming.store import BatchLog, file_stream, latest_per_key, run_until_caught_up

LATENESS = "INTERVAL 7 DAYS"


def _start(stream: DataFrame, sink, checkpoint: str, trigger: dict | None, output_mode: str = "append") -> None:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    run_until_caught_up(writer.start())


# Payments ---------------------------------------------------------------------


def payment_rollup_stream(spark: SparkSession, source: str, state: str, trigger: dict | None = None, files_per_batch: int = 1) -> DataFrame:
    """Per-order attempts, failures and successes kept current from the payment stream.

    A stateful streaming aggregation (update mode) holds the running counts in
    the state store; each micro-batch's changed orders go to the stored log,
    and the current table is the latest row per order.
    """
    log = BatchLog(f"{state}/table", "order_id bigint, payment_attempts bigint, failed_attempts bigint, "
                                     "success_attempts bigint")
    payments = payment_flags(file_stream(spark, source, SCHEMAS["payments"], files_per_batch))
    counts = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.sum("is_failed").cast("bigint").alias("failed_attempts"),
        F.sum("is_success").cast("bigint").alias("success_attempts"),
    )
    _start(counts, lambda df, bid: log.append(df, bid), f"{state}/checkpoint", trigger, "update")
    current = latest_per_key(log.read(spark), ["order_id"], [F.col("batch_id").desc()])
    return current.select(
        "order_id", "payment_attempts", "failed_attempts", "success_attempts",
        failed_attempts_score().alias("payment_failed_attempts_score"),
    )


def card_testing_alerts_stream(
    spark: SparkSession, source: str, orders: DataFrame, state: str, min_failed: int = 3, trigger: dict | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Accounts with at least ``min_failed`` failed attempts in one clock hour.

    ``orders`` are the raw orders; each attempt takes the user of its cleaned
    order.  Failed attempts are logged per micro-batch; after each batch the
    touched (user, hour) keys are re-counted over the log and keys crossing the
    threshold for the first time are appended to the alert log, so every alert
    is emitted once.  The returned table holds the final counts.
    """
    users = cleaning.clean_orders(orders).where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    failed_log = BatchLog(f"{state}/failed", "user_id bigint, window_start timestamp_ntz, order_id bigint")
    alert_log = BatchLog(f"{state}/alerts", "user_id bigint, window_start timestamp_ntz, failed_attempts bigint, "
                                            "orders bigint")
    stream = file_stream(spark, source, SCHEMAS["payments"], files_per_batch).where(
        F.col("ingested_at") <= F.col("payment_ts") + F.expr(LATENESS)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        failed = (
            batch.where(lower_text("status").contains("fail"))
            .join(users, "order_id")
            .select("user_id", F.date_trunc("hour", "payment_ts").cast("timestamp_ntz").alias("window_start"),
                    "order_id")
        )
        failed_log.append(failed, batch_id)
        touched = failed.select("user_id", "window_start").distinct()
        counts = (
            failed_log.read(batch.sparkSession)
            .join(touched, ["user_id", "window_start"], "left_semi")
            .groupBy("user_id", "window_start")
            .agg(F.count(F.lit(1)).alias("failed_attempts"), F.count_distinct("order_id").alias("orders"))
            .where(F.col("failed_attempts") >= min_failed)
        )
        emitted = alert_log.read(batch.sparkSession).where(F.col("batch_id") != batch_id)
        new = counts.join(emitted.select("user_id", "window_start"), ["user_id", "window_start"], "left_anti")
        alert_log.append(new, batch_id)

    _start(stream, sink, f"{state}/checkpoint", trigger)
    final = (
        failed_log.read(spark)
        .groupBy("user_id", "window_start")
        .agg(F.count(F.lit(1)).alias("failed_attempts"), F.count_distinct("order_id").alias("orders"))
        .where(F.col("failed_attempts") >= min_failed)
    )
    return final


# Sessions ---------------------------------------------------------------------

SESSION_COLUMNS = ("session_id", "user_id", "session_ts", "device_id", "device_type", "channel", "ingested_at")


def session_dedup_stream(spark: SparkSession, source: str, state: str, trigger: dict | None = None, files_per_batch: int = 1) -> DataFrame:
    """Latest version of each session, kept as rows arrive (late rows however late)."""
    schema = ", ".join(f"{c} {t}" for c, t in (
        ("session_id", "bigint"), ("user_id", "bigint"), ("session_ts", "timestamp_ntz"), ("device_id", "string"),
        ("device_type", "string"), ("channel", "string"), ("ingested_at", "timestamp_ntz"),
    ))
    log = BatchLog(f"{state}/table", schema)
    stream = file_stream(spark, source, SCHEMAS["shop_sessions"], files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stripped = batch.select(
            "session_id", "user_id", "session_ts", strip_text("device_id").alias("device_id"),
            strip_text("device_type").alias("device_type"), strip_text("channel").alias("channel"), "ingested_at",
        )
        log.append(latest_per_key(stripped, ["session_id"], [F.col("session_ts").desc_nulls_first(),
                                                            F.col("ingested_at").desc()]), batch_id)

    _start(stream, sink, f"{state}/checkpoint", trigger)
    order = [F.col("session_ts").desc_nulls_first(), F.col("batch_id").desc(), F.col("ingested_at").desc()]
    return latest_per_key(log.read(spark), ["session_id"], order).select(*SESSION_COLUMNS)


def _membership_stream(
    spark: SparkSession, source: str, state: str, keys: dict[str, F.Column], trigger: dict | None, files_per_batch: int
) -> DataFrame:
    """Log distinct (keys, session_id, user_id) members of on-time sessions; return the log."""
    names = list(keys)
    types = {"window_start": "timestamp_ntz", "event_date": "date"}
    schema = ", ".join(f"{k} {types.get(k, 'string')}" for k in names) + ", session_id bigint, user_id bigint"
    log = BatchLog(f"{state}/members", schema)
    stream = file_stream(spark, source, SCHEMAS["shop_sessions"], files_per_batch).where(
        F.col("ingested_at") <= F.col("session_ts") + F.expr(LATENESS)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        members = batch.select(*[c.alias(n) for n, c in keys.items()], "session_id", "user_id").distinct()
        log.append(members, batch_id)

    _start(stream, sink, f"{state}/checkpoint", trigger)
    return log.read(spark)


def hourly_channel_sessions_stream(spark: SparkSession, source: str, state: str,
                                   trigger: dict | None = None, files_per_batch: int = 1) -> DataFrame:
    """Sessions and accounts per (hour, channel), counting sessions up to seven days late."""
    keys = {
        "window_start": F.date_trunc("hour", "session_ts").cast("timestamp_ntz"),
        "channel": F.coalesce(lower_text("channel"), F.lit("unknown")),
    }
    members = _membership_stream(spark, source, state, keys, trigger, files_per_batch)
    return members.groupBy("window_start", "channel").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users")
    )


def device_daily_users_stream(spark: SparkSession, source: str, state: str, trigger: dict | None = None, files_per_batch: int = 1) -> DataFrame:
    """Sessions and distinct accounts per (device, day), exposing shared and farm devices."""
    keys = {
        "device_id": F.coalesce(strip_text("device_id"), F.lit("unknown")),
        "event_date": F.to_date("session_ts"),
    }
    members = _membership_stream(spark, source, state, keys, trigger, files_per_batch)
    return members.groupBy("device_id", "event_date").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users")
    )


# Refunds ----------------------------------------------------------------------


def refund_history_alerts_stream(
    spark: SparkSession, source: str, orders: DataFrame, state: str, min_orders: int = 2, trigger: dict | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Accounts with at least ``min_orders`` refunded orders, kept current as refunds arrive.

    Per-order refund sums are a stateful streaming aggregation; a reversal that
    brings an order's sum back to 0 un-refunds it, and the account leaves the
    result when its count drops below the threshold.
    """
    users = cleaning.clean_orders(orders).where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    log = BatchLog(f"{state}/orders", "order_id bigint, refund_amount double")
    stream = file_stream(spark, source, SCHEMAS["refunds"], files_per_batch)
    sums = stream.groupBy("order_id").agg(
        F.sum(F.coalesce(F.nanvl(F.col("refund_amount"), F.lit(0.0)), F.lit(0.0))).alias("refund_amount")
    )
    _start(sums, lambda df, bid: log.append(df, bid), f"{state}/checkpoint", trigger, "update")
    current = latest_per_key(log.read(spark), ["order_id"], [F.col("batch_id").desc()])
    refunded = current.where(F.col("refund_amount") > 0).join(users, "order_id")
    return (
        refunded.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("refunded_orders"))
        .where(F.col("refunded_orders") >= min_orders)
    )


# Orders -----------------------------------------------------------------------


def live_order_scoring_stream(
    spark: SparkSession, sources: dict[str, str], inputs: RawInputs, state: str, trigger: dict | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep the score of every order current as orders, payments, shipments and refunds arrive.

    ``sources`` names the folder of each arriving input; ``inputs`` supplies the others. All arrive in one
    query, so a batch sees them together. It logs its rows, scores the orders known so far, and stores the
    scores that are new or changed: a failed payment or a return also moves other orders of the same
    account, device, postcode or category. Returned is the latest stored score of every order, equal to
    the batch score over all rows that have arrived.
    """
    logs = {name: BatchLog(f"{state}/{name}", f"{SCHEMAS[name]}, _src_row bigint") for name in sources}
    scores = BatchLog(
        f"{state}/scores",
        "order_id bigint, risk_score int, risk_band string, reason_1 string, reason_2 string, reason_3 string, "
        "recommended_action string",
    )

    def arrivals(name: str) -> DataFrame:
        """The input's rows in a column of its name, beside an empty column for each other input."""
        rows = file_stream(spark, sources[name], ARRIVAL_SCHEMAS[name], files_per_batch)
        empty = {other: F.lit(None).cast(f"struct<{ARRIVAL_SCHEMAS[other]}>") for other in sources}
        return rows.select(*[(F.struct("*") if other == name else column).alias(other) for other, column in empty.items()])

    def known(name: str) -> DataFrame:
        if name not in logs:
            return inputs.table(name)
        return logs[name].read(spark).withColumn("_src_file", F.format_string("%020d", "batch_id")).drop("batch_id")

    def latest_scores(before: int | None = None) -> DataFrame:
        stored = scores.read(spark)
        stored = stored if before is None else stored.where(F.col("batch_id") < before)
        return latest_per_key(stored, ["order_id"], [F.col("batch_id").desc()]).drop("batch_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        for name, log in logs.items():
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            log.append(conform(standardize(rows), name).withColumn("_src_row", F.monotonically_increasing_id()), batch_id)
        before = latest_scores(batch_id)
        current = with_action(scored_orders(RawInputs(known))).select(before.columns)
        scores.append(current.subtract(before), batch_id)

    _start(reduce(DataFrame.union, map(arrivals, sources)), sink, f"{state}/checkpoint", trigger)
    return latest_scores()
