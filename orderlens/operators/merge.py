"""Batch-by-batch upsert of order versions into a stored table keyed by order_id.

The store is bucketed by a hash of the key and versioned by batch:
``<store>/v=<batch>/<attempt>/bucket=<k>/`` holds the merged rows of bucket ``k`` after
that batch, written only for buckets the batch touches.  The current table
is, per bucket, its highest committed version.  Merging a batch therefore
rewrites only the buckets it touches, a replayed batch whose version is
already committed is skipped, and a restarted run resumes after the last
committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CLEAN_ORDER_COLUMNS, normalize_orders
from orderlens.operators.dedup import keep_latest
from orderlens.streaming.store import committed_folders

STORE_SCHEMA = (
    "order_id bigint, user_id bigint, session_id bigint, order_ts timestamp_ntz, gross_amount double, "
    "discount_amount double, net_amount double, discount_pct double, payment_method string, coupon_id string, "
    "shipping_city string, shipping_pincode string, order_status string, _seq_batch bigint, _seq_row bigint"
)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def read_store(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Current rows: for each bucket, its newest committed version (of batches under ``before``, if given).

    Folder names alone tell which versions to read, so older ones are never scanned.
    """
    newest: dict[str, tuple[int, str]] = {}
    for attempt in committed_folders(spark, f"{store}/v=*/*"):
        version = int(attempt.split("/v=")[-1].split("/")[0])
        if before is None or version < before:
            for folder in _bucket_folders(spark, attempt):
                bucket = folder.rsplit("/", 1)[-1]
                newest[bucket] = max(newest.get(bucket, (-1, "")), (version, folder))
    if not newest:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*[folder for _, folder in newest.values()])


def _bucket_folders(spark: SparkSession, attempt: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{attempt}/bucket=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or []]


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, batch_no: int, buckets: int = 64) -> bool:
    """Merge one batch of raw order rows (with ``_src_row`` in feed order); False if already committed."""
    if committed_folders(spark, f"{store}/v={batch_no}/*"):
        return False
    incoming = normalize_orders(batch).select(
        *CLEAN_ORDER_COLUMNS, F.lit(batch_no).cast("bigint").alias("_seq_batch"),
        F.col("_src_row").cast("bigint").alias("_seq_row"),
    ).withColumn("bucket", _bucket(buckets))
    touched = incoming.select("bucket").distinct()
    current = read_store(spark, store, before=batch_no).withColumn("bucket", _bucket(buckets)).join(touched, "bucket", "left_semi")
    merged = keep_latest(
        current.unionByName(incoming), ["order_id"], "order_ts", order_cols=("_seq_batch", "_seq_row")
    )
    merged.write.partitionBy("bucket").parquet(f"{store}/v={batch_no}/{uuid.uuid4().hex}")
    return True


def upsert_orders(spark: SparkSession, store: str, batches: Iterable[DataFrame], buckets: int = 64) -> DataFrame:
    """Merge the batches in order (skipping committed ones) and return the cleaned current table."""
    for batch_no, batch in enumerate(batches):
        merge_batch(spark, store, batch, batch_no, buckets)
    return read_store(spark, store).select(*CLEAN_ORDER_COLUMNS)
