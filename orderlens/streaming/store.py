"""Exactly-once stored tables for ``foreachBatch`` sinks.

A ``BatchLog`` keeps one folder per micro-batch id, and in it one folder per
attempt to write the batch.  Spark replays a batch with the same id and the
same rows after a restart; the log then finds the batch already committed (an
attempt has its ``_SUCCESS`` marker) and skips the write.  What an interrupted
attempt left behind is never read, so nothing is lost or counted twice.  Readers combine the batches
with ordinary DataFrame operations (latest version per key, sums, distinct
members), which is also how the log is compacted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write was completed, in the order of their names."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


class BatchLog:
    """A table stored as one committed folder per micro-batch."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch once; a replay of a committed batch is a no-op."""
        if not committed_folders(df.sparkSession, f"{self.folder(batch_id)}/*"):
            df.write.parquet(f"{self.folder(batch_id)}/{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed batches, with their ``batch_id``."""
        schema = f"{self.schema}, batch_id bigint"
        folders = committed_folders(spark, f"{self.path}/batch_id=*/*")
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders)


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
