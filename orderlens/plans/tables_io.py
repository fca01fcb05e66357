"""Writing result tables as Parquet or CSV, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.sources.tables import CSV_OPTIONS


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write as ``parquet`` or ``csv`` (replacing any earlier output at ``path``) and return the rows written."""
    if fmt == "csv":
        # Spark would cut times to milliseconds.
        times = {f.name: F.col(f.name).cast("string") for f in df.schema if f.dataType.typeName().startswith("timestamp")}
        df = df.withColumns(times) if times else df
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
    return read_written(df.sparkSession, path, df.schema, fmt).count()


def read_written(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table that ``write_table`` wrote; CSV can't tell empty from missing text and gives '' for both."""
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    table = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return table.fillna("")
