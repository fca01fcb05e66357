"""Tables that belong together, published as one snapshot.

A batch that replaces its tables one by one leaves readers a mix of old and new while it runs, and for good if
it stops midway. Here every run writes its tables to a folder of its own. Only when all are complete does a
small manifest name them, and readers follow the newest manifest. Its folder appears with its success marker
or not at all, so readers see all tables of one run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.plans.tables_io import read_written, write_table
from orderlens.streaming.store import committed_folders

MANIFEST = "version bigint, table_name string, path string, format string, schema string, rows bigint"


class Snapshots:
    """The snapshots below ``root``. Earlier ones stay readable; clear their folders when nobody reads them."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def manifest(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The tables of the newest snapshot, or of the given one; empty if there is none."""
        found = committed_folders(spark, f"{self.root}/manifest/{'*' if version is None else f'{version:012d}-*'}")
        return spark.read.schema(MANIFEST).parquet(found[-1]) if found else spark.createDataFrame([], MANIFEST)

    def draft(self, spark: SparkSession) -> Draft:
        """The next snapshot, which readers see once it is published."""
        last = self.manifest(spark).first()
        return Draft(self, spark, last["version"] + 1 if last else 1)

    def publish(self, tables: dict[str, DataFrame], fmt: str = "parquet") -> DataFrame:
        """Write all ``tables``, then make them the current snapshot; returns its manifest.

        Of two runs that publish at once, both are complete and one becomes the current snapshot.
        """
        draft = self.draft(next(iter(tables.values())).sparkSession)
        for name, df in tables.items():
            draft.write(name, df, fmt)
        return draft.publish()

    def read(self, spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
        """One table of a snapshot. Read several tables with one ``version`` to be sure that they belong together."""
        row = self.manifest(spark, version).where(f"table_name = '{name}'").first()
        if row is None:
            raise FileNotFoundError(f"No published table '{name}' below {self.root}")
        return read_written(spark, f"{self.root}/{row['path']}", StructType.fromJson(json.loads(row["schema"])), row["format"])


class Draft:
    """A snapshot in the making. What is written can be read at once, so tables made from others don't need a copy of them."""

    def __init__(self, snapshots: Snapshots, spark: SparkSession, version: int):
        self.snapshots, self.spark, self.version = snapshots, spark, version
        self.run = f"{version:012d}-{uuid.uuid4().hex}"
        self.rows: list[tuple] = []

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write one table and return it as written."""
        path = f"tables/{self.run}/{name}"
        self.rows.append((self.version, name, path, fmt, df.schema.json(), write_table(df, f"{self.snapshots.root}/{path}", fmt)))
        return read_written(self.spark, f"{self.snapshots.root}/{path}", df.schema, fmt)

    def publish(self) -> DataFrame:
        """Make the written tables the current snapshot; returns its manifest."""
        self.spark.createDataFrame(self.rows, MANIFEST).coalesce(1).write.parquet(f"{self.snapshots.root}/manifest/{self.run}")
        return self.snapshots.manifest(self.spark, self.version)
