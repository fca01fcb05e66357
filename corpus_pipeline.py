"""From raw documents to training sequences: a filtering and packing pipeline over stored tables.

``STAGES`` lists the steps in order. Each takes the session, what the step before it kept and the folder
with the other tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs, quality_classifier, secrets
from orderlens.llm.decontamination import benchmark_leaks
from orderlens.llm.jaccard_join import similarity_groups
from orderlens.session import run_folder, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the learned quality score rejects.

    Null and empty texts are scored as texts without words; repeated rows are scored, and dropped, alike.
    """
    model = quality_classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_classifier.filter_documents(docs, model, jobs.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; of repeated rows one stays. Texts without words all stay."""
    rows, row = _with_row_ids(docs)
    groups = similarity_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    return _without(rows, groups.where("doc_id != component_id").select(F.col("doc_id").alias(row)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts stay, and repeated rows go or stay together."""
    rows, row = _with_row_ids(docs)
    leaks = benchmark_leaks(rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(rows, leaks.select(F.col("doc_id").alias(row)).distinct())


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and, where there is a column n_chars, count the characters anew. All rows stay."""
    clean = secrets.redact(docs, secrets.learn_formats(docs))
    return clean.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences; a null or empty text is only an end token."""
    return jobs.pack_texts(docs)


def _with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column that no two rows share, so that every row is judged by its own text, and its name.

    It holds doc_id, unless rows lack that or share it. Then rows are numbered by doc_id, those without one
    last, and stored, so that each later read finds the same numbers.
    """
    row = "row_id"
    while row in docs.columns:
        row += "_"
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    # The random number lets many rows with one doc_id, or none, spread over tasks.
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.rand(0))
    return stored(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those that ``dropped``, a single column, lists. Up to a million are broadcast, more are joined by shuffle."""
    (row,) = dropped.columns
    dropped = dropped.checkpoint()
    return rows.join(F.broadcast(dropped) if dropped.count() <= 1_000_000 else dropped, row, "left_anti").drop(row)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored in a new shared folder and read again."""
    store = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
