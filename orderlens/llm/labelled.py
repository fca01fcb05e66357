"""Choice of labelled documents for training, shared by the learned document scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned; a null id is held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, target: str, most_per_class: int) -> DataFrame:
    """label and text of up to ``most_per_class`` documents of each class, chosen by a hash of the id.

    Only their ids and labels are broadcast, which the bound keeps small. Null labels are left out.
    """
    known = labels.select("doc_id", F.col(target).cast("int").alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("label", "text")


def class_share(labels: DataFrame, target: str) -> float:
    """Share of label 1 among all labels that may be learned, or 0.5 without any."""
    share = labels.where(~held_out() & F.col(target).isin(0, 1)).agg(F.avg(target)).first()[0]
    return 0.5 if share is None else float(share)
