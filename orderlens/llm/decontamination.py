"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Items are short and documents long, so their Jaccard similarity says little; what counts is the share
of an item's shingles that a document contains. Each item is reduced to its smallest shingle hashes.
How many it needs depends on its size: with at most m shingles missing from a document, m + 1 of them
can't all be missing, so no document that contains enough of an item escapes. Items are therefore
partitioned by size, with one sketch length for each partition. Documents that hold a hash of a sketch
are candidates, and an exact count of shared shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Ids of candidate documents up to this number are broadcast (8 MB); with more, the texts are shuffled.
BROADCAST_IDS = 1_000_000


def shingles(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of the text's ``width``-word windows. Case, punctuation and white space don't matter."""
    words = F.transform(F.array(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")), lambda w: F.when(F.size(w) >= width, w))
    starts = lambda w: F.sequence(F.lit(0), F.size(w) - width)
    hashed = F.transform(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(width)])))
    return F.array_distinct(hashed.getItem(0))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id, shingle and n_shingles for each hash of each item's sketch."""
    found = items.select("item_id", F.array_sort("shingles").alias("shingles"), F.size("shingles").alias("n_shingles"))
    longest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1)  # a size partition ends at a power of two
    length = (F.floor(longest * (1 - containment) + 1e-9) + 1).cast("int")
    return found.select("item_id", "n_shingles", F.explode(F.slice("shingles", F.lit(1), length)).alias("shingle"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, item_id, n_shared and n_shingles for each document that holds at least ``containment`` of an item's shingles.

    Items of fewer than ``width`` words have no shingle and are never reported; neither are null or empty
    texts. Repeated rows with one doc_id or item_id count as one text. Other columns are not read. Spark
    broadcasts the sketches while they are small and joins by shuffle beyond that.
    """
    items = benchmark.select("item_id", F.explode(shingles(F.col("text"), width)).alias("shingle"))
    items = items.groupBy("item_id").agg(F.collect_set("shingle").alias("shingles"))
    texts = docs.select("doc_id", shingles(F.col("text"), width).alias("shingles"))
    sketches = item_sketches(items, containment)
    candidates = texts.select("doc_id", F.explode("shingles").alias("shingle")).join(sketches, "shingle").select("doc_id", "item_id").distinct()
    checkpoint_root(docs.sparkSession)
    candidates = candidates.checkpoint()  # read twice, and much smaller than the texts
    sizes = items.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    found = candidates.select("doc_id").distinct()
    found = F.broadcast(found) if candidates.count() <= BROADCAST_IDS else found
    held = docs.join(found, "doc_id", "left_semi").select("doc_id", F.explode(shingles(F.col("text"), width)).alias("shingle"))
    shared = held.join(sizes, "shingle").groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_shared"), F.first("n_shingles").alias("n_shingles"))
    return shared.where(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9).join(candidates, ["doc_id", "item_id"], "left_semi")
