"""One function per corpus job: ``f(spark, folder)`` reads the stored tables of ``folder`` and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, chat_format, decontamination, packing, quality_classifier, secrets, toxicity, warc
from orderlens.llm.divergence import source_divergence
from orderlens.llm.jaccard_join import similarity_groups
from orderlens.llm.quality_rules import quality_rules
from orderlens.llm.token_counts import read_vocabulary, token_counts
from orderlens.session import run_folder

#: Documents of a lower quality score are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    """A tokenizer file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts(_table(spark, folder, "documents"), read_vocabulary(_tokenizer("byte_bpe_50k.tiktoken")))


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in WARC files of a new shared folder, read them back, and describe each capture."""
    archive = run_folder(spark, "page-archive")
    warc.write_archives(warc.with_revisits(_table(spark, folder, "pages")), archive)
    page_of = lambda urn: F.split_part(urn, F.lit(":"), F.lit(3)).cast("long")
    captures = warc.assemble(warc.read_records(spark, archive, keep_payload=False))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Place of every piece of ``docs`` in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, _table(spark, folder, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, with the items."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_examples(conversations: DataFrame) -> DataFrame:
    """Write conversations as training examples, read them back, and describe each conversation by digests."""
    restored = chat_format.read_examples(chat_format.chat_examples(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return restored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similarity_groups(_table(spark, folder, "documents"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and which words tell it apart."""
    return source_divergence(_table(spark, folder, "documents"))
