"""Web captures in WARC archives: writing pages as linked records, and assembling records into captures.

A capture is a request, a response (or a revisit, which refers to an earlier equal payload) and a
metadata record. The request and the metadata name the response in WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 100
#: Captures in one archive file, which one task reads whole.
CAPTURES_PER_FILE = 2000
_CRLF = "\r\n"
_BATCH_BYTES = 8 << 20


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, payload_bytes, payload_digest and refers_to, the smallest page_id with an equal payload.

    ``refers_to`` is null for that page itself, for pages without page_id and for payloads under ``least_bytes``. Digests are
    grouped before pages are joined, and the join is on page_id, so many copies of one page don't meet
    in one task. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    measured = pages.select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    digests = measured.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    groups = digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeats = digests.join(groups.where("n > 1"), "payload_digest").where("page_id > refers_to").select("page_id", "refers_to")
    return measured.join(repeats.distinct(), "page_id", "left")


def _record(kind: str, record_id: Column, headers: list[Column], block: Column) -> Column:
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")), *headers, length]
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write the result of ``with_revisits`` as gzip-compressed WARC files below ``folder``.

    Spark's text writer ends every row with the blank lines that end a record, so archives can go to any
    file system that Spark writes to. Records are named after their page_id. A page without one gets a
    random name, and its metadata record has no page-id field.
    """
    captures = captures.withColumn("page_name", F.coalesce(F.col("page_id").cast("string"), F.expr("uuid()")))
    page = F.col("page_name")
    page_field = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_CRLF)), F.lit(""))
    name = lambda of, kind: F.concat(F.lit("urn:page:"), of, F.lit(f":{kind}"))
    response = name(page, "response")
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    shared = [
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
    ]
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), response, F.lit(">"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(_CRLF * 2),
    )
    refers = F.concat(F.lit("WARC-Refers-To: <"), name(F.col("refers_to").cast("string"), "response"), F.lit(">"))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    records = F.concat_ws(
        _CRLF * 2,
        _record("request", name(page, "request"), [*shared, concurrent], F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{_CRLF * 2}"))),
        F.when(F.col("refers_to").isNull(), _record("response", response, [*shared, digest], F.concat(http, F.col("payload")))).otherwise(
            _record("revisit", response, [*shared, digest, refers, profile], http)
        ),
        _record("metadata", name(page, "metadata"), [*shared, concurrent], page_field),
    )
    writer = captures.select(records.alias("value")).write.mode("errorifexists")
    writer.option("lineSep", _CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(folder)


RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, fields map<string, string>, payload string"
)
_ARROW_SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.string())]
)


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to a blank one, by lower-case name."""
    found = {}
    while (line := file.readline().decode("utf-8", "replace").strip()):
        key, _, value = line.partition(":")
        found[key.lower()] = value.strip()
    return found


def _parse(file: io.BufferedIOBase, keep_payload: bool) -> Iterator[dict]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):  # blank lines between records
            continue
        head = _fields(file)
        block = io.BytesIO(file.read(int(head["content-length"])))
        kind, payload, size = head["warc-type"], None, None
        digest = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
        fields: dict[str, str] = {}
        if kind in ("response", "revisit"):
            block.readline()
            fields = _fields(block)
            size = int(fields.get("content-length", 0))
            if kind == "response":
                body = block.read()
                size, digest = len(body), hashlib.sha256(body).hexdigest()
                payload = body.decode("utf-8", "replace") if keep_payload else None
        elif kind == "metadata":
            fields = _fields(block)
        link = lambda key: head[key].strip("<>") if key in head else None
        yield {
            "record_id": link("warc-record-id"), "type": kind, "concurrent_to": link("warc-concurrent-to"), "refers_to": link("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size, "fields": list(fields.items()), "payload": payload,
        }


def read_records(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of every archive in ``folder``; payload size and digest are taken from the payload itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in _parse(gzip.open(pa.BufferReader(content.as_buffer())), keep_payload):
                    rows.append(row)
                    held += 500 + len(row["payload"] or "")
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id with the nested request, response and metadata records.

    The response (or revisit) carries the capture; request and metadata records join it through their
    concurrent-to identifier and are null where the archive has none. Of several requests or metadata
    records for one response, the one with the smallest record id is kept, and so is one of repeated
    rows. Records that name no response in the archive don't make a capture.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def linked(kind: str) -> DataFrame:
        rows = records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("capture_id"), "record_id", whole.alias(kind))
        return rows.groupBy("capture_id").agg(F.min_by(kind, "record_id").alias(kind))

    responses = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    responses = responses.dropDuplicates(["capture_id"])
    return responses.join(linked("request"), "capture_id", "left").join(linked("metadata"), "capture_id", "left")
