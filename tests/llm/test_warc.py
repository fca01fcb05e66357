from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from orderlens.llm import warc
from orderlens.session import run_folder


def test_archives_give_every_page_back(spark):
    copy = "<p>" + "ä" * 60 + "</p>"
    # Made-up pages; one holds a text that looks like a record of its own.
    html = [None, "", "short", copy, copy, "short", "x" * 99, "y" * 100, "y" * 100, "a\r\n\r\nWARC/1.1\r\nWARC-Type: request\r\n\r\n" * 5, copy]
    rows = [(i * 3, None if i == 2 else f"http://x.example/{i} \r\nX: 1", h, "k") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string")
    folder = run_folder(spark, "test-archive")
    warc.write_archives(warc.with_revisits(pages).repartition(2), folder)
    captures = {r.page: r for r in warc.assemble(warc.read_records(spark, folder)).withColumn("page", F.col("metadata.fields")["page-id"].cast("long")).collect()}
    assert len(captures) == len(html)
    for i, h in enumerate(html):
        body, r = (h or "").encode(), captures[i * 3]
        first = html.index(h) * 3
        again = len(body) >= 100 and first != i * 3
        assert r.response.payload_bytes == len(body)
        assert r.response.payload_digest == hashlib.sha256(body).hexdigest()
        assert r.response.type == ("revisit" if again else "response")
        assert r.response.refers_to == (f"urn:page:{first}:response" if again else None)
        assert r.response.payload == (None if again else h or "")
        assert r.request.type == "request"


def test_pages_without_id_stay_apart(spark):
    html = ["a" * 120, "a" * 120, "b", None]
    rows = [(None, f"http://x.example/{i}", h) for i, h in enumerate(html)] + [(5, "http://x.example/4", "a" * 120)]
    folder = run_folder(spark, "test-archive")
    warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), folder)
    captures = {r.response.target_uri: r for r in warc.assemble(warc.read_records(spark, folder)).collect()}
    assert {u: r.response.payload for u, r in captures.items()} == {u: h or "" for _, u, h in rows}
    assert all(r.request.target_uri == r.metadata.target_uri == u for u, r in captures.items())
    assert [captures[u].metadata.fields.get("page-id") for _, u, _ in rows] == [None] * 4 + ["5"]


def test_no_pages(spark):
    folder = run_folder(spark, "test-archive")
    warc.write_archives(warc.with_revisits(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert warc.assemble(warc.read_records(spark, folder)).count() == 0


def test_responses_without_partners_and_repeated_records(spark):
    row = lambda i, kind, to: (i, kind, to, None, None, None, None, {}, None)
    records = [row("r1", "response", None), row("r1", "response", None), row("q2", "request", "r1"), row("q1", "request", "r1"), row("m", "metadata", "gone"), row("r2", "revisit", None)]
    got = {r.capture_id: r for r in warc.assemble(spark.createDataFrame(records, warc.RECORD_SCHEMA)).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].request.record_id == "q1" and got["r1"].metadata is None and got["r2"].request is None
