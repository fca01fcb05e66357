from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each_group, redact_secrets, run
from tests.llm.conftest import prose


def test_rows_that_share_or_lack_an_id(spark, tmp_path):
    item, copy, other, last, plain = (prose(i, 90) for i in range(5))
    leaks = [prose(10, 90) + item, prose(11, 90) + item]
    rows = [(7, copy), (7, copy), (7, other), (None, copy), (3, copy), (None, last), (None, last), (None, leaks[0]), (9, leaks[1]), (9, plain)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars long")
    listed = lambda frame: sorted((r.text, r.doc_id) for r in frame.collect())
    kept = keep_one_of_each_group(spark, docs, str(tmp_path))
    clean = [(copy, 3), (other, 7), (last, None), (plain, 9)]
    assert kept.columns == docs.columns
    assert listed(kept) == sorted([*clean, (leaks[0], None), (leaks[1], 9)])
    assert listed(drop_benchmark_leaks(spark, kept, str(tmp_path))) == sorted(clean)


def test_all_stages_with_odd_columns(spark, tmp_path):
    """Good and poor texts, copies, a leak and a made-up secret; the table has no n_chars and a column named row_id."""
    item = prose(1, 80)
    good = [prose(i, 120) for i in range(100, 160)]
    poor = ["buy now " * 40 + str(i) for i in range(60)]
    texts = [*good, *poor, good[0], prose(7, 60) + item, good[1] + " password=hunter2hunter2", None, ""]
    docs = spark.createDataFrame([(i, t, "x", f"r{i}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, row_id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    assert set(range(60)) <= kept and not kept & {*range(60, 120), 120, 121, 122}
    clean = redact_secrets(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.where("doc_id = 122").first().text == good[1] + " [secret]"
