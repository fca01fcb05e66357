"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest

from orderlens.llm import bpe

from .conftest import prose

ODD = [
    "a  b   c    d", " lead", "trail   ", "line\n  next \n\n  x \t y", "   wide 　 spaces\u0085 x", "don't we'll ' s's",
    "x<|endoftext|> y  <|endoftext|><|endoftext|>  z", "<|endoftext|>", "<|endoftext", "՘֋ \x1c a\x1f b", "日本語 テキスト 🙂🙂 é", "\0 \0", "0123456789 " * 50, "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, odd_texts, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "CHUNK_CHARACTERS", 9000)
    library = Tokenizer.from_file(tokenizer_path)
    texts = [*odd_texts, *ODD, *(prose(s, 300) for s in range(20))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x"), (None, "no id", "x")], "doc_id long, text string, ids string").repartition(3)
    found = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).collect()
    expected = []
    for i, text in [*enumerate(texts), (3, "again"), (None, "no id")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found), key=key) == sorted(expected, key=key)


def test_decode_of_broken_and_unknown_ids(spark, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    half = library.encode("🙂").ids[:1]
    rows = [(0, np.array(half, "<u4").tobytes()), (1, np.array([10**6], "<u4").tobytes()), (2, None), (3, b"")]
    found = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), tokenizer_path).collect()
    assert {r.doc_id: r.text for r in found} == {0: library.decode(half), 1: "", 2: "", 3: ""}


def test_empty_table(spark, tokenizer_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(none, tokenizer_path), tokenizer_path).collect() == []
