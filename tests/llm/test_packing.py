from __future__ import annotations

import os
from itertools import groupby

import numpy as np
import pytest

from orderlens.llm.packing import _WordIds, best_two_fit, pack, token_pieces


def check_places(lengths, sequence, offset, capacity):
    rows = sorted(zip(sequence.tolist(), offset.tolist(), lengths))
    for _, held in groupby(rows, key=lambda r: r[0]):
        at = 0
        for _, start, length in held:
            assert start == at
            at += length
        assert at <= capacity


@pytest.mark.parametrize("seed", range(6))
def test_no_gap_no_overflow_few_sequences(seed):
    r = np.random.default_rng(seed)
    lengths = np.minimum(r.integers(1, [30, 101, 60, 101, 12, 70][seed], 400) + [0, 0, 31, 0, 0, 25][seed], 100)
    sequence, offset = best_two_fit(lengths, 100)
    check_places(lengths.tolist(), sequence, offset, 100)
    fewest = max(-(-lengths.sum() // 100), (lengths > 50).sum())
    assert sequence.max() + 1 <= 1.12 * fewest + 1


def test_shortest_piece_gives_way_to_two_that_fit_better():
    sequence, _ = best_two_fit(np.array([60, 30, 22, 18]), 100)
    assert sequence.tolist() == [0, 1, 0, 0]


def test_pieces_cover_the_ids_of_every_text(spark, odd_docs, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = pack(token_pieces(odd_docs, path, tokens=256), 256).toPandas()
    check_places(packed["length"].tolist(), packed["sequence_id"], packed["offset"], 256)
    for i, text in enumerate(odd_texts):
        rows = packed[packed.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert rows.start.tolist() == [256 * k for k in range(len(rows))] and (rows.length[:-1] == 256).all()
    assert pack(token_pieces(odd_docs.limit(0), path)).count() == 0


def test_ids_of_rare_spellings(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with special tokens in several spellings, and letters that are taken apart before marks.
    texts = ["<|ENDOFTEXT|>", "Some x<|EndOfText|>Y <|endoftext|>. <|StartOfText|> END.", "क़.", "aक़!? İ. É.) It's... 7%, _x_"]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_long_words_are_not_remembered():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = _WordIds(file.read())
    assert known[b"stone"] and known[b"stone" * 1000]
    assert list(known) == [b"stone"]
