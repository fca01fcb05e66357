from __future__ import annotations

import random

from orderlens.llm.token_counts import build_automaton, count_pieces, token_counts


def greedy(word: bytes, pieces: set[bytes]) -> int:
    n = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        n, at = n + 1, end
    return n


def test_counts_equal_greedy_longest_match():
    r = random.Random(5)
    for trial in range(60):
        pieces = {bytes(r.choices(b"abc", k=r.randint(1, 5))) for _ in range(r.randint(1, 14))}
        if trial % 2:
            pieces |= {b"a", b"b", b"c"}
        automaton = build_automaton(pieces)
        for _ in range(60):
            word = bytes(r.choices(b"abc", k=r.randint(1, 12)))
            assert count_pieces(word, automaton) == greedy(word, pieces), (word, pieces)


def test_odd_texts(odd_docs, odd_texts):
    pieces = {bytes([b]) for b in range(256)} | {b" the", b" river", b"er", b" a", b" b"}
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(odd_docs, pieces).collect()}
    for i, text in enumerate(odd_texts):
        words = (text or "").encode().split()
        assert got[i] == (len(words), sum(greedy(b" " + w, pieces) for w in words))
    assert token_counts(odd_docs.limit(0), pieces).count() == 0
