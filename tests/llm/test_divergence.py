"""Source divergence against a plain computation over all kept terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import divergence

from .conftest import prose

FIELDS = "lang", "source", "part", "item", "value", "rank"


def by_hand(docs: list[tuple], top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= 3)

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: c for (other, s), c in counts.items() if other == lang}
        priced = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        distance = lambda p, q: (p - q) ** 2 // q
        for source, p in priced.items():
            pairs = [(sum(distance(p[t], q[t]) for t in kept), other) for other, q in priced.items() if other != source]
            terms = [(distance(p[t], whole[t]), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda r: (-r[0], r[1].encode()))[:most]
                rows |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return rows


@pytest.mark.parametrize("block", [32, 2])
def test_equals_plain_computation(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(divergence, "TOP_TERMS", 12)
    monkeypatch.setattr(divergence, "HELD_TERMS", 100)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 100)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    names = ["a", "b", "É", None, "z", "A"]
    docs = [(prose(s, 80) + " Ünique Été", ("en", None)[s % 7 == 0], names[s % 5]) for s in range(60)]
    docs += [(t, "en", "a") for t in odd_texts] + [(None, "en", "silent"), ("1 2 3", "en", "mute"), ("few words", "xx", "lone"), ("", "xx", "lone2")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    found = [tuple(r[f] for f in FIELDS) for r in divergence.source_divergence(frame).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(docs, 12)


def test_galloping_search(monkeypatch):
    monkeypatch.setattr(divergence, "STRIDE", 4)
    r = np.random.default_rng(0)
    for n, m in [(0, 5), (5, 0), (1, 1), (30, 4000), (500, 600), (300, 9)]:
        a, b = (np.unique(r.integers(0, 5000, k)) for k in (n, m))
        at_a, at_b = divergence.common(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
