from __future__ import annotations

import hashlib
import random
import re

from orderlens.llm.jobs import document_secrets
from orderlens.llm.secrets import CANDIDATE, Automaton, candidates, find_secrets, learn_automaton, learn_formats, pattern_spans, redact

# All credentials here are made up at random for the test.
R = random.Random(3)


def random_hex(n: int) -> str:
    return "".join(R.choices("0123456789abcdef", k=n))


def plain_spans(text: str) -> list[str]:
    """The three patterns as written, each leftmost and without overlaps, failing matches dropped."""
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def test_pattern_spans():
    texts = [
        "é password: hunter2x secret = 'abc' Token=\"" + random_hex(40) + '"', "password: secret = token: abcdefgh",
        "AKIA" + "Q7" * 9 + " AKIAAKIA12 " + random_hex(23) + " g" + random_hex(24), "toKen: abcdef ſecret: abcdef", "api_key=ABCDEF apikey:1.2.3.4", "",
        "".join(R.choices(["token", "secret", " ", "=", ":", '"', "abc", "AKIA", "12ab", "é"], k=4000)),
    ]
    for text in texts:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in pattern_spans(text)] == plain_spans(text)


def test_automaton_generalises_and_separates():
    hexes = learn_automaton(random_hex(32) for _ in range(200))
    assert len(hexes.reached) < 60
    keys = learn_automaton("ZZ-" + str(R.randrange(10**9)) for _ in range(200))
    new = random_hex(32)
    assert hexes.log_likelihood(new) > keys.log_likelihood(new) + 20
    assert keys.log_likelihood("ZZ-123456789") > hexes.log_likelihood("ZZ-123456789") + 5
    assert isinstance(learn_automaton([]), Automaton)


def test_formats_are_found_without_a_keyword(spark):
    serial = lambda: "order-" + "".join(R.choices("0123456789", k=14))
    key = lambda: "sk_" + "".join(R.choices("ABCDEFXYZ0123456789", k=28))
    rows = [(i, f"note token={key()} and {serial()} end") for i in range(150)]
    rows += [(900, f"bare {key()} here {serial()}"), (901, None), (902, ""), (902, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, spans string")
    formats = learn_formats(docs)
    got = find_secrets(docs, formats).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in got}
    assert len(got) == len(rows) and spans[900] == [("format", 5, 36)] and spans[901] == spans[902] == []
    assert all([s[0] for s in spans[i]] == ["assign"] for i in range(150))
    clean = {r.doc_id: r.text for r in redact(docs, formats).collect()}
    assert clean[900].startswith("bare [secret] here order-") and clean[901] is None and clean[0].startswith("note [secret] and order-")
    assert find_secrets(docs.limit(0), learn_formats(docs.limit(0))).count() == 0


def test_a_kind_that_few_of_many_documents_hold_is_learned(spark):
    rare = spark.createDataFrame([(-i, f"commit {random_hex(32)}") for i in range(1, 21)], "doc_id long, text string")
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'plain words' AS text").union(rare)
    assert sum(learn_formats(docs)["hex"].ended) == 20
    assert sum(learn_formats(rare, most=7)["hex"].ended) == 7


def test_candidates_are_those_that_no_pattern_touches():
    parts = [random_hex(32), "AKIA" + "Q7" * 9, "token=abc123DEF456ghi7", "plain", "sk-" + "Z9" * 10, "secret:", "x" * 15 + "1", '"']
    text = " ".join(R.choices(parts, k=3000)).replace(' " ', '"')
    known = pattern_spans(text)
    free = [m.span() for m in CANDIDATE.finditer(text) if not any(s.start < m.end() and m.start() < s.end for s in known)]
    assert free and [(s.start, s.end) for s in candidates(text, known)] == free


def test_document_secrets_states_all_columns(spark, tmp_path):
    texts = [None, "", "é password: hunter2x " + random_hex(30), "none here", random_hex(5000) + " secret=abcdef"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_secrets(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        count = lambda kind: sum(s.startswith(kind) for s in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, count("assign"), count("access"), count("hex"), digest, ",".join(spans))
