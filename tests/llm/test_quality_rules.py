from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from orderlens.llm.quality_rules import Rule, quality_rules


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_counts(odd_docs, odd_texts):
    got = {r.doc_id: r for r in quality_rules(odd_docs).collect()}
    for i, text in enumerate(odd_texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text
        assert not (r.base_failed and r.kept)


def test_rules_come_from_the_table(odd_docs):
    long = odd_docs.where("doc_id = 10")
    assert quality_rules(long, []).first().kept
    broken = quality_rules(long, [Rule("n_words", 61, None), Rule("n_symbols", None, 0)]).first()
    assert broken.broken_rules == ["n_words"] and not broken.kept


def test_empty_table_and_no_python(odd_docs):
    result = quality_rules(odd_docs.where(F.lit(False)))
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().toString()
