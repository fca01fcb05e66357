from __future__ import annotations

import random
import re

from orderlens.llm.decontamination import benchmark_leaks
from tests.llm.conftest import prose


def sets(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_brute_force(spark, odd_texts):
    r = random.Random(2)
    items = [*enumerate([prose(100 + i, r.randint(3, 60)) for i in range(40)]), (90, None), (91, ""), (92, "two words"), (93, prose(100, 30)), (93, prose(100, 30))]
    docs = list(enumerate(odd_texts))
    for i in range(120):
        words = (items[r.randrange(40)][1] or "").split()
        for _ in range(r.randrange(3)):
            words[r.randrange(len(words))] = "changed"
        cut = r.randrange(max(1, len(words) // 4))
        passage = " ".join(words[cut:]).upper() if i % 5 == 0 else "\n".join(words[cut:])
        docs.append((100 + i, prose(500 + i, r.choice([10, 3000])) + " " + passage + " " + prose(900 + i, 20)))
    found = benchmark_leaks(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
    )
    got = {(x.doc_id, x.item_id): x.n_shared for x in found.collect()}
    want = {}
    for i, text in dict(items).items():
        item = sets(text)
        for d, body in docs:
            n = len(item & sets(body))
            if item and n >= 0.8 * len(item) - 1e-9:
                want[d, i] = n
    assert got == want and len(want) > 40
    assert "Python" not in found._jdf.queryExecution().toString()


def test_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(odd_docs, none).count() == 0
    assert benchmark_leaks(odd_docs.limit(0), spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string")).count() == 0
