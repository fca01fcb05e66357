"""Merkle manifests against a tree built in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from orderlens.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb_by_hand(nodes: list[str], at: int, value: str) -> tuple[str, str, str]:
    """The root, what ``value`` in place of node ``at`` leads to, and the siblings on the way."""
    siblings = ""
    while len(nodes) > 1:
        first = at // 16 * 16
        run, place = nodes[first : first + 16], at - first
        siblings += "".join(run[:place] + run[place + 1 :])
        value = h(*run[:place], value, *run[place + 1 :])
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], value, siblings


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 16}, {"b": 17, None: 1, "B": 300, "é": 2, "": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_tree_in_memory(spark, sizes):
    r = random.Random(1)
    rows = [(d, s, h(str(s), str(d)), h(str(s), str(d)) if r.random() < 0.7 else "changed") for s, n in sizes.items() for d in r.sample(range(10_000), n)]
    shuffled = r.sample(rows, len(rows))
    found = merkle.verify(spark.createDataFrame([(*row, "x") for row in shuffled], "doc_id long, source string, leaf string, found string, tree string")).collect()
    by_source = {s: sorted(row for row in rows if row[1] == s) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb_by_hand([leaf for _, _, leaf, _ in by_source[s]], 0, "")[0] for s in order]
    expected = set()
    for s, group in by_source.items():
        for i, (doc_id, _, leaf, now) in enumerate(group):
            subroot, value, low = climb_by_hand([row[2] for row in group], i, now)
            root, value, high = climb_by_hand(subroots, order.index(s), value)
            expected.add((doc_id, leaf, subroot, root, low + high, value, leaf == now))
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == expected


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a", h("1"), h("1")), (None, "a", h("2"), h("3")), (7, "a", h("4"), h("4")), (7, "a", h("4"), h("4"))]
    found = merkle.verify(spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string")).collect()
    assert sorted((r.leaf, r.verified) for r in found) == sorted((leaf, leaf == now) for _, _, leaf, now in rows)


def test_row_digest(spark):
    row = spark.createDataFrame([(5, None, "é:", "")], "doc_id long, source string, lang string, text string")
    assert row.select(merkle.row_digest(*map(row.__getitem__, row.columns))).first()[0] == h("1:5", "-", "3:é:", "0:")


def test_empty_table(spark):
    assert merkle.verify(spark.createDataFrame([], "doc_id long, source string, leaf string, found string")).collect() == []
