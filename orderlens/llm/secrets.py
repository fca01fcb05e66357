"""Secrets in texts: fixed patterns, and formats learned from the credentials that the patterns find.

For each kind of credential a prefix tree of known values is generalised into a probabilistic automaton
by merging states whose onward statistics agree. Other candidates in the text are then scored by how much
likelier a credential automaton makes them than the automaton of ordinary tokens.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
#: What the automata judge: unbroken runs with a digit, as long as credentials are.
CANDIDATE = re.compile(r"(?a)(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")

#: Values of each kind, and of ordinary tokens, that one automaton learns from at most.
MOST_EXAMPLES = 400
#: Confidence parameter of the test that two states behave alike.
ALPHA = 0.05
#: Least advantage in log-likelihood per character over ordinary tokens, and in all.
LEAST_PER_CHARACTER = 0.5
LEAST_ADVANTAGE = 12.0


def _symbol(c: str) -> str:
    """Characters act alike within a class: digits, hex letters and other letters by case; marks stand for themselves."""
    if c.isdigit():
        return "9"
    if c.isalpha():
        return ("f" if c in "abcdef" else "z") if c.islower() else ("F" if c in "ABCDEF" else "Z")
    return c


_CLASS = {chr(b): _symbol(chr(b)) for b in range(0x21, 0x7F)}
_SIZE = {"9": 10, "f": 6, "z": 20, "F": 6, "Z": 20}
_SYMBOLS = len(set(_CLASS.values())) + 1


class Automaton(NamedTuple):
    """For each state the strings that reach it, those that end there, and (count, next state) by symbol."""

    reached: list[int]
    ended: list[int]
    moves: list[dict[str, tuple[int, int]]]

    def log_likelihood(self, text: str) -> float:
        """Log-probability of the text; what follows a step never seen is uniform."""
        state, total = 0, 0.0
        for c in text:
            symbol = _CLASS[c]
            total -= math.log(_SIZE.get(symbol, 1))
            count, following = self.moves[state].get(symbol, (0, -1)) if state >= 0 else (0, -1)
            reached = self.reached[state] if state >= 0 else 0
            total += math.log((count + 0.2) / (reached + 0.2 * _SYMBOLS))
            state = following
        ended, reached = (self.ended[state], self.reached[state]) if state >= 0 else (0, 0)
        return total + math.log((ended + 0.2) / (reached + 0.2 * _SYMBOLS))


def learn_automaton(examples: Iterable[str], alpha: float = ALPHA) -> Automaton:
    """Merge compatible states of the examples' prefix tree, in the order in which they are first met."""
    reached, ended, count, child = [0], [0], [{}], [{}]
    for text in sorted(examples):
        state = 0
        reached[0] += 1
        for c in text:
            symbol = _CLASS[c]
            if symbol not in child[state]:
                child[state][symbol] = len(reached)
                reached.append(0), ended.append(0), count.append({}), child.append({})
            count[state][symbol] = count[state].get(symbol, 0) + 1
            state = child[state][symbol]
            reached[state] += 1
        ended[state] += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = reached[a], reached[b]
            if not n or not m:
                continue
            if differ(ended[a], n, ended[b], m) or any(differ(count[a].get(s, 0), n, count[b].get(s, 0), m) for s in {*count[a], *count[b]}):
                return False
            todo += [(child[a][s], child[b][s]) for s in child[a].keys() & child[b].keys()]
        return True

    def fold(into: int, tree: int) -> None:
        """Add the counts of a subtree, which nothing else leads to, along the same steps from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            reached[a] += reached[b]
            ended[a] += ended[b]
            for s, n in count[b].items():
                count[a][s] = count[a].get(s, 0) + n
                if s in child[a]:
                    todo.append((child[a][s], child[b][s]))
                else:
                    child[a][s] = child[b][s]

    kept, at = [0], 0
    while at < len(kept):
        state = kept[at]
        for symbol in sorted(child[state]):
            following = child[state][symbol]
            if following in kept:
                continue
            match = next((k for k in kept if compatible(k, following)), None)
            if match is None:
                kept.append(following)
            else:
                child[state][symbol] = match
                fold(match, following)
        # Folding can give a state that is done with a new step; then it is looked at again.
        at = next((i for i, k in enumerate(kept) if any(c not in kept for c in child[k].values())), len(kept))
    number = {k: i for i, k in enumerate(kept)}
    moves = [{s: (count[k][s], number[c]) for s, c in child[k].items()} for k in kept]
    return Automaton([reached[k] for k in kept], [ended[k] for k in kept], moves)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind; positions are code points."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [Span("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str, known: list[Span]) -> Iterator[Span]:
    """Other tokens that could be credentials: those that no span of ``known``, which is in order, touches."""
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at].start < m.end():
            reach = max(reach, known[at].end)
            at += 1
        if reach <= m.start():
            yield Span("format", m.start(), m.end(), m[0])


def learn_formats(docs: DataFrame, most: int = MOST_EXAMPLES) -> dict[str, Automaton]:
    """An automaton for each kind of credential and one, named "format", for ordinary tokens.

    All documents are searched, so a kind that is rare among them is learned too. Of each kind's distinct
    values the ``most`` of lowest hash serve as examples; every task passes on no more than these.
    """
    rank = lambda item: (zlib.crc32(item[1].encode()), item)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, set[tuple[str, str]]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text or "")
                for s in [*spans, *candidates(text or "", spans)]:
                    held.setdefault(s.kind, set()).add((s.kind, s.value))
            held = {kind: set(sorted(found, key=rank)[:most]) for kind, found in held.items()}
        rows = [row for found in held.values() for row in sorted(found)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["kind", "value"])

    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.crc32("value"), "value"))
    found = docs.select("text").mapInArrow(values, "kind string, value string").distinct().withColumn("place", place)
    examples = found.where(F.col("place") <= most).collect()
    return {kind: learn_automaton(r.value for r in examples if r.kind == kind) for kind in {r.kind for r in examples}}


def secret_spans(text: str, formats: dict[str, Automaton]) -> list[Span]:
    """Spans of the fixed patterns, and of kind "format" where a candidate fits a learned format."""
    known = pattern_spans(text)
    learned = [formats[k] for k in KINDS if k in formats]
    added = []
    for s in candidates(text, known) if learned else ():
        ordinary = formats["format"].log_likelihood(s.value) if "format" in formats else -3.0 * len(s.value)
        advantage = max(a.log_likelihood(s.value) for a in learned) - ordinary
        if advantage >= max(LEAST_ADVANTAGE, LEAST_PER_CHARACTER * len(s.value)):
            added.append(s)
    return sorted(known + added, key=lambda s: (s.start, (*KINDS, "format").index(s.kind)))


def find_secrets(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """doc_id and spans (kind, start, end; code points) of every document, by start and then kind.

    A null text is empty and has no spans. Repeated rows are searched one by one, and columns other than
    doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in secret_spans(text.as_py() or "", shared.value)] for text in batch.column(1)]
            found = pa.array([[{k: s[k] for k in ("kind", "start", "end")} for s in row] for row in spans], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(docs: DataFrame, formats: dict[str, Automaton], mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mark``; all rows and columns stay, and null texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    at = docs.columns.index("text")

    def cleaned(text: str | None) -> str | None:
        if not text or not (spans := secret_spans(text, shared.value)):
            return text
        parts, done = [], 0
        for s in spans:
            if s.start >= done:
                parts += [text[done : s.start], mark]
            done = max(done, s.end)
        return "".join([*parts, text[done:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([cleaned(t.as_py()) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", texts)

    return docs.mapInArrow(clean, docs.schema)
