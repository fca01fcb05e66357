"""Greedy longest-match token counts without building tokens.

The vocabulary becomes a trie with failure links. A node also stores how many whole pieces are done
with when its failure link is taken, so a word is counted in one pass over its bytes: no byte is read
twice and no piece is ever materialised.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Words whose counts a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 300_000


class Automaton(NamedTuple):
    """``step`` maps state * 256 + byte to the next state; ``fail`` is -1 where the word can't be split."""

    step: dict[int, int]
    fail: list[int]
    popped: list[int]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    step: dict[int, int] = {}
    nodes = [(0, 0, 0, 0)]  # depth, state, parent, byte
    whole = set()
    for piece in pieces:
        state = 0
        for depth, byte in enumerate(piece, 1):
            key = state << 8 | byte
            if key not in step:
                step[key] = len(nodes)
                nodes.append((depth, len(nodes), state, byte))
            state = step[key]
        whole.add(state)
    fail, popped = [-1] * len(nodes), [0] * len(nodes)
    for _, state, parent, byte in sorted(nodes[1:]):
        if state in whole:
            fail[state], popped[state] = 0, 1
            continue
        back, done = fail[parent], popped[parent]
        while back >= 0 and back << 8 | byte not in step:
            done += popped[back]
            back = fail[back]
        if back >= 0:
            fail[state], popped[state] = step[back << 8 | byte], done
    return Automaton(step, fail, popped)


def count_pieces(word: bytes, automaton: Automaton) -> int:
    """Pieces of the greedy longest-match split; 1 for a word that the vocabulary can't spell."""
    step, fail, popped = automaton
    state = total = 0
    for byte in word:
        while (following := step.get(state << 8 | byte)) is None:
            if fail[state] < 0:
                return 1
            total += popped[state]
            state = fail[state]
        state = following
    while state:
        if fail[state] < 0:
            return 1
        total += popped[state]
        state = fail[state]
    return total


class _WordCounts(dict):
    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = count_pieces(b" " + word, self.automaton)
        return n


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of every text.

    A word is a run of bytes other than ASCII white space and is matched with one space before it, as
    byte-level vocabularies store word starts. Null and empty texts count 0. Repeated rows are counted
    one by one; columns other than doc_id and text are not read. The vocabulary is of fixed size, so
    its automaton is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _WordCounts(shared.value)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(pieces.__getitem__, words)))
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
