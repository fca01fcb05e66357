"""Packing tokenized documents into training sequences of fixed length by best-two-fit."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.session import checkpoint_root

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs. Only its last sequences can stay part-filled, so more would save nothing.
PIECES_PER_TASK = 250_000
#: A worker remembers the ids of so many words, none of them longer than this many bytes: about 100 MB.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64
_MARKS = string.punctuation.encode()


class _WordIds(dict):
    """Token ids of a word as little-endian 32-bit integers. Words are independent in this tokenizer family."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.rstrip(_MARKS)
        if core != word and b"<|" not in word and core[-1:].isalnum():  # of bytes: ASCII letters and digits only
            ids = self[core] + self[word[len(core) :]]  # marks after these are tokens of their own
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """Kept by a Python worker from task to task."""
    return _WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit) of every document's pieces.

    Each text gets ``end_id`` at its end; only texts longer than ``tokens`` are cut. The tokenizer must
    lower letters, drop white space and never join characters across it, nor ASCII letters and digits with
    marks after them; its special tokens must begin with ``<|``. A null or empty text is one piece that holds
    only ``end_id``. Repeated rows are tokenized one by one; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = _word_ids(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                raw = text.as_py() or b""
                words = raw.lower().split()  # of bytes: A-Z and ASCII white space only
                if b"<|" in raw:  # special tokens count only as they are spelled
                    words = [w if b"<|" in w else w.lower() for w in raw.split()]
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    schema = "doc_id long, piece long, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class _Lengths:
    """Unpacked pieces counted by length; bit n of ``present`` says that one of length n is left."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.present = sum(1 << n for n, count in enumerate(self.left) if count)

    def longest(self, limit: int) -> int:
        """The greatest length left up to ``limit``, or -1."""
        return (self.present & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.present ^= 1 << n

    def put_back(self, n: int) -> None:
        self.left[n] += 1
        self.present |= 1 << n

    def best_pair(self, room: int) -> tuple[int, int]:
        """Two lengths left whose sum comes closest to ``room`` from below; (0, 0) if no two fit."""
        best = (0, 0)
        first = self.longest(room - 1)
        while 2 * first > sum(best):
            second = self.longest(min(room - first, first))
            if second == first and self.left[first] < 2:
                second = self.longest(first - 1)
            if second > 0 and first + second > sum(best):
                best = (first, second)
                if first + second == room:
                    break
            first = self.longest(first - 1)
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A sequence takes the longest piece that fits until none does. If space is left, its shortest piece
    gives way to the two unpacked pieces that fill the widened gap best, provided they fill it better.
    """
    by_length = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[by_length], np.arange(capacity + 1)).tolist()
    left = _Lengths(lengths, capacity)
    chosen: list[int] = []
    sizes: list[int] = []
    while left.present:
        gap, held = capacity, []
        while (n := left.longest(gap)) > 0:
            left.take(n)
            held.append(n)
            gap -= n
        if gap and left.present:
            pair = left.best_pair(gap + held[-1])
            if sum(pair) > held[-1]:
                left.put_back(held.pop())
                for n in pair:
                    left.take(n)
                    held.append(n)
        for n in held:
            chosen.append(following[n])
            following[n] += 1
        sizes.append(len(held))
    rows = by_length[chosen]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[rows] = np.repeat(np.arange(len(sizes)), sizes)
    before = np.cumsum(lengths[rows]) - lengths[rows]
    first = np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, np.int64)
    offset[rows] = before - np.repeat(before[first], sizes) if sizes else 0
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset; ``length`` must lie in 1 to ``capacity``.

    The pieces are checkpointed, because their number sets how many tasks pack them. They are dealt out
    at random, so every task sees the whole mix of lengths. An empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).withColumn("sequence_id", F.spark_partition_id().cast("long"))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if held and sum(map(len, held)):
            rows = pd.concat(held, ignore_index=True)
            sequence, offset = best_two_fit(rows["length"].to_numpy(np.int64), capacity)
            yield rows.assign(sequence_id=(rows["sequence_id"].to_numpy(np.int64) << 40) + sequence, offset=offset)

    schema = StructType([*dealt.schema.fields, StructField("offset", LongType())])
    return dealt.mapInPandas(fill, schema)
