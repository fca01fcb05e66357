"""Byte-level BPE of whole texts through a table of distinct words.

A corpus repeats its words, and each word's ids don't depend on its neighbours. So texts become lists of
word numbers, every distinct word is encoded once, and the ids are joined back by position:

1. Texts are split before single spaces. Each chunk of documents numbers its distinct words.
2. The chunks' words are dealt out by hash, so all uses of a word meet in one task, which encodes it once.
3. Ids return to their chunks and are joined with the word numbers by position.

Words and numbers travel in packed lists. A row for each word of each chunk would take more room than the texts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Characters of a chunk; one longer text is a chunk of its own.
CHUNK_CHARACTERS = 32_000_000
#: Distinct words that a task remembers. Beyond that it starts anew and may encode a word again.
REMEMBERED_WORDS = 2_000_000
#: A space after a character that isn't white space always begins a token.
_BREAK = re.compile(r"(?<=\S) ")
_UNUSUAL = re.compile(r"\s ")
_ZSTD = pa.Codec("zstd", compression_level=6)


class _Numbers(dict):
    """The number of each word in ``words``, which grows as new ones are met; ``lead`` belongs to all words."""

    def __init__(self, words: list[str], lead: str):
        super().__init__()
        self.words, self.lead = words, lead

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.words)
        self.words.append(self.lead + word)
        return number


class WordNumbers:
    """Splits texts into words that can be encoded one by one, and numbers the distinct ones."""

    def __init__(self, special: list[str]):
        self.words: list[str] = []
        self.first, self.later = _Numbers(self.words, ""), _Numbers(self.words, " ")
        self.special = special
        self.parts = re.compile("|".join(f"({re.escape(s)})" for s in sorted(special, key=len, reverse=True)) or r"(?!)")

    def of(self, text: str) -> Iterator[int]:
        """The numbers of the text's words in order. Special tokens are words of their own."""
        if any(s in text for s in self.special):
            for part in filter(None, self.parts.split(text)):
                yield from (self.first[part],) if part in self.special else self._plain(part)
        elif text:
            yield from self._plain(text)

    def _plain(self, text: str) -> Iterator[int]:
        first, *later = _BREAK.split(text) if _UNUSUAL.search(text) else text.split(" ")
        yield self.first[first]
        yield from map(self.later.__getitem__, later)


def _unzipped(data: bytes, size: int) -> bytes:
    return _ZSTD.decompress(data, size, asbytes=True) if size else b""


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, their lowest bytes first, then the next ones: like bytes compress better together."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return _ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(_unzipped(data, 4 * n), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """Kept by a Python worker from task to task."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


#: A row holds either a chunk's texts as word numbers, or one bucket of its words with their numbers.
#: ``mark`` is a checksum of the chunk's numbers.
_LISTS = "chunk long, mark long, bucket long, doc_ids array<long>, sizes array<long>, numbers binary, n long, lengths binary, words binary"
_IDS = "chunk long, mark long, doc_ids array<long>, sizes array<long>, numbers binary, n long, counts binary, ids binary"
_ARROW = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], _ARROW[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


class _Chunk:
    """Documents whose texts share one list of distinct words."""

    def __init__(self, special: list[str]):
        self.known, self.ids, self.sizes, self.numbers, self.characters = WordNumbers(special), [], [], array("I"), 0

    def add(self, doc_id: int | None, text: str) -> None:
        before = len(self.numbers)
        self.numbers.extend(self.known.of(text))
        self.ids.append(doc_id)
        self.sizes.append(len(self.numbers) - before)
        self.characters += len(text)

    def rows(self, chunk: int, buckets: int) -> Iterator[pa.RecordBatch]:
        words = pa.array(self.known.words, pa.large_binary())
        numbers = np.frombuffer(self.numbers, np.uintc)
        common = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")  # small numbers for common words
        rank = np.empty(len(words), np.int64)
        rank[common] = np.arange(len(words))
        packed = _packed(rank[numbers])
        mark = zlib.crc32(packed)
        yield _batch([(chunk, mark, mark % buckets, self.ids, self.sizes, packed, None, None, None)], _LISTS)
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in map(str.encode, self.known.words)), np.int64, len(words))[common]
        for b in range(buckets):
            if len(places := np.flatnonzero(bucket == b)):
                part = words.take(pa.array(common[places]))
                lengths = np.diff(np.frombuffer(part.buffers()[1], np.int64)[: len(part) + 1])
                text = _ZSTD.compress(part.buffers()[2][: lengths.sum()], asbytes=True)
                numbered = _packed(np.concatenate([np.diff(places, prepend=0), lengths]))
                yield _batch([(chunk, mark, b, None, None, None, len(places), numbered, text)], _LISTS)


def word_lists(docs: DataFrame, special: list[str], buckets: int) -> DataFrame:
    """The documents in chunks, as word numbers and lists of distinct words."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, chunk = TaskContext.get().partitionId() << 32, _Chunk(special)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                chunk.add(doc_id, text.as_py() or "")
                if chunk.characters >= CHUNK_CHARACTERS:
                    yield from chunk.rows(at, buckets)
                    at, chunk = at + 1, _Chunk(special)
        if chunk.ids:
            yield from chunk.rows(at, buckets)

    return docs.select("doc_id", "text").mapInArrow(number, _LISTS)


def word_ids(lists: DataFrame, definition: str) -> DataFrame:
    """``lists`` with ids in place of words. A task encodes a word where it first meets it, and passes word numbers on."""
    shared = lists.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(shared.value), {}
        for batch in batches:
            for row in range(len(batch)):
                chunk, mark, _, *texts, n, numbered, words = (c[row].as_py() for c in batch.columns)
                if words is None:
                    yield _batch([(chunk, mark, *texts, None, None, None)], _IDS)
                    continue
                steps, lengths = _unpacked(numbered, 2 * n).reshape(2, n).astype(np.int64)
                ends = np.cumsum(lengths).tolist()
                words = _unzipped(words, ends[-1])
                words = [words[a:b] for a, b in zip([0, *ends], ends)]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 10_000):
                    part = new[at : at + 10_000]
                    found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found))
                found = [known[w] for w in words]
                counts = np.fromiter(map(len, found), np.int64, n) // 4
                numbered = _packed(np.concatenate([steps, counts]))
                yield _batch([(chunk, mark, None, None, None, n, numbered, _packed(np.frombuffer(b"".join(found), "<u4")))], _IDS)

    return lists.mapInArrow(encode, _IDS)


def join_chunk(rows: pa.Table) -> pa.Table:
    """doc_id and ids of one chunk's documents."""
    if len(set(rows.column("mark").to_pylist())) > 1:
        raise RuntimeError("documents came in another order when a lost task was repeated; store them before encoding")
    order, counts, ids, text = [], [], [], None
    for _, _, *texts, n, numbered, found in zip(*(c.to_pylist() for c in rows.columns)):
        if found is None:
            text = texts
            continue
        steps, count = _unpacked(numbered, 2 * n).reshape(2, n).astype(np.int64)
        order.append(np.cumsum(steps))
        counts.append(count)
        ids.append(_unpacked(found, int(count.sum())))
    none = np.zeros(0, np.int64)
    order, counts, ids = (np.concatenate(x or [none]) for x in (order, counts, ids))
    ends = np.append(0, np.cumsum(4 * counts))
    table = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
    row_of = np.empty(len(order), np.int32)
    row_of[order] = np.arange(len(order))
    doc_ids, sizes, numbers = text
    found = table.take(pa.array(row_of[_unpacked(numbers, sum(sizes))]))
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": _runs(found, np.array(sizes))})


def _runs(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive values joined to one for each of ``sizes``, without a copy."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes))] if len(values) else np.zeros(len(sizes) + 1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")]).cast(pa.binary())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids (little-endian, 32 bits each) of every document's whole text.

    ``tokenizer_path`` is the file of a byte-level BPE that neither normalises texts nor adds a space. Special
    tokens in a text get their own ids. A null or empty text has no ids. Repeated rows are encoded one by
    one, and columns other than doc_id and text are not read. Rows must come in the same order when a task is
    repeated, as those of a stored table do; otherwise the job stops.
    """
    definition = _definition(tokenizer_path)
    special = [token.content for token in _tokenizer(definition).get_added_tokens_decoder().values()]
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = word_lists(docs, special, buckets).repartition(buckets, "bucket")
    return word_ids(dealt, definition).groupBy("chunk").applyInArrow(join_chunk, "doc_id long, ids binary")


def pieces(tokenizer_path: str) -> list[bytes]:
    """The bytes that each id stands for; ids without a piece stand for none."""
    tokenizer = _tokenizer(_definition(tokenizer_path))
    # Printable bytes stand for themselves; the others are written as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    table = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
    return table


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``text``, special tokens included: each of its ids joined with the id's piece.

    The table of pieces is as long as the vocabulary, so it is broadcast. Unknown ids add nothing, bytes that
    aren't UTF-8 become U+FFFD, and null ids give an empty text. A column named text is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_path))
    encoded = encoded.drop("text")
    at = encoded.columns.index("ids")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array([*shared.value, b""], pa.large_binary())
        for batch in batches:
            ids = batch.column(at).cast(pa.large_binary()).fill_null(b"")
            _, offsets, data = ids.buffers()
            ends = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1] // 4 if len(ids) else np.zeros(1, np.int64)
            flat = np.frombuffer(data or b"", "<u4", ends[-1] - ends[0], 4 * ends[0])
            texts = _runs(table.take(pa.array(np.minimum(flat, len(table) - 1))), np.diff(ends))
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.as_py().decode(errors="replace") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(join, StructType([*encoded.schema.fields, StructField("text", StringType())]))
