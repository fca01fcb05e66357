"""Word and shingle hashes of whole Arrow text columns, computed on flat byte arrays.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z. A text's shingle set
holds the distinct hashes of its five-word windows; a text with fewer words has its whole word
sequence as one shingle, and a text without words has none. Hashes are 64 bits wide and the same
in every process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_PLACE = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Classes of bytes: 0 parts tokens, and a token is the longest run of one other class.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
#: The same, but runs of punctuation are tokens of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class FlatTexts:
    """Some texts as one byte array; row i lies from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.raw, self.offsets = raw, offsets
        # Tables for a text beyond a slice are made for that text alone.
        self._up, self._down = (_UP, _DOWN) if len(raw) < len(_UP) else (_powers(_BASE, len(raw) + 1), _powers(_BASE_INVERSE, len(raw) + 1))
        self._total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[raw] * self._up[: len(raw)], dtype=np.uint64, out=self._total[1:])

    def tokens(self, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every token, and the number of tokens before each row and after the last."""
        kind = classes[self.raw]
        edge = np.ones(len(kind) + 1, dtype=bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[self.offsets] = True
        starts = np.flatnonzero((kind > 0) & edge[:-1])
        ends = np.flatnonzero((kind > 0) & edge[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._down[starts])


def flat_texts(texts: pa.Array) -> Iterator[FlatTexts]:
    """The rows of a text column in order, in pieces of about SLICE_BYTES; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        yield FlatTexts(raw[at[first] : at[end]], at[first : end + 1] - at[first])
        first = end


def slices(batch: pa.RecordBatch, column: int, size: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take about ``size`` bytes, so that memory doesn't depend on how long its rows are."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else [0, 0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that begin at each word."""
    full = len(words) - width + 1
    total = np.zeros(max(full, 0), dtype=np.uint64)
    for j in range(width if full > 0 else 0):
        total += words[j : j + full] * _PLACE[j]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for part in flat_texts(texts):
        starts, ends, before = part.tokens()
        words = part.hashes(starts, ends)
        shingles = windows(words, width)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:  # the number of words tells short texts from the windows of longer ones
                yield mix(windows(words[a:b], b - a) + _PLACE[width + b - a]) if b > a else np.zeros(0, np.uint64)
