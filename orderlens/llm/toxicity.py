"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The vocabulary holds the terms (whole words and word beginnings) that training labels mark as telling. All other
terms of a text count as one more, so a text that holds a few telling words among many is unlike one full of them.
Votes become scores by a curve fitted to examples that were left out of the index that judged them.
Examples lie in an inverted index cut into blocks; each block stores the largest weight of each term,
which bounds the cosine of all its examples, so blocks that can't hold a nearest example are skipped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import class_share, held_out, training_texts
from orderlens.llm.shingles import WORDS_AND_MARKS, flat_texts

MOST_PER_CLASS = 3000
NEIGHBOURS = 15
#: Lengths in bytes of the word beginnings that are terms beside whole words.
HEADS = (5, 6, 7, 8)
#: Least chi-square of a telling term, beyond chance for some 100,000 terms, and terms kept at most.
LEAST_TELLING = 40.0
MOST_TERMS = 4096
#: Weight of the term for all other terms, beside its inverse document frequency.
OTHERS = 2.0
BLOCK = 256
#: Parts of the examples that are left out in turn to fit scores to votes.
PARTS = 5


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of rows: all term hashes, and the row of each, counted from the run's first."""
    for part in flat_texts(texts):
        starts, ends, before = part.tokens(WORDS_AND_MARKS)
        row = np.repeat(np.arange(len(before) - 1), np.diff(before))
        terms, rows = [part.hashes(starts, ends)], [row]
        for n in HEADS:
            longer = np.flatnonzero(ends - starts > n)
            terms.append(part.hashes(starts[longer], starts[longer] + n) + np.uint64(n))
            rows.append(row[longer])
        yield np.concatenate(terms), np.concatenate(rows)


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and counts of each text's vocabulary terms, in row order; ``vocabulary`` is sorted.

    The number after the last one stands for all other terms together.
    """
    for part, (terms, rows) in zip(flat_texts(texts), term_hashes(texts)):
        n, width = len(part.offsets) - 1, len(vocabulary) + 1
        place = np.searchsorted(vocabulary, terms)
        if len(vocabulary):
            place[vocabulary[np.minimum(place, width - 2)] != terms] = width - 1
        pairs, counts = np.unique(rows * width + place, return_counts=True)
        edges = np.searchsorted(pairs, np.arange(n + 1) * width)
        for i in range(n):
            a, b = edges[i], edges[i + 1]
            yield pairs[a:b] - i * width, counts[a:b]


class BlockMaxIndex:
    """Unit vectors of examples as postings by (block, term), with the largest weight of each."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_terms: int):
        # Examples with like leading terms share blocks, which makes the bounds tight.
        order = sorted(range(len(vectors)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
        self.labels, self.n_terms, self.blocks = labels[order], n_terms, -(-len(order) // BLOCK)
        place = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        terms = np.concatenate([vectors[i][0] for i in order]) if order else np.zeros(0, np.int64)
        weights = np.concatenate([vectors[i][1] for i in order]) if order else np.zeros(0)
        key = place // BLOCK * n_terms + terms
        by = np.lexsort((place, key))
        self.place, self.weights = place[by], weights[by]
        self.first = np.searchsorted(key[by], np.arange(self.blocks * n_terms + 1))
        self.most = np.zeros((n_terms, self.blocks))
        np.maximum.at(self.most, (terms, place // BLOCK), weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples with a positive cosine; ties go to the lower place."""
        bounds = weights @ self.most[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.first[block * self.n_terms + term], self.first[block * self.n_terms + term + 1]
                scores[self.place[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(scores)
            found, cosines = np.append(found, hit + block * BLOCK), np.append(cosines, scores[hit])
            best = np.lexsort((found, -cosines.round(12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


class Model(NamedTuple):
    """``odds`` turns votes of a sample with even classes into those of the corpus, ``curve`` votes into scores.

    ``unmatched`` is the score of a text without a telling term.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    odds: float
    curve: np.ndarray
    unmatched: float


def telling_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms whose presence differs most between the labels, by chi-square."""
    if len(set(labels.tolist())) < 2:
        return np.zeros(0, np.uint64)
    terms, inverse = np.unique(np.concatenate(rows), return_inverse=True)
    label = np.repeat(labels, [len(r) for r in rows])
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    ones, zeros = np.bincount(inverse, label, len(terms)), np.bincount(inverse, 1 - label, len(terms))
    both = ones + zeros
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (ones * (n0 - zeros) - zeros * (n1 - ones)) ** 2 * len(labels) / (n1 * n0 * both * (len(labels) - both))
    chi = np.nan_to_num(chi, posinf=0)
    chosen = np.lexsort((terms, -chi))[:MOST_TERMS]
    return np.sort(terms[chosen[chi[chosen] >= LEAST_TELLING]])


def _weighted(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / (np.linalg.norm(weights) or 1)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Documents of the whole corpus that hold each term or others, and their number. Tasks add up their own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for terms, _ in term_counts(batch.column(0), vocabulary):
                total[terms] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(vocabulary) + 2, np.int64)
    for r in rows:
        total[r.term] = r.n
    return total[:-1], int(total[-1])


def fit(docs: DataFrame, labels: DataFrame, target: str = "toxic", most_per_class: int = MOST_PER_CLASS) -> Model:
    """Index at most ``most_per_class`` labelled documents of each class; term weights come from all of ``docs``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part, (terms, rows) in zip(flat_texts(batch.column(1)), term_hashes(batch.column(1))):
                order = np.argsort(rows, kind="stable")
                edges = np.searchsorted(rows[order], np.arange(len(part.offsets)))
                sets = [np.unique(terms[order[a:b]]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(sets)), pa.array(sets, pa.binary())], ["label", "row"])
                done += len(sets)

    def counted(vocabulary: np.ndarray):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.stack(pair).astype(np.int64).tobytes() for pair in term_counts(batch.column(1), vocabulary)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "row"])

        return count

    chosen = training_texts(docs, labels, target, most_per_class)
    sample = chosen.mapInArrow(distinct, "label int, row binary").collect()
    vocabulary = telling_terms([np.frombuffer(r.row, np.uint64) for r in sample] or [np.zeros(0, np.uint64)], np.array([r.label for r in sample], np.int64))
    frequency, n_docs = document_frequencies(docs, vocabulary)
    idf = np.log(1 + n_docs / np.maximum(frequency, 1))
    idf[-1] *= OTHERS
    examples = sorted((r.row, r.label) for r in chosen.mapInArrow(counted(vocabulary), "label int, row binary").collect())
    vectors = [_weighted(*np.frombuffer(row, np.int64).reshape(2, -1), idf) for row, _ in examples]
    marks = np.array([label for _, label in examples], np.int64)
    known = np.array([is_telling(terms, vocabulary) for terms, _ in vectors], bool)
    share = min(max(class_share(labels, target), 1e-4), 1 - 1e-4)
    even = marks.mean() if len(set(marks.tolist())) == 2 else share
    odds = share / (1 - share) * (1 - even) / even
    rest = marks[~known]
    ones = odds * (rest.sum() + share)
    # Copies of a text fall in one part, so none is judged by another.
    part = np.array([zlib.crc32(row) % PARTS for row, _ in examples], np.int64)
    votes = np.full(len(marks), np.nan)
    for out in range(PARTS):
        judges = np.flatnonzero(part != out)
        index = BlockMaxIndex([vectors[i] for i in judges], marks[judges], len(idf))
        for i in np.flatnonzero((part == out) & known):
            votes[i] = vote(index, *vectors[i], odds)[0]
    curve = fit_curve(votes[known], marks[known], odds)
    return Model(vocabulary, idf, BlockMaxIndex(vectors, marks, len(idf)), odds, curve, float(ones / (ones + len(rest) - rest.sum() + 1 - share)))


def is_telling(terms: np.ndarray, vocabulary: np.ndarray) -> bool:
    """Whether a text's term numbers, in order, hold any of the vocabulary."""
    return len(terms) > 0 and terms[0] < len(vocabulary)


def fit_curve(votes: np.ndarray, labels: np.ndarray, odds: float) -> np.ndarray:
    """Slope and intercept of the logistic curve from a vote's log-odds to the chance of label 1.

    Newton's method in steps of at most 1. Few or one-sided votes leave it near (1, 0), which keeps votes as they are.
    """
    start = np.array([1.0, 0.0])
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], 1)
    curve, weight = start.copy(), np.where(labels == 1, odds, 1.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (weight * (p - labels)) + curve - start
        bend = (x.T * (weight * p * (1 - p))) @ x + np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, slope), -1, 1)
    return np.maximum(curve, [0.01, -np.inf])


def vote(index: BlockMaxIndex, terms: np.ndarray, weights: np.ndarray, odds: float, k: int = NEIGHBOURS) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of the vote for label 1 among the nearest examples, each weighing its cosine, with their labels and cosines."""
    found, cosines = index.nearest(terms, weights, k)
    labels = index.labels[found]
    ones, zeros = odds * (cosines @ labels), cosines @ (1 - labels)
    return (ones + 0.02 * odds) / (ones + zeros + 0.02 * odds + 0.02), labels, cosines


def score(docs: DataFrame, model: Model, neighbours: int = NEIGHBOURS) -> DataFrame:
    """doc_id, held_out, score, and as evidence the labels and cosines of the nearest examples.

    A text without a telling term, null and empty ones among them, gets the share of label 1 among
    such examples and no evidence. Repeated rows are scored one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, index, odds, curve, unmatched = shared.value
        for batch in batches:
            scores, labels, cosines = [], [], []
            for terms, counts in term_counts(batch.column(1), vocabulary):
                value, near, close = unmatched, (), ()
                if is_telling(terms, vocabulary):
                    value, near, close = vote(index, *_weighted(terms, counts, idf), odds, neighbours)
                    value = float(1 / (1 + np.exp(-curve[0] * np.log(value / (1 - value)) - curve[1])))
                scores.append(value)
                labels.append(list(near))
                cosines.append(list(close))
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(labels, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "near_labels", "near_cosines"])

    schema = "doc_id long, score double, near_labels array<long>, near_cosines array<double>"
    return docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("held_out", held_out())
