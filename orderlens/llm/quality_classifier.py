"""A learned quality score: naive Bayes weights on n-gram indicators under a linear hinge-loss model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import class_share, held_out, training_texts
from orderlens.llm.shingles import WORDS_AND_MARKS, flat_texts, mix, slices

#: Bits of an n-gram's number, and training documents of each class at most.
FEATURE_BITS = 20
MOST_PER_CLASS = 4000
PASSES = 12


class Model(NamedTuple):
    """``ratios`` scale the indicators, ``weights`` hold ratio times learned weight, and a line maps margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def ngram_numbers(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text: words, marks, and word pairs and triples.

    Pairs and triples are numbered by the differences of their words, so all that repeat one word share
    a number: repetition is seen even in words never met in training. Number 0 is in every text.
    """
    for part in flat_texts(texts):
        starts, ends, before = part.tokens(WORDS_AND_MARKS)
        singles = part.hashes(starts, ends)
        starts, ends, words_before = part.tokens()
        words = part.hashes(starts, ends)
        steps = np.append(words[1:] - words[:-1], np.uint64(0)) if len(words) else words
        pairs = mix(steps + np.uint64(1))
        triples = mix(steps * np.uint64(3) + np.append(steps[1:], np.uint64(0)) * np.uint64(5) + np.uint64(2)) if len(words) else words
        for i in range(len(before) - 1):
            a, b = words_before[i], words_before[i + 1]
            found = np.concatenate([singles[before[i] : before[i + 1]], pairs[a : max(a, b - 1)], triples[a : max(a, b - 2)]])
            yield np.unique(np.append((found >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.int32(0)))


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = PASSES) -> np.ndarray:
    """Weights of the hinge-loss model over unit-length rows of scaled indicators."""
    weights = np.zeros(len(ratios))
    alpha = np.zeros(len(rows))
    values = [ratios[r] / (np.linalg.norm(ratios[r]) or 1) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]]) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost)  # rows have length 1
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def _margin(row: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> float:
    return float(weights[row].sum() / (np.linalg.norm(ratios[row]) or 1))


def fit_line(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of the log-odds by Newton's method, for classes weighted to ``share``."""
    weight = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + 1e-2 * line * [1, 0]
        line -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
        line[0] = np.clip(line[0], 0, 50)
        line[1] = np.clip(line[1], -50, 50)
    return float(line[0]), float(line[1])


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, share: float) -> Model:
    """Train on four fifths of the rows and fit the score's line to the rest; without both classes every score is ``share``."""
    ones = np.zeros(1 << FEATURE_BITS)
    log_odds = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if len(set(labels.tolist())) < 2 or min(np.bincount(labels)) < 5:
        return Model(ones, ones, 0.0, log_odds)
    rest = np.arange(len(rows)) % 5 == 0
    counts = [np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(~rest & (labels == k))]), minlength=len(ones)) + 1.0 for k in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    fitted = np.flatnonzero(~rest)
    weights = ratios * dual_coordinate_descent([rows[i] for i in fitted], 2.0 * labels[fitted] - 1, ratios)
    margins = np.array([_margin(rows[i], ratios, weights) for i in np.flatnonzero(rest)])
    return Model(ratios.astype(np.float32), weights.astype(np.float32), *fit_line(margins, labels[rest], share))


def fit(docs: DataFrame, labels: DataFrame, target: str = "quality", most_per_class: int = MOST_PER_CLASS) -> Model:
    """Learn ``target`` from at most ``most_per_class`` documents of each class; only their feature numbers reach the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in ngram_numbers(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "row"])

    chosen = training_texts(docs, labels, target, most_per_class).mapInArrow(features, "label int, row binary").collect()
    chosen.sort(key=lambda r: r.row)  # the same model whatever order tasks end in
    chosen = [chosen[i] for i in np.random.default_rng(1).permutation(len(chosen))]
    rows = [np.frombuffer(r.row, np.int32) for r in chosen]
    return fit_rows(rows, np.array([r.label for r in chosen], dtype=np.int64), class_share(labels, target))


def chances(texts: pa.Array, model: Model) -> np.ndarray:
    """The model's chance of label 1 for each text."""
    margins = np.array([_margin(row, model.ratios, model.weights) for row in ngram_numbers(texts)], dtype=float)
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.intercept, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out and score (the chance of label 1) of every document.

    Null and empty texts get the score of a text without words. Repeated rows are scored one by one, and
    columns other than doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances(batch.column(1), shared.value), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double").select("doc_id", held_out().alias("held_out"), "score")


def filter_documents(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns, in one pass and without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, at)):
            yield batch.filter(pa.array(chances(batch.column(at), shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)
