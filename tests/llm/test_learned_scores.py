"""The learned scores on made-up documents: held-out accuracy, odd rows, and exact neighbours."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import quality_classifier, toxicity
from orderlens.llm.labelled import class_share
from tests.llm.conftest import prose

LABELS = "doc_id long, quality int, toxic int, score double"


@pytest.fixture(scope="module")
def labelled(spark, odd_texts):
    """Prose, of which a third is spoiled by marks or repeats, and another third holds made-up rude words."""
    r = random.Random(8)
    docs, labels = [], []
    for i in range(600):
        text, kind = prose(i, r.randint(20, 90)), i % 3
        if kind == 1:
            text = text.replace(" ", "!! ") if i % 2 else f"w{i} " * 60
        if kind == 2:
            text = text.replace(" ", r.choice([" grumbo ", " snarfwit ", " snarfpol "]), 2)
        docs.append((i, text, 0.5))
        labels.append((i, int(kind != 1), int(kind == 2), 0.1))
    docs += [(1000 + i, t, 0.5) for i, t in enumerate(odd_texts)]
    labels += [(5, None, None, 0.0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize("method, target", [(quality_classifier, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy(labelled, method, target):
    docs, labels = labelled
    got = method.score(docs, method.fit(docs, labels, target))
    assert got.count() == docs.count()
    assert got.where("score IS NULL OR score < 0 OR score > 1 OR isnan(score)").count() == 0
    both = got.where("held_out").join(labels.drop("score"), "doc_id").where(F.col(target).isNotNull())
    right = both.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(target)).cast("double"))).first()[0]
    assert right >= 0.93


@pytest.mark.parametrize("method", [quality_classifier, toxicity])
def test_without_labels_or_documents(labelled, method):
    docs, labels = labelled
    model = method.fit(docs, labels.limit(0))
    assert method.score(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert method.score(docs.limit(0), method.fit(docs.limit(0), labels)).count() == 0


def test_block_max_search_is_exact():
    r = np.random.default_rng(4)
    vectors = []
    for _ in range(700):
        terms = np.sort(r.choice(40, r.integers(1, 6), replace=False))
        weights = r.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    labels = r.integers(0, 2, len(vectors))
    index = toxicity.BlockMaxIndex(vectors, labels, 40)
    dense = np.zeros((len(vectors), 40))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    for terms, weights in vectors[:80]:
        every = np.sort(dense[:, terms] @ weights)[::-1]
        _, cosines = index.nearest(terms, weights, 10)
        assert np.allclose(cosines, every[every > 0][:10])


def test_share_of_a_class_that_never_occurs(spark):
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, quality int")
    assert class_share(labels, "quality") == 0.0
    assert class_share(labels.limit(0), "quality") == 0.5


def test_toxicity_scores_equal_a_plain_cosine_search(spark, labelled):
    """Terms, weights, votes and curve worked out with dictionaries, for texts of plain letters and digits."""
    docs, labels = labelled
    docs = docs.where("doc_id < 600")
    model = toxicity.fit(docs, labels)
    known = set(model.vocabulary.tolist())
    words = lambda text: re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", text.lower())
    names = lambda word: [word, *(f"{word[:n]}|{n}" for n in toxicity.HEADS if len(word) > n)]

    # Which words the vocabulary holds is read from the terms of one-word texts.
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    telling = set()
    for word in {w for t in texts.values() for w in words(t)}:
        ((terms, _),) = toxicity.term_hashes(toxicity.pa.array([word]))
        telling |= {name for name, term in zip(names(word), terms.tolist(), strict=True) if term in known}
    assert len(telling) == len(known) > 0

    vectors = {}
    for i, text in texts.items():
        found = Counter(name for word in words(text) for name in names(word))
        vectors[i] = {t: n for t, n in found.items() if t in telling}
        vectors[i]["others"] = sum(found.values()) - sum(vectors[i].values())
    frequency = Counter(t for v in vectors.values() for t, n in v.items() if n)
    for i, v in vectors.items():
        weights = {t: (1 + math.log(n)) * math.log(1 + len(texts) / frequency[t]) * (toxicity.OTHERS if t == "others" else 1) for t, n in v.items() if n}
        length = math.sqrt(sum(w * w for w in weights.values()))
        vectors[i] = {t: w / length for t, w in weights.items()}
    training = {r["doc_id"] for r in labels.where(~toxicity.held_out() & F.col("toxic").isNotNull()).collect()} & set(texts)
    got = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    checked = 0
    for i in sorted(texts)[:150]:
        if telling & set(vectors[i]):
            cosines = sorted((sum(w * vectors[j].get(t, 0.0) for t, w in vectors[i].items()) for j in training), reverse=True)
            assert np.allclose(got[i]["near_cosines"], cosines[: toxicity.NEIGHBOURS])
            votes = [sum(c for c, y in zip(got[i]["near_cosines"], got[i]["near_labels"]) if y == label) for label in (0, 1)]
            share = model.odds * (votes[1] + 0.02) / (model.odds * (votes[1] + 0.02) + votes[0] + 0.02)
            assert math.isclose(got[i]["score"], 1 / (1 + math.exp(-model.curve[0] * math.log(share / (1 - share)) - model.curve[1])), rel_tol=1e-6)
            checked += 1
        else:
            assert got[i]["score"] == model.unmatched
    assert checked > 20


def test_curve_turns_votes_into_frequencies():
    votes = np.repeat(np.linspace(0.05, 0.95, 40), 1000)
    chance = 1 / (1 + np.exp(-2 * np.log(votes / (1 - votes)) - 0.7))
    labels = (np.tile(np.arange(1000), 40) < 1000 * chance).astype(int)  # in each thousand, as many ones as the chance says
    assert np.allclose(toxicity.fit_curve(votes, labels, 1.0), [2, 0.7], atol=0.01)
    assert np.allclose(toxicity.fit_curve(np.zeros(0), np.zeros(0, int), 1.0), [1, 0])
