"""Toxicity on made-up texts, and the index against plain cosines."""

import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orrery.llm import toxicity


def corpus(spark, n=1500):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(n):
        words = draw.choices([f"wort{a}{b}" for a in "abcdefgh" for b in "klmnopqr"], k=40)
        bad = i % 6 == 0
        if bad:
            words[draw.randrange(40)] = draw.choice(["dummkopf", "dummkopfes", "blockhead"])
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    judged = toxicity.score(docs, toxicity.fit(docs, labels)).withColumn("out", toxicity.held_out()).collect()
    assert len(judged) == 1500
    out = [r for r in judged if r.out]
    assert {r.doc_id for r in out} == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([(r.toxic_score >= 0.5) == (r.doc_id % 6 == 0) for r in out]) > 0.97
    assert not {e for r in judged for e in r.toxic_evidence} & {r.doc_id for r in out}


@pytest.mark.parametrize("least", [0.0001, 0.45])
def test_index_finds_the_nearest(least):
    draw = np.random.default_rng(2)
    held = draw.integers(1, 5, (500, 30)) * (draw.random((500, 30)) < np.where(np.arange(30) < 15, 0.03, 0.3))
    weights = draw.random(30) + 0.1
    x = np.where(held > 0, 1 + np.log(np.maximum(held, 1)), 0) * weights
    x /= np.maximum(np.linalg.norm(x, axis=1), 1e-9)[:, None]
    ids = draw.permutation(500)
    index = toxicity.Index.of(weights, (held > 0).sum(axis=1), np.nonzero(held)[1].astype(np.int32), held[held > 0], np.zeros(500), ids)
    index = pickle.loads(pickle.dumps(index))
    asked_terms = [draw.choice(30, draw.integers(0, 6), replace=False) for _ in range(300)]
    vectors = [(t, toxicity._vectors(np.array([len(t)] if len(t) else [], int), t, draw.integers(1, 5, len(t)), weights)) for t in asked_terms]
    for (terms, values), (best, found) in zip(vectors, index.neighbours(vectors, least=least), strict=True):
        asked = np.zeros(30)
        asked[terms] = values
        cosines = x @ asked
        want = np.sort(cosines[(cosines >= least) & (cosines <= toxicity.SAME)])[::-1][:10]
        own = cosines[np.argsort(ids)][index.doc_ids[best]]
        assert np.allclose(found, want, atol=2e-6) and np.allclose(own, found, atol=2e-6)


def test_scores_are_calibrated():
    draw = np.random.default_rng(4)
    parts = draw.uniform(0.01, 0.99, 20_000)
    shift, factor = toxicity.calibration(parts, (draw.random(20_000) < 1 / (1 + np.exp(1 - 2 * np.log(parts / (1 - parts))))).astype(float))
    assert abs(shift + 1) < 0.1 and abs(factor - 2) < 0.1
    assert toxicity.calibration(np.array([0.5]), np.array([1.0]))[1] == 1


def test_few_examples_and_rare_insults_count(spark):
    docs, labels = corpus(spark, 90)
    # Made up: a language with two toxic examples, which share one insult.
    rare = [(1001, "mot phrase livre", 0), (1002, "crapule phrase mot", 1), (1003, "livre crapule page", 1), (1006, "page livre mot", 0), (1007, "la crapule", None)]
    assert not any(zlib.crc32(str(i).encode()) % 5 == 0 for i, _, toxic in rare if toxic is not None)
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([r[:2] for r in rare], "doc_id long, text string"))
    labels = labels.union(spark.createDataFrame([(i, toxic) for i, _, toxic in rare], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert found[1007].toxic_score >= 0.5 and {1002, 1003} <= set(found[1007].toxic_evidence)
    assert found[1001].toxic_score < 0.5
    assert all(i not in r.toxic_evidence for i, r in found.items())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (1, ""), (2, "y " * 100_000)], "doc_id long, text string")
    for labels in ([], [(1, 1), (1, 0), (2, 0), (None, 1), (3, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        rows = toxicity.score(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.toxic_score <= 1 for r in rows)
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_terms_are_counted_in_any_script():
    texts = ["Ab, ab_CD 12 straße!", "“Ab” — ab… 東京 ab", "", None, "x" * 100_000, "unknown words"]
    known = sorted({h for t in texts[:2] for w in re.findall(r"[^\W_]+", (t or "").lower()) for h in toxicity._terms_of(w)})
    terms = toxicity.Terms(np.array(known, np.uint64))
    for _ in range(2):
        for t in texts:
            want = Counter(h for w in re.findall(r"[^\W_]+", (t or "").lower()) for h in toxicity._terms_of(w) if h in known)
            found, times = terms.counts(t)
            assert {known[i]: n for i, n in zip(found.tolist(), times.tolist(), strict=True)} == want
    assert "x" * 100_000 not in terms
