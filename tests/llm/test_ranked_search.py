"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from orrery.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def every_score(docs, items, k):
    """(item_id, rank, doc_id, score) by the formula, one document at a time."""
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    count, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in plain_terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms():
    assert ranked_search.terms("Don't stop\x1fÉTÉ2 _x_\x85{Z}") == [t.encode() for t in ["don", "t", "stop", "ÉtÉ2", "x", "\x85", "z"]]
    assert ranked_search.terms(None) == []


@pytest.mark.parametrize("places", [50, 4_000_000])
@pytest.mark.parametrize("queries", [3, 1000])
def test_equals_scoring_every_document(spark, monkeypatch, places, queries):
    monkeypatch.setattr(ranked_search, "BLOCK_PLACES", places)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", queries)
    draw = random.Random(places + queries)
    vocabulary = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(vocabulary, common, k=draw.choice([0, 3, 30, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # equal scores
    docs += [(2000, None), (2001, "w9 " * 30_000), (2002, "..."), (None, "w1 w299 w7")]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40])))) for i in range(12)]
    items += [(20, docs[7][1]), (21, "W9, w9; W9"), (22, "unheard"), (23, None), (24, "")]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    right = spark.createDataFrame([(*i, 1) for i in items + items[:2]], "item_id long, text string, rank int")
    found = sorted(tuple(r) for r in ranked_search.best_documents(left, right).collect())
    assert found == every_score(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.best_documents(docs, items).collect()] == every_score([(1, "a")], [(1, "a")], 10)
