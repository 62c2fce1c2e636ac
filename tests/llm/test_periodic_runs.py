"""Periodic runs against trying every period at every place."""

import random

import numpy as np
import pytest

from orrery.llm import periodic_runs


def every_run(words, least=6, times=4):
    """All runs by definition: each period's longest stretches, kept where no shorter period holds."""
    found = {}
    for q in range(1, len(words) // times + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(least, times * q):
                found.setdefault((at, end + q - at), q)
            at = max(end, at) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


@pytest.mark.parametrize(("least", "times"), [(6, 4), (1, 2), (5, 3)])
def test_runs_equal_trying_every_period(least, times):
    draw = random.Random(times)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 4)):
            part = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, 7))
            words += (part * draw.randint(1, 9))[: draw.randint(1, 60)]
        texts.append([w.encode() for w in words])
    for words, (runs, collapsed) in zip(texts, periodic_runs._search(texts, least, times), strict=True):
        want = every_run(words, least, times)
        assert sorted((r["start"], r["length"], r["period"]) for r in runs) == want
        assert collapsed.decode() == collapse([w.decode() for w in words], want)


def test_long_runs():
    for words in ([1] * 50_000, [1, 2, 3] * 20_000 + [7], list(range(1, 30_000))):
        symbols = np.array([*words, 0])
        want = [] if len(set(words)) > 9 else [(0, len(words) - (words[-1] == 7), 1 if len(set(words)) == 1 else 3)]
        assert periodic_runs.runs_of(symbols) == want


def test_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", 20)
    texts = [None, "", " \n", "a b " * 9 + "c", "É É\tÉ É É É x\x85y", "one two three", "one two three", "z " * 5000]
    docs = spark.createDataFrame([(None if i == 2 else min(i, 5), t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string").coalesce(1)
    found = periodic_runs.find_runs(docs).collect()
    assert [r.doc_id for r in found] == [0, 1, None, 3, 4, 5, 5, 5]
    for text, row in zip(texts, found):
        words = (text or "").encode().split()
        runs = every_run(words)
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapse([w.decode() for w in words], runs)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
