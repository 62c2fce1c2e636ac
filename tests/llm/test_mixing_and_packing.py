"""Mixtures and packed sequences, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orrery.llm import mixing, packing
from orrery.llm.queries import near_copies_as_clusters, packing_input, tokenizer_settings
from orrery.runtime import Workspace


def test_raking_meets_all_targets(spark):
    draw = random.Random(4)
    cells = [(t, la, s, draw.randint(50, 900)) for t in (0, 1) for la in ("en", None) for s in "abc"]
    table = spark.createDataFrame(cells, "topic int, lang string, source string, tokens long")
    wanted = {"topic": {0: 0.5, 1: 0.5}, "lang": {"en": 0.7, None: 0.3}, "source": {"a": 0.2, "b": 0.2, "c": 0.6}}
    kinds = {"topic": "int", "lang": "string", "source": "string"}
    targets = {d: spark.createDataFrame(list(w.items()), f"value {kinds[d]}, share double") for d, w in wanted.items()}
    rows = mixing.with_probabilities(mixing.rake(table, targets, Workspace(spark)), 0.6).collect()
    total = sum(r.tokens for r in rows)
    for d, shares in wanted.items():
        for value, share in shares.items():
            assert sum(r.tokens * r.weight for r in rows if r[d] == value) / total == pytest.approx(share, abs=2e-3)
    assert sum(r.tokens * r.probability for r in rows) / total == pytest.approx(0.6, abs=1e-6)


def test_mixture_keeps_every_row(spark):
    rows = [(i, f"text {i} " * (i % 9), "en" if i % 3 else None, "big" if i % 4 else "small", 1.0) for i in range(400)]
    rows += [(None, None, None, None, None), (3, "", "xx", "big", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight double")
    settings = tokenizer_settings()
    out = mixing.mix(docs, settings).collect()
    assert len(out) == 402
    assert {r.n_tokens for r in out if r.doc_id == 5} == {len(Tokenizer.from_str(settings).encode("text 5 " * 5).ids)}
    kept = sum(r.n_tokens for r in out if r.mix_selected) / sum(r.n_tokens for r in out)
    assert 0.65 < kept < 0.95
    assert mixing.mix(docs.limit(0), settings).count() == 0


def test_topics_rest_on_every_document(spark):
    texts = ["the cat sat on the mat " * (1 + i % 3) + f"{i}" for i in range(2500)] + ["0123456789 " * 9 + f"{i}" for i in range(2500)]
    x = np.array([mixing.profile(t) for t in texts], float)
    profiles = spark.createDataFrame([(None, bytearray(mixing.profile(t).tobytes())) for t in texts], "lang string, profile binary")
    means, centres = mixing.fit_topics(profiles.repartition(7), 2)
    assert np.array_equal(means[""], x.sum(axis=0) / len(x))
    halves = [x[:2500].mean(axis=0) - means[""], x[2500:].mean(axis=0) - means[""]]
    assert len(centres) == 2 and all(min(abs(c - h).max() for h in halves) < 1e-6 for c in centres)


def test_topics_start_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDS", 0)
    x = np.array([mixing.profile(f"text {i * i} {i % 7} " * 3) for i in range(3000)], float)
    profiles = spark.createDataFrame([("en", bytearray(p.astype(np.uint16).tobytes())) for p in x], "lang string, profile binary")
    _, centres = mixing.fit_topics(profiles, 1)
    apart = x - x.mean(axis=0)
    above = [apart[:, np.arange(1024) >> b & 1 == 1].sum(axis=1) > apart[:, np.arange(1024) >> b & 1 == 0].sum(axis=1) for b in range(mixing.HALVINGS)]
    _, group = np.unique(np.array(above).T, axis=0, return_inverse=True)
    assert centres[0] == pytest.approx(np.mean([apart[group == g].mean(axis=0) for g in np.unique(group)], axis=0), abs=1e-6)


def test_lengths_are_token_ids(spark):
    settings = tokenizer_settings()
    texts = [None, "", "  ", "a", " a  b\n", "é ü", "長い文章には空白がない" * 50, "Donaudampfschifffahrtsgesellschaft"]
    docs = spark.createDataFrame([(i, t, "xx", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    want = {i: len(Tokenizer.from_str(settings).encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in mixing.mix(docs, settings).collect()} == want
    assert {r.doc_id: r.length - 1 for r in packing_input(docs, settings).collect()} == want


def test_packing_loses_nothing_and_keeps_conflicts_apart(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice([0, 5, 30, 60, 99, 100, 101, 450]), draw.choice("aaab"), "dup" if i % 3 == 0 else str(i), "x") for i in range(1200)]
    rows += [(5000, None, None, None, "x"), (5001, 40, None, None, "x"), (5002, 40, "a", "same", "x"), (5002, 40, "a", "same", "x"), (None, 10, "a", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster string, piece string")
    out = packing.pack(docs, capacity=100, source_places=3).collect()
    got = Counter()
    for r in out:
        got[r.doc_id] += r.length
    want = Counter()
    for i, n, *_ in rows:
        want[i] += n or 0
    assert got == want and {r.doc_id for r in out} == {r[0] for r in rows}
    about = {r[0]: r for r in rows}
    bins = {}
    for r in out:
        bins.setdefault(r.sequence_id, []).append(r)
    for items in bins.values():
        items.sort(key=lambda r: (r.position, r.length))
        assert all(a.position + a.length == b.position for a, b in zip(items, items[1:])) and items[-1].position + items[-1].length <= 100
        clusters = Counter(about[r.doc_id][3] for r in items)
        assert all(n == 1 for c, n in clusters.items() if c is not None)
        assert max(Counter(about[r.doc_id][2] for r in items).values()) <= 3
    assert packing.pack(docs.limit(0)).count() == 0


def test_search_goes_on_to_the_tightest_compatible_bin():
    # 60 and 50 open two bins; the next 40 fits the first exactly but shares its cluster.
    assert packing.best_fit([60, 50, 40, 30], [0, 1, 2, 3], [0, 1, 0, 2], 100, 1) == [0, 1, 1, 0]


def test_near_copies_never_share_a_sequence(spark):
    draw = random.Random(8)
    text = " ".join(draw.choices([f"w{i}" for i in range(900)], k=700))
    rows = [(i, text + (f" end{i}" if i % 2 else ""), f"s{i}") for i in range(12)] + [(100 + i, f"other text {i} " * 9, "s") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    items = near_copies_as_clusters(docs, packing_input(docs, tokenizer_settings()))
    component = {r.doc_id: r.cluster for r in items.collect()}
    assert len(component) == 24 and len({component[i] for i in range(12)}) < 6
    placed = {(r.sequence_id, component[r.doc_id]) for r in packing.pack(items).collect()}
    assert len(placed) == packing.pack(items).count()
