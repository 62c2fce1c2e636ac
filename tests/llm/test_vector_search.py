"""Vector searches against comparing all pairs."""

import numpy as np
import pytest

from orrery.llm import cross_polytope, nearest, pivot_search


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 20))
    x = centres[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 20)) * 0.6
    x[300:800] = x[300]  # a third of all rows are copies of one vector
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def table(spark, x):
    rows = [(i, v.tolist(), "q") for i, v in enumerate(x)]
    rows += [(9001, None, "q"), (9002, [float("nan")] * 20, "q"), (9003, [None, *[1.0] * 19], "q"), (None, x[0].tolist(), "q"), (9004, [1.0], "q"), (5, x[5].tolist(), "q")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string").repartition(5)


def lists(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_inner_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", 16)
    found = lists(pivot_search.largest_inner_products(table(spark, vectors), "vec_id", "embedding", k=5, query_step=50))
    whole = np.floor(256 * vectors).astype(int)
    ids = np.arange(len(whole))
    for q in range(0, len(whole), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert found[q] == [(i, scores[i]) for i in best]
    assert len(found) == 30


def test_recall_and_exact_scores(spark, vectors):
    found = lists(cross_polytope.nearest_neighbours(table(spark, vectors), "vec_id", "embedding", k=10, query_step=20))
    exact = lists(cross_polytope.exact_neighbours(table(spark, vectors), "vec_id", "embedding", 10, 20))
    hits = 0
    for q in range(0, len(vectors), 20):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(away)), away)) if i != q][:10]
        assert [i for i, _ in exact[q]] == best
        assert all(abs(s - away[i]) < 1e-12 for i, s in found[q])
        hits += len({i for i, _ in found[q]} & set(best))
    assert hits / (10 * len(exact)) >= 0.9
    assert [i for i, _ in found[320]] == list(range(300, 310))  # copies: smallest ids first


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert lists(cross_polytope.nearest_neighbours(few, "vec_id", "embedding", query_step=2))[0][0][0] == 2
    assert [i for i, _ in lists(pivot_search.largest_inner_products(few, "vec_id", "embedding"))[0]] == [2, 1]
    for search in (cross_polytope.nearest_neighbours, pivot_search.largest_inner_products):
        assert search(few.limit(0), "vec_id", "embedding").count() == 0


def test_isolated_queries_get_whole_lists(spark):
    draw = np.random.default_rng(5)
    x = 1 + draw.normal(size=(3000, 16)) * 0.01
    x[0] = -1  # opposite to all others
    found = lists(cross_polytope.nearest_neighbours(table(spark, x), "vec_id", "embedding", k=10, query_step=1000))
    away = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    assert [i for i, _ in found[0]] == [i for i in np.argsort(away, kind="stable") if i][:10]
    assert {len(f) for f in found.values()} == {10} and len(found) == 3
