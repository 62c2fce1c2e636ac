"""Graph mining on small built graphs, against brute force and NumPy."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators import graph as g
from orrery.operators import pagerank as pr
from orrery.runtime import Workspace


def _graph(spark, edges, extra=()):
    e = spark.createDataFrame(sorted({(min(a, b), max(a, b)) for a, b in edges}), "src bigint, dst bigint")
    ids = sorted({x for ab in edges for x in ab} | set(extra))
    v = spark.createDataFrame([(i,) for i in ids], "id bigint")
    return v, e


def _components(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    ids = list(range(100, 160))
    edges = [tuple(rnd.sample(ids, 2)) for _ in range(45)]
    v, e = _graph(spark, edges, extra=ids + [999])
    got = {r["id"]: r["component"] for r in g.connected_components(v, e, Workspace(spark, "t")).collect()}
    assert got == _components(ids + [999], edges)
    sizes = {r["component"]: (r["n_vertices"], r["n_edges"]) for r in g.component_sizes(
        g.connected_components(v, e), e).collect()}
    assert sum(n for n, _ in sizes.values()) == len(got)
    assert sum(m for _, m in sizes.values()) == e.count()


def _peel(ids, edges, eps):
    h, trace = set(ids), []
    while h:
        he = [(a, b) for a, b in edges if a in h and b in h]
        dens = len(he) / len(h)
        trace.append((len(h), len(he), dens))
        deg = {i: 0 for i in h}
        for a, b in he:
            deg[a] += 1
            deg[b] += 1
        h = {i for i in h if deg[i] > 2.0 * (1.0 + eps) * dens}
    return trace


def test_peeling_matches_brute_force_and_bound(spark):
    rnd = random.Random(7)
    ids = list(range(1, 11))
    # A planted 5-clique plus sparse noise and an isolated vertex.
    edges = set(itertools.combinations(range(1, 6), 2)) | {tuple(sorted(rnd.sample(ids, 2))) for _ in range(6)}
    edges = sorted(edges)
    v, e = _graph(spark, edges, extra=ids + [11])
    res = g.densest_subgraph(v, e, 0.1)
    expected = _peel(ids + [11], edges, 0.1)
    assert [(nv, ne) for _, nv, ne, _ in res.trace] == [(nv, ne) for nv, ne, _ in expected]
    best = max(d for _, _, d in expected)
    assert res.density == pytest.approx(best)
    optimum = max(
        sum(1 for a, b in edges if a in s and b in s) / len(s)
        for k in range(1, 12) for s in map(set, itertools.combinations(ids + [11], k))
    )
    assert res.density * 2 * 1.1 >= optimum - 1e-12


def _ppr_exact(ids, edges, seed, d=0.85):
    idx = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    a = np.zeros((n, n))
    for x, y in edges:
        a[idx[x], idx[y]] = a[idx[y], idx[x]] = 1.0
    w = a / a.sum(axis=0, keepdims=True)
    e = np.zeros(n)
    e[idx[seed]] = 1.0
    return dict(zip(ids, np.linalg.solve(np.eye(n) - d * w, (1 - d) * e)))


@pytest.mark.parametrize("slice_arcs", [2, 1_000_000])
def test_personalized_pagerank_solves_the_linear_system(spark, slice_arcs):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (6, 7)]
    _, e = _graph(spark, edges)
    seeds = spark.createDataFrame([(1,), (5,), (42,)], "seed bigint")
    got = pr.personalized_pagerank(e, seeds, slice_arcs=slice_arcs).collect()
    for seed in (1, 5):
        exact = _ppr_exact(list(range(1, 8)), edges, seed)
        scores = {r["id"]: r["score"] for r in got if r["seed"] == seed}
        assert sum(scores.values()) == pytest.approx(1.0, abs=1e-9)
        for k, val in exact.items():
            assert scores[k] == pytest.approx(val, rel=1e-6)
    assert [(r["id"], r["score"]) for r in got if r["seed"] == 42] == [(42, 1.0)]


def test_conductance_sweep_matches_brute_force_cuts(spark):
    edges = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6), (6, 7), (2, 7)]
    v, e = _graph(spark, edges)
    seeds = spark.createDataFrame([(1,)], "seed bigint")
    scores = pr.personalized_pagerank(e, seeds).select("id", "score")
    order = pr.sweep_order(scores)
    sweep = sorted(pr.conductance_sweep(order, g.degrees(v, e), e).collect(), key=lambda r: r["rank"])
    ranked = [r["id"] for r in sweep]
    deg = {x: sum(1 for ab in edges if x in ab) for x in range(1, 8)}
    for r in sweep:
        prefix = set(ranked[: r["rank"]])
        cut = sum(1 for a, b in edges if (a in prefix) != (b in prefix))
        vol = sum(deg[x] for x in prefix)
        assert (r["volume"], r["cut"]) == (vol, cut)
        assert r["conductance"] == pytest.approx(cut / vol)
    assert sweep[-1]["cut"] == 0


def test_local_community_finds_the_seed_clique(spark):
    left = list(itertools.combinations(range(1, 6), 2))
    right = list(itertools.combinations(range(6, 11), 2))
    edges = left + right + [(5, 6)]
    v, e = _graph(spark, edges)
    scores = pr.personalized_pagerank(e, spark.createDataFrame([(1,)], "seed bigint")).select("id", "score")
    sweep = pr.conductance_sweep(pr.sweep_order(scores), g.degrees(v, e), e)
    community = pr.local_community(sweep).collect()
    assert sorted(r["id"] for r in community) == [1, 2, 3, 4, 5]
    assert community[0]["conductance"] == pytest.approx(1 / 21)


def test_reachable_and_induced(spark):
    edges = [(1, 2), (2, 3), (7, 8)]
    _, e = _graph(spark, edges)
    assert sorted(r["id"] for r in g.reachable_from(e, 3).collect()) == [1, 2, 3]
    assert [r["id"] for r in g.reachable_from(e, 99).collect()] == [99]
    ids = spark.createDataFrame([(1,), (2,), (7,)], "id bigint")
    assert sorted(tuple(r) for r in g.induced_subgraph(e, ids).collect()) == [(1, 2)]


def test_density_of_empty_graph(spark):
    v = spark.createDataFrame([], "id bigint")
    e = spark.createDataFrame([], "src bigint, dst bigint")
    assert tuple(g.density(v, e).first()) == (0, 0, 0.0)
    assert g.densest_subgraph(v, e).trace == []
    with pytest.raises(ValueError):
        g.densest_subgraph(v, e, epsilon=-1)
    assert g.degrees(spark.createDataFrame([(5,)], "id bigint"), e).where(F.col("degree") == 0).count() == 1


def test_pagerank_is_relatively_exact_far_down_a_chain(spark):
    n = 120
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "src bigint, dst bigint")
    got = {r["id"]: r["score"] for r in pr.personalized_pagerank(edges, spark.createDataFrame([(0,)], "seed bigint")).collect()}
    walk = np.zeros((n, n))
    for i in range(n):
        near = [j for j in (i - 1, i + 1) if 0 <= j < n]
        walk[near, i] = 1 / len(near)
    exact = np.linalg.solve(np.eye(n) - 0.85 * walk, 0.15 * np.eye(n)[0])
    assert all(got[i] == pytest.approx(x, rel=1e-3) for i, x in enumerate(exact) if x > 1e-12)


@pytest.mark.parametrize("slice_arcs", [1, 1_000_000])
def test_pagerank_rounds_leave_the_arcs_in_place(spark, slice_arcs):
    placed, hubs = pr._sliced(pr._transition_arcs(spark.range(99).selectExpr("id as src", "id + 1 as dst")), slice_arcs)
    ws = Workspace(spark, "arcs")
    hubs = ws.persist(hubs, "hubs") if slice_arcs == 1 else None
    stored, table = ws.bucketed(placed, pr._place(hubs), "arcs")
    state = ws.persist(spark.createDataFrame([(0, 0, 1.0, 0.0)], "seed bigint, v bigint, cur double, prev double"), "state")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pr._step(state, stored, hubs, 1.0, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        ws.forget(table)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    # One exchange moves the state to the arcs, one adds up the scores; the arcs are read as they lie.
    assert plan.count("Exchange hashpartitioning") == 2


def test_component_of_a_long_chain(spark):
    n = 3000
    chain = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(n + 5, n + 6)], "src long, dst long")
    found = g.reachable_from(chain.unionByName(apart), n // 2, max_hops=2)
    assert found.agg(F.count("*"), F.min("id"), F.max("id")).first()[:] == (n + 1, 0, n)
