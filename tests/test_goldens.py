"""Tiny hand-computed cases with known answers for each operator family."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orrery.operators import bandits as bd
from orrery.operators import graph as g
from orrery.operators import pagerank as pr
from orrery.operators import recommend as rc
from orrery.operators import sketch as sk

# A 4-clique bridged to a triangle with a tail, plus a separate pair.
T1 = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6), (5, 7), (6, 7), (7, 8), (9, 10)]


def _edges(spark, pairs):
    both = pairs + [(b, a) for a, b in pairs]
    return g.simple_graph_edges(spark.createDataFrame(both, "user_id bigint, friend_id bigint"))


def test_t1_components_and_peeling(spark):
    e = _edges(spark, T1)
    v = g.graph_vertices(e)
    comps = {r["id"]: r["component"] for r in g.connected_components(v, e).collect()}
    assert comps == {**{i: 1 for i in range(1, 9)}, 9: 9, 10: 9}
    res = g.densest_subgraph(v, e, 0.1)
    assert [(nv, ne) for _, nv, ne, _ in res.trace] == [(10, 12), (6, 8), (4, 6)]
    assert sorted(r["id"] for r in res.vertices.collect()) == [1, 2, 3, 4] and res.density == 1.5


def test_t1_sweep(spark):
    e = _edges(spark, T1)
    comp = g.reachable_from(e, 1)
    ce = e.join(comp.select(F.col("id").alias("src")), "src", "left_semi")
    scores = pr.personalized_pagerank(ce, spark.createDataFrame([(1,)], "seed bigint")).select("id", "score")
    sweep = sorted(pr.conductance_sweep(pr.sweep_order(scores), g.degrees(comp, ce), ce).collect(), key=lambda r: r["rank"])
    expected = [(1, 3, 3), (4, 7, 5), (2, 10, 4), (3, 13, 1), (5, 16, 2), (7, 19, 3), (6, 21, 1), (8, 22, 0)]
    assert [(r["id"], r["volume"], r["cut"]) for r in sweep] == expected
    ppr = {r["id"]: r["score"] for r in scores.collect()}
    for vid, want in [(1, 0.292117), (4, 0.201496), (2, 0.175234), (5, 0.068577), (8, 0.012282)]:
        assert ppr[vid] == pytest.approx(want, abs=1e-6)
    community = pr.local_community(pr.conductance_sweep(pr.sweep_order(scores), g.degrees(comp, ce), ce)).collect()
    assert sorted(r["id"] for r in community) == [1, 2, 3, 4]
    assert community[0]["conductance"] == pytest.approx(1 / 9)


def test_t2_recommenders(spark):
    rows = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (3, 4), (4, 1), (4, 4), (4, 5)]
    r = spark.createDataFrame([(u, i, 1.0) for u, i in rows], "member_id bigint, show_id bigint, weight double")
    target = spark.createDataFrame([(1,)], "member_id bigint")
    sim = {r_["b"]: r_["similarity"] for r_ in rc.show_similarity(r).collect() if r_["a"] == 1}
    assert [sim[i] for i in range(1, 6)] == pytest.approx([1.0, 0.666667, 0.408248, 0.408248, 0.577350], abs=1e-6)
    for fn, want in [
        (rc.item_item_scores, [1.666667, 1.666667, 1.224745, 0.816497, 0.577350]),
        (rc.user_user_scores, [2.224745, 2.224745, 1.224745, 0.816497, 0.408248]),
        (rc.pagerank_scores, [0.160976, 0.162166, 0.059504, 0.051606, 0.025208]),
    ]:
        got = {x["show_id"]: x["score"] for x in fn(r, target).collect()}
        assert [got[i] for i in range(1, 6)] == pytest.approx(want, abs=1e-6)
        candidates = spark.createDataFrame([(3,), (4,), (5,)], "show_id bigint")
        ranked = rc.rank_all_items(fn(r, target).join(candidates, "show_id", "left_semi"), target, candidates, k=3)
        truth = spark.createDataFrame([(1, 3), (1, 5)], "member_id bigint, show_id bigint")
        prec = sorted((x["k"], x["precision"]) for x in rc.precision_at_k(ranked, truth).collect())
        assert [p for _, p in prec] == pytest.approx([1.0, 0.5, 0.666667], abs=1e-6)


def test_t3_sketch(spark):
    items = spark.createDataFrame(
        [(1,)] * 5 + [(123458,)] * 4 + [(10001,)] * 2 + [(2,)] * 3 + [(3,)], "key bigint"
    )
    sketch = sk.sketch_build(items)
    keys = spark.createDataFrame([(1,), (123458,), (10001,), (2,), (3,), (7,)], "key bigint")
    est = {r["key"]: r["estimate"] for r in sk.sketch_estimate(sketch, keys).collect()}
    assert est == {1: 9, 123458: 9, 10001: 2, 2: 3, 3: 1, 7: 0}
    cells = {(r["row"], r["bucket"]) for r in sketch.collect()}
    assert {(0, 1564), (1, 294), (2, 432), (3, 74), (4, 324), (1, 6837), (0, 1567), (4, 480)} <= cells


def test_t5_reward_log(spark):
    seq = [(1, 1.0), (2, 0.0), (3, 1.0), (4, 0.0), (1, 1.0), (3, 0.0), (1, 0.0), (2, 1.0)]
    log = spark.createDataFrame(
        [(1, "s", i + 1, a, rw, None) for i, (a, rw) in enumerate(seq)],
        "experiment_id bigint, strategy string, seq bigint, arm int, reward double, logged_at timestamp",
    )
    experiments = spark.createDataFrame([(1, 4)], "experiment_id bigint, n_arms int")
    table = bd.arm_table(bd.arm_stats(log), experiments)
    ucb = {r["arm"]: r for r in bd.ucb1(table).collect()}
    assert [ucb[a]["ucb"] for a in (1, 2, 3, 4)] == pytest.approx([1.184585, 1.134318, 1.134318, 0.897061], abs=1e-6)
    assert [a for a in ucb if ucb[a]["chosen"]] == [1]
    eg = bd.epsilon_greedy(table).first()
    assert eg["epsilon"] == 1.0 and eg["greedy_arm"] == 1
    conj = {r["arm"]: (r["alpha"], r["beta"]) for r in bd.beta_posterior(table).collect()}
    comp = {r["arm"]: (r["alpha"], r["beta"]) for r in bd.beta_posterior_compounding(log, table).collect()}
    assert conj == {1: (3, 2), 2: (2, 2), 3: (2, 2), 4: (1, 2)}
    assert comp == {1: (6, 2), 2: (2, 3), 3: (3, 2), 4: (1, 2)}
    curves = {"reward": bd.reward_curve(log), "failure": bd.failure_curve(log)}
    shown = {(r["curve"], r["n_game_shown"]): r["value"] for r in bd.compare_strategies(curves, experiments).collect()}
    assert [shown[("reward", k)] for k in (1, 2, 3, 4)] == pytest.approx([0.6, 0.5, 0.428571, 0.5], abs=1e-6)
    assert [shown[("failure", k)] for k in (1, 2, 3, 4)] == pytest.approx([0.4, 0.5, 0.571429, 0.5], abs=1e-6)
    edge = spark.createDataFrame([(0.199,), (0.2,)], "reward double").select(bd.binary_reward(F.col("reward")))
    assert [r[0] for r in edge.collect()] == [0.0, 1.0]
