"""Recommenders on a small built viewing table, against dense NumPy algebra."""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np
import pytest
from orrery.operators import recommend as rc

# Made-up sessions: (member, show); member 9 watches nothing catalogued, show
# 104 is not in the catalogue, members 5 and 6 form their own component.
SESSIONS = [(1, 100), (1, 101), (1, 100), (2, 101), (2, 102), (3, 100), (3, 102), (3, 103),
            (4, 103), (5, 110), (6, 110), (6, 111), (9, 104), (9, None)]
SHOWS = [100, 101, 102, 103, 110, 111]


def _matrix(spark):
    viewings = spark.createDataFrame(SESSIONS, "member_id bigint, show_id bigint")
    shows = spark.createDataFrame([(s, f"made-up title {s}") for s in SHOWS], "show_id bigint, title string")
    return rc.interaction_matrix(viewings, shows), shows


def _dense():
    pairs = sorted({(m, s) for m, s in SESSIONS if s in SHOWS})
    members = sorted({m for m, _ in pairs})
    a = np.zeros((len(members), len(SHOWS)))
    for m, s in pairs:
        a[members.index(m), SHOWS.index(s)] = 1.0
    return members, a


@pytest.mark.parametrize("block_shows", [512, 2], ids=["one block", "several blocks"])
def test_bipartite_pagerank_matches_the_full_linear_system(spark, block_shows):
    r, _ = _matrix(spark)
    targets = spark.createDataFrame([(1,), (5,), (9,)], "member_id bigint")
    scores = rc.pagerank_scores(r, targets, block_shows=block_shows)
    got = {(x["member_id"], x["show_id"]): x["score"] for x in scores.collect()}
    members, a = _dense()
    nm, ns = a.shape
    adj = np.block([[np.zeros((nm, nm)), a], [a.T, np.zeros((ns, ns))]])
    deg = adj.sum(axis=0)
    walk = adj / np.where(deg > 0, deg, 1.0)
    for u in (1, 5):
        e = np.zeros(nm + ns)
        e[members.index(u)] = 1.0
        p = np.linalg.solve(np.eye(nm + ns) - 0.85 * walk, 0.15 * e)
        for j, s in enumerate(SHOWS):
            exact = p[nm + j]
            if exact > 1e-12:
                assert got[(u, s)] == pytest.approx(exact, rel=1e-6)
            else:
                assert (u, s) not in got
    assert not any(m == 9 for m, _ in got)


def test_item_and_user_scores_match_matrix_products(spark):
    r, _ = _matrix(spark)
    targets = spark.createDataFrame([(1,), (3,)], "member_id bigint")
    members, a = _dense()
    q = a.sum(axis=0)
    p = a.sum(axis=1)
    s_items = (a.T @ a) / np.sqrt(np.outer(q, q))
    s_users = (a @ a.T) / np.sqrt(np.outer(p, p))
    items = {(x[0], x[1]): x[2] for x in rc.item_item_scores(r, targets).collect()}
    users = {(x[0], x[1]): x[2] for x in rc.user_user_scores(r, targets).collect()}
    for u in (1, 3):
        i = members.index(u)
        for j, s in enumerate(SHOWS):
            for got, want in ((items, (a @ s_items)[i, j]), (users, (s_users @ a)[i, j])):
                if want > 0:
                    assert got[(u, s)] == pytest.approx(want)
                else:
                    assert (u, s) not in got


def test_rank_all_items_fills_unscored_shows_by_id(spark):
    r, shows = _matrix(spark)
    targets = spark.createDataFrame([(1,), (77,)], "member_id bigint")
    ranked = rc.rank_all_items(rc.item_item_scores(r, targets), targets, shows, k=5).collect()
    lonely = sorted((x["rank"], x["show_id"], x["score"]) for x in ranked if x["member_id"] == 77)
    assert lonely == [(1, 100, 0.0), (2, 101, 0.0), (3, 102, 0.0), (4, 103, 0.0), (5, 110, 0.0)]
    mine = [x for x in ranked if x["member_id"] == 1]
    assert sorted(x["rank"] for x in mine) == [1, 2, 3, 4, 5]
    truth = spark.createDataFrame([(1, 103), (1, 103), (77, 100)], "member_id bigint, show_id bigint")
    curve = {(x["member_id"], x["k"]): (x["hits"], x["precision"]) for x in rc.precision_at_k(
        rc.rank_all_items(rc.item_item_scores(r, targets), targets, shows, k=5), truth).collect()}
    assert curve[(77, 1)] == (1, 1.0) and curve[(77, 5)] == (1, 0.2)


def test_slicing_hot_keys_does_not_change_scores(spark):
    r, _ = _matrix(spark)
    targets = spark.createDataFrame([(1,), (3,), (5,)], "member_id bigint")
    for fn in (rc.item_item_scores, rc.user_user_scores):
        wide = sorted(tuple(x) for x in fn(r, targets).collect())
        sliced = sorted(tuple(x) for x in fn(r, targets, chunk=1).collect())
        assert [x[:2] for x in wide] == [x[:2] for x in sliced]
        assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(wide, sliced))
    assert sorted(tuple(x) for x in rc.show_similarity(r, chunk=1).collect()) == sorted(
        tuple(x) for x in rc.show_similarity(r).collect()
    )


def test_watch_time_scores_match_the_weighted_similarity(spark):
    r, _ = _matrix(spark)
    r = r.withColumn("weight", 60.0 + r.member_id * 7 + r.show_id % 5)
    targets = spark.createDataFrame([(1,), (3,), (6,)], "member_id bigint")
    joined = {(x[0], x[1]): x[2] for x in rc.item_item_scores(r, targets, rc.weighted_show_similarity(r)).collect()}
    assert {(x[0], x[1]): x[2] for x in rc.item_item_scores(r, targets, weighted=True).collect()} == pytest.approx(joined)


@pytest.mark.parametrize("score", [rc.item_item_scores, rc.user_user_scores, rc.pagerank_scores])
def test_rankings_write_no_more_than_the_viewings_need(spark, score):
    # Made-up viewings of 700 shows, each with its neighbours; whole tables of shows by shows would have 490,000 entries.
    r = spark.createDataFrame([(m, (m * 3 + i) % 700, 1.0) for m in range(700) for i in range(4)], "member_id bigint, show_id bigint, weight double")
    targets = spark.createDataFrame([(5,), (6,)], "member_id bigint")
    shows = r.select("show_id").distinct()
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent
    before = sum(f.stat().st_size for f in root.rglob("*.parquet"))
    some = rc.rank_all_items(score(r, targets, best=4), targets, shows, 4)
    ranks = {(x["member_id"], x["rank"]): x["show_id"] for x in some.collect()}
    assert sum(f.stat().st_size for f in root.rglob("*.parquet")) - before < 1_000_000
    assert ranks == {(x["member_id"], x["rank"]): x["show_id"] for x in rc.rank_all_items(score(r, targets), targets, shows, 4).collect()}


@pytest.mark.parametrize("score", [rc.item_item_scores, rc.user_user_scores, rc.pagerank_scores])
def test_viewings_are_stored_once_and_not_copied_for_every_task(spark, score):
    r, _ = _matrix(spark)
    plan = score(r, r.select("member_id"), best=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "Join Cross" in plan
