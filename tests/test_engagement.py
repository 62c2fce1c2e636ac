"""Watch time, candidate sets, regret and exact fits on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators import bandits as bd
from orrery.operators import recommend as rc
from orrery.plans import bandits, recommend
from orrery.runtime import Workspace
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

WATCH_TIME = """
WITH s AS (SELECT DISTINCT ON (view_id) * FROM viewings ORDER BY view_id)
SELECT show_id, device, count(*), sum(seconds)::BIGINT, median(seconds)::DOUBLE FROM s
WHERE show_id IN (SELECT show_id FROM shows) AND seconds BETWEEN 0 AND 86400 GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_watch_time(spark, data_root, tmp_path, folder):
    got = recommend.show_watch_time(spark, f"{data_root}/{folder}", str(tmp_path / "out"))
    assert_same_rows(got.collect(), duck_views(f"{data_root}/{folder}").sql(WATCH_TIME).fetchall())
    matrix = spark.read.parquet(*map(str, (tmp_path / "out/matrix").glob("run=*/*")))
    assert matrix.agg(F.sum("weight")).first()[0] == got.agg(F.sum("total_seconds")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regret_against_the_clean_log(spark, data_root, folder):
    log = bandits._clean(spark, f"{data_root}/{folder}").toPandas().sort_values("seq")
    arms = spark.read.parquet(f"{data_root}/{folder}/experiments.parquet").toPandas().set_index("experiment_id")["n_arms"]
    best = log.groupby(["experiment_id", "arm"])["reward"].mean().groupby("experiment_id").max()
    expected = []
    for (e, s), g in log.groupby(["experiment_id", "strategy"]):
        for n, total in enumerate(g["reward"].cumsum(), 1):
            if n > arms[e]:
                expected.append((e, s, n - int(arms[e]), n * best[e] - total))
    got = {tuple(r)[:3]: r["regret"] for r in bandits.arm_regret_curve(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == {x[:3] for x in expected}
    assert all(got[x[:3]] == pytest.approx(x[3], abs=1e-6) for x in expected)


def test_ranking_stays_within_the_candidates(spark):
    scores = spark.createDataFrame([(1, 10, 9.0), (1, 20, 1.0)], "member_id long, show_id long, score double")
    items = spark.createDataFrame([(20,), (30,)], "show_id long")
    ranked = rc.rank_all_items(scores, spark.createDataFrame([(1,)], "member_id long"), items, 3)
    assert [(r["rank"], r["show_id"]) for r in ranked.orderBy("rank").collect()] == [(1, 20), (2, 30)]


def test_value_of_an_unplayed_arm_is_null(spark):
    row = spark.range(1).select(bd.ucb_value(F.lit(0.5), F.lit(0), F.lit(3), 0.5).alias("v")).first()
    assert row["v"] is None


@pytest.mark.parametrize("unit", [1.0, 60.0])
def test_weights_in_every_recommender(spark, unit):
    draw = np.random.default_rng(6)
    w = np.where(draw.random((25, 9)) < 0.4, draw.integers(1, 5000, (25, 9)), 0) / unit
    r = spark.createDataFrame([(i, j, float(w[i, j])) for i, j in np.argwhere(w).tolist()], "member_id long, show_id long, weight double")
    members, shows = w.sum(axis=1), w.sum(axis=0)
    step = np.zeros((34, 34))
    step[:25, 25:], step[25:, :25] = w / np.maximum(members, 1e-9)[:, None], (w / shows).T
    norm = np.where(members > 0, np.maximum(members, 1e-9) ** -0.5, 0)
    expected = {
        "item-item": w @ ((w.T @ w) / np.sqrt(np.outer(shows, shows))),
        "user-user": (norm[:, None] * (w @ w.T) * norm) @ w,
        "page-rank": np.linalg.solve(np.eye(34) - 0.85 * step.T, 0.15 * np.eye(34))[25:, :25].T,
    }
    targets = spark.createDataFrame([(i,) for i in range(0, 25, 3)], "member_id long")
    for method, want in expected.items():
        got = recommend._scores(method, r, targets, Workspace(spark, "weights"), weighted=True).collect()
        assert {(s.member_id, s.show_id) for s in got} == {(i, j) for i, j in np.argwhere(want > 0).tolist() if i % 3 == 0}
        assert all(s.score == pytest.approx(want[s.member_id, s.show_id], rel=1e-8) for s in got)


def test_weighting_study_beside_plain_precision(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    got = {(r.method, r.k): r for r in recommend.watch_time_weighting_study(spark, folder, 5, str(tmp_path / "out")).collect()}
    plain = {(r.method, r.k): r.mean_precision for r in recommend.mean_precision_by_method(spark, folder, 5).collect()}
    assert got.keys() == plain.keys() and len(got) == 15
    assert all(got[key].plain_precision == pytest.approx(plain[key]) for key in plain)
    # By item similarity the first five are those that the watch-time ranking lists.
    top = recommend.top_shows_by_watch_time(spark, folder, 5, str(tmp_path / "top"))
    truth = spark.read.parquet(f"{folder}/watch_truth.parquet").select("member_id", "show_id").distinct()
    hits = top.join(truth, ["member_id", "show_id"]).count()
    assert got["item-item", 5].weighted_precision == pytest.approx(hits / top.count())
