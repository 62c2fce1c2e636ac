"""Bandit statistics and decision rules on a small built pull log."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions.best_of_betas import best_of_betas
from orrery.functions.random import with_beta_draw
from orrery.operators import bandits as bd

EXPERIMENTS = [(1, "made-up test", 3, 0.2), (2, "made-up two arms", 2, None)]


def _log(seed=5, n=60):
    rnd = random.Random(seed)
    rows = []
    for strategy in ("ucb1", "thompson"):
        for seq in range(1, n + 1):
            rows.append((1, strategy, seq * 2, rnd.randint(1, 3), round(rnd.random(), 3)))
    rows.append((2, "ucb1", 1, 1, 0.5))
    return rows


def _frames(spark, rows):
    pulls = spark.createDataFrame(
        [(*r, None) for r in rows],
        "experiment_id bigint, strategy string, seq bigint, arm int, reward double, logged_at timestamp",
    )
    experiments = spark.createDataFrame(EXPERIMENTS, "experiment_id bigint, title string, n_arms int, threshold double")
    return pulls, experiments


def test_validation_reasons(spark):
    # Made-up dirty rows: a repeat, a bad arm, a bad reward, NaN, an unknown experiment.
    rows = [(1, "ucb1", 1, 1, 0.5), (1, "ucb1", 1, 1, 0.5), (1, "ucb1", 2, 4, 0.5), (1, "ucb1", 3, None, 0.5),
            (1, "ucb1", 4, 2, 1.5), (1, "ucb1", 5, 2, float("nan")), (1, "ucb1", 6, 2, None), (9, "ucb1", 1, 1, 0.1),
            (1, "ucb1", 7, 3, 0.0), (1, "ucb1", 8, 3, 1.0)]
    pulls, experiments = _frames(spark, rows)
    v = bd.validate_pulls(pulls, experiments)
    reasons = {(r["experiment_id"], r["seq"]): r["reason"] for r in v.collect()}
    assert reasons == {
        (1, 1): None, (1, 2): "bad_arm", (1, 3): "bad_arm", (1, 4): "bad_reward", (1, 5): "bad_reward",
        (1, 6): "bad_reward", (9, 1): "unknown_experiment", (1, 7): None, (1, 8): None,
    }


def _table(spark, rows):
    pulls, experiments = _frames(spark, rows)
    log = bd.clean_log(bd.validate_pulls(pulls, experiments))
    return log, bd.arm_table(bd.arm_stats(log), experiments)


def test_ucb1_and_warmup(spark):
    rows = _log()
    _, table = _table(spark, rows)
    got = {(r["experiment_id"], r["strategy"], r["arm"]): r for r in bd.ucb1(table).collect()}
    # Experiment 2 has an unplayed arm: it goes next, with no UCB value.
    assert got[(2, "ucb1", 2)]["chosen"] and got[(2, "ucb1", 2)]["ucb"] is None
    warm = [tuple(r) for r in bd.warmup_arms(table).collect()]
    assert warm == [(2, "ucb1", 2, True)]
    stats = defaultdict(lambda: [0, 0.0])
    for e, s, _, arm, reward in rows:
        if e == 1 and s == "ucb1":
            stats[arm][0] += 1
            stats[arm][1] += reward
    j = sum(n for n, _ in stats.values()) - 3 + 1
    ucb = {a: s / n + 0.5 * math.sqrt(2 * math.log(j) / n) for a, (n, s) in stats.items()}
    best = min(ucb, key=lambda a: (-round(ucb[a], 12), a))
    for a in (1, 2, 3):
        assert got[(1, "ucb1", a)]["ucb"] == pytest.approx(ucb[a])
        assert got[(1, "ucb1", a)]["chosen"] == (a == best)


def test_policy_audit_ucb1_matches_a_replay_loop(spark):
    rows = _log(seed=9, n=40)
    log, _ = _table(spark, rows)
    history = bd.history_by_arm(log.join(spark.createDataFrame([(1, 3), (2, 2)], "experiment_id bigint, n_arms int"),
                                         "experiment_id"))
    got = {(r["experiment_id"], r["strategy"], r["seq"]): r["policy_arm"] for r in bd.policy_audit_ucb1(history).collect()}
    by_group = defaultdict(list)
    for e, s, seq, arm, reward in rows:
        by_group[(e, s)].append((seq, arm, reward))
    for (e, s), pulls in by_group.items():
        n_arms = 3 if e == 1 else 2
        n, tot = defaultdict(int), defaultdict(float)
        for seq, arm, reward in sorted(pulls):
            unplayed = [a for a in range(1, n_arms + 1) if n[a] == 0]
            if unplayed:
                want = unplayed[0]
            else:
                j = sum(n.values()) - n_arms + 1
                val = {a: tot[a] / n[a] + 0.5 * math.sqrt(2 * math.log(j) / n[a]) for a in range(1, n_arms + 1)}
                want = min(val, key=lambda a: (-round(val[a], 12), a))
            assert got[(e, s, seq)] == want
            n[arm] += 1
            tot[arm] += reward


def test_policy_audit_epsilon_greedy_matches_a_replay_loop(spark):
    rows = _log(seed=4, n=40)
    log, _ = _table(spark, rows)
    history = bd.history_by_arm(log.join(spark.createDataFrame([(1, 3), (2, 2)], "experiment_id bigint, n_arms int"),
                                         "experiment_id"))
    got = {(r["experiment_id"], r["strategy"], r["seq"]): r for r in bd.policy_audit_epsilon_greedy(history, c=0.5).collect()}
    assert len(got) == len(rows)
    by_group = defaultdict(list)
    for e, s, seq, arm, reward in rows:
        by_group[(e, s)].append((seq, arm, reward))
    followed = decided = 0
    for (e, s), pulls in by_group.items():
        n_arms = 3 if e == 1 else 2
        n, tot = defaultdict(int), defaultdict(float)
        for seq, arm, reward in sorted(pulls):
            r = got[(e, s, seq)]
            unplayed = [a for a in range(1, n_arms + 1) if n[a] == 0]
            if unplayed:
                assert (r["policy_arm"], r["epsilon"], r["greedy_arm"]) == (unplayed[0], None, None)
            else:
                best = min(range(1, n_arms + 1), key=lambda a: (-round(tot[a] / n[a], 12), a))
                assert r["greedy_arm"] == best
                assert r["epsilon"] == pytest.approx(min(1.0, 0.5 / (sum(n.values()) - n_arms + 1)))
                decided += 1
                followed += r["policy_arm"] == best
            n[arm] += 1
            tot[arm] += reward
    assert followed > 0.7 * decided > 0


def test_compounding_posterior_law(spark):
    rows = _log()
    log, table = _table(spark, rows)
    post = bd.beta_posterior_compounding(log, table).collect()
    counts = defaultdict(int)
    for e, s, _, arm, _ in rows:
        counts[(e, s, arm)] += 1
    for r in post:
        n = counts[(r["experiment_id"], r["strategy"], r["arm"])]
        assert r["alpha"] + r["beta"] == pytest.approx(2 + n * (n + 1) / 2)


def test_curves_and_strategy_comparison(spark):
    rows = _log()
    log, _ = _table(spark, rows)
    curve = {(r["strategy"], r["n_game"]): r["mean_reward"] for r in bd.reward_curve(log).collect()
             if r["experiment_id"] == 1}
    rewards = [r for e, s, _, _, r in sorted(rows, key=lambda x: x[2]) if e == 1 and s == "ucb1"]
    for k in (1, 7, 60):
        assert curve[("ucb1", k)] == pytest.approx(sum(rewards[:k]) / k)
    fail = {r["n_game"]: r["failure_rate"] for r in bd.failure_curve(log).collect()
            if r["experiment_id"] == 1 and r["strategy"] == "ucb1"}
    assert fail[10] == pytest.approx(sum(1 for x in rewards[:10] if x < 0.2) / 10)
    _, experiments = _frames(spark, rows)
    stacked = bd.compare_strategies({"reward": bd.reward_curve(log), "failure": bd.failure_curve(log)}, experiments)
    shown = {(r["curve"], r["n_game_shown"]): r["value"] for r in stacked.collect()
             if r["experiment_id"] == 1 and r["strategy"] == "ucb1"}
    assert min(k for _, k in shown) == 1 and shown[("reward", 1)] == pytest.approx(curve[("ucb1", 4)])


def test_beta_draws_have_the_beta_moments(spark):
    df = spark.range(20000).select(F.col("id"), F.lit(3.0).alias("a"), F.lit(7.0).alias("b"))
    draws = with_beta_draw(df, F.col("a"), F.col("b"), 11, ("id",), "theta")
    m = draws.agg(F.avg("theta"), F.var_samp("theta"), F.min("theta"), F.max("theta")).first()
    assert m[0] == pytest.approx(0.3, abs=0.005)
    assert m[1] == pytest.approx(3 * 7 / (10**2 * 11), rel=0.05)
    assert 0 < m[2] and m[3] < 1


def test_random_rules_do_not_depend_on_partitioning(spark):
    rows = _log()
    _, table = _table(spark, rows)
    one = sorted(tuple(r) for r in bd.thompson(table.coalesce(1), seed=3).collect())
    many = sorted(tuple(r) for r in bd.thompson(table.repartition(7), seed=3).collect())
    assert one == many
    eps_a = sorted(tuple(r) for r in bd.epsilon_greedy(table.coalesce(1), seed=3).collect())
    eps_b = sorted(tuple(r) for r in bd.epsilon_greedy(table.repartition(5), seed=3).collect())
    assert eps_a == eps_b
    assert sum(1 for r in one if r[-1]) == 3


def test_probability_of_the_best_arm():
    rng = np.random.default_rng(3)
    for alpha, beta in [([1, 1], [1, 1]), ([3.5, 8, 1], [2, 5.25, 1]), ([400, 420, 380, 2], [600, 590, 610, 9]), ([9e5, 9.01e5], [1e5, 1.01e5])]:
        got = best_of_betas(np.array(alpha, float), np.array(beta, float))
        assert got.sum() == pytest.approx(1, abs=1e-6)
        draws = rng.beta(alpha, beta, (400_000, len(alpha))).argmax(axis=1)
        assert got == pytest.approx(np.bincount(draws, minlength=len(alpha)) / 400_000, abs=4e-3)
    # For whole numbers, P(Beta(a, b) > Beta(c, d)) is a finite sum.
    a, b, c, d = 5, 60, 40, 30
    log_beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    exact = sum(math.exp(log_beta(c + i, b + d) - math.log(b + i) - log_beta(1 + i, b) - log_beta(c, d)) for i in range(a))
    assert best_of_betas(np.array([a, c], float), np.array([b, d], float))[0] == pytest.approx(exact, rel=1e-4)


def test_win_probability_counts_unplayed_arms_and_all_strategies(spark):
    log = spark.createDataFrame(
        [(1, "ucb1", 1, 1, 1.0), (1, "thompson", 1, 1, 1.0), (1, "ucb1", 2, 2, 0.0)],
        "experiment_id bigint, strategy string, seq bigint, arm int, reward double",
    )
    experiments = spark.createDataFrame([(1, 4), (2, 3)], "experiment_id bigint, n_arms int")
    rows = {r["arm"]: r for r in bd.win_probability(log, experiments).collect()}
    assert [rows[a]["n_played"] for a in (1, 2, 3, 4)] == [2, 1, 0, 0]
    assert rows[3]["p_best"] == pytest.approx(rows[4]["p_best"])
    assert rows[1]["p_best"] > rows[3]["p_best"] > rows[2]["p_best"]
