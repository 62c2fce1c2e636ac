"""Drift of arms against a fit of each arm alone."""

from __future__ import annotations

from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from orrery.plans import bandits


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_one_fit_for_each_arm(spark, data_root, folder):
    log = bandits._clean(spark, f"{data_root}/{folder}").collect()
    games, arms = defaultdict(int), defaultdict(list)
    for r in sorted(log, key=lambda r: (r["experiment_id"], r["strategy"], r["seq"])):
        games[r["experiment_id"], r["strategy"]] += 1
        arms[r["experiment_id"], r["strategy"], r["arm"]].append((games[r["experiment_id"], r["strategy"]], r["reward"]))
    found = {tuple(r)[:3]: r for r in bandits.arm_drift_report(spark, f"{data_root}/{folder}").collect()}
    assert set(found) == set(arms)
    for key, points in arms.items():
        row, n = found[key], len(points)
        x, y = np.array(points).T
        assert row["n"] == n
        if n < 3:
            assert all(v is None for v in tuple(row)[4:])
            continue
        sxx = ((x - x.mean()) ** 2).sum()
        slope = ((x - x.mean()) * (y - y.mean())).sum() / sxx
        e = np.sort(y - y.mean() - slope * (x - x.mean()))
        assert [row["slope"], row["intercept"]] == pytest.approx([slope, y.mean() - slope * x.mean()], abs=1e-11)
        assert [row["resid_q1"], row["resid_median"], row["resid_q3"]] == pytest.approx(list(np.quantile(e, [0.25, 0.5, 0.75])), abs=1e-11)
        if np.abs(e).max() <= 1e-9:
            assert row["t_slope"] is row["p_slope"] is row["qq_correlation"] is None
            continue
        se = np.sqrt((e @ e) / (n - 2) / sxx)
        assert [row["se_slope"], row["t_slope"]] == pytest.approx([se, slope / se], rel=1e-6, abs=1e-11)
        assert row["r_squared"] == pytest.approx(1 - (e @ e) / ((y - y.mean()) ** 2).sum(), abs=1e-9)
        a = 0.375 if n <= 10 else 0.5
        normal = [NormalDist().inv_cdf((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)]
        assert row["qq_correlation"] == pytest.approx(np.corrcoef(e, normal)[0, 1], abs=1e-8)
