"""Key parsing, Count-Min sketches and the heavy-key finder on built inputs."""

from __future__ import annotations

import gzip
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from orrery.operators import sketch as sk
from orrery.plans import sketch as plans
from orrery.runtime import read_current

# Made-up delivered lines covering the parsing rules.
LINES = [
    ("42", 42), (" 7\t", 7), ("007", 7), ("+7", 7), ("-13", -13), ("-0", 0), ("0", 0),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("00000000002147483647", 2147483647),
    ("2147483648", "out_of_range"), ("-2147483649", "out_of_range"), ("99999999999999999999999", "out_of_range"),
    ("12.0", "not_integer"), ("1e3", "not_integer"), ("x12", "not_integer"), ("+", "not_integer"),
    ("1 2", "not_integer"), ("--1", "not_integer"), ("١٢", "not_integer"), ("7\n", "not_integer"),
    ("NA", "missing"), ("", "missing"), (" \t ", "missing"), (None, "missing"),
]


def test_line_parsing(spark):
    rows = [("f", i + 1, raw, None) for i, (raw, _) in enumerate(LINES)]
    # A repeated delivery of the first line must count once.
    rows.append(("f", 1, "42", None))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, raw string, arrived_at timestamp")
    good, bad = sk.parse_key_lines(df)
    keys = {r["line_no"]: r["key"] for r in good.collect()}
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    for i, (raw, want) in enumerate(LINES):
        if isinstance(want, int):
            assert keys.get(i + 1) == want, raw
        else:
            assert reasons.get(i + 1) == want, raw
    assert len(keys) + len(reasons) == len(LINES)


def test_repeats_are_dropped_among_numbers_without_sorting(spark):
    df = spark.createDataFrame([("f", 1, "42", None)], "file_name string, line_no bigint, raw string, arrived_at timestamp")
    plan = sk.parse_key_lines(df)[0]._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _items(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key bigint")


def _zipf_keys(n, seed):
    rnd = random.Random(seed)
    return [int(1 + rnd.paretovariate(1.1)) * 7919 % 1_000_003 for _ in range(n)] + [123457 * 3 + 5, 5]


def test_estimates_never_fall_below_truth(spark):
    keys = _zipf_keys(3000, 1)
    items = _items(spark, keys)
    sketch = sk.sketch_build(items)
    for row in sketch.groupBy("row").agg(F.sum("count")).collect():
        assert row[1] == len(keys)
    est = {r["key"]: r["estimate"] for r in sk.sketch_estimate(sketch, items).collect()}
    truth = Counter(keys)
    assert all(est[k] >= n for k, n in truth.items())
    # Keys equal modulo the prime share every bucket.
    assert est[123457 * 3 + 5] == est[5]


def test_merge_equals_sketch_of_union(spark):
    keys = _zipf_keys(2000, 2)
    whole = sorted(tuple(r) for r in sk.sketch_build(_items(spark, keys)).collect())
    parts = [sk.sketch_build(_items(spark, keys[i::3])) for i in range(3)]
    assert sorted(tuple(r) for r in sk.sketch_merge(*parts).collect()) == whole


def test_negative_and_large_keys_hash_into_range(spark):
    keys = [-1, -123457, 2**31 - 1, -(2**31)]
    cells = sk.sketch_build(_items(spark, keys)).collect()
    assert all(0 <= r["bucket"] < 10000 for r in cells)
    # (3 * ((-1) mod p) + 1561) mod p mod w, computed by hand for row 0.
    assert any(r["row"] == 0 and r["bucket"] == (3 * (123457 - 1) + 1561) % 123457 % 10000 for r in cells)


def test_heavy_keys_meet_the_error_bounds(spark):
    rnd = random.Random(3)
    keys = [1] * 400 + [2] * 30 + [3] * 12 + [rnd.randrange(10, 10**6) for _ in range(9558)]
    truth, n, phi, eps = Counter(keys), len(keys), 0.001, 0.0003
    got = {r["key"]: r["est_count"] for r in sk.heavy_keys(_items(spark, keys), phi=phi, eps=eps).collect()}
    for k, c in truth.items():
        if c >= phi * n:
            assert k in got
        if c < (phi - eps) * n:
            assert k not in got
    assert all(abs(got[k] - truth[k]) <= eps * n for k in got)


def test_guarantee_check_counts(spark):
    errors = spark.createDataFrame([(1, 10, 10), (2, 5, 9), (3, 1, 100)], "key bigint, exact bigint, estimate bigint")
    row = sk.guarantee_check(errors, n_items=16, width=10).first()
    bound = 2.718281828459045 / 10 * 16
    assert row["bound"] == pytest.approx(bound)
    assert (row["n_keys"], row["n_within"], row["max_excess"]) == (3, 2, 99)


def test_error_model_on_keys_that_collide(spark, data_root):
    folder = f"{data_root}/sf0.01"
    points = plans.heavy_key_errors(spark, folder, min_count=3).toPandas()
    assert len(points) > 10
    slope, intercept = np.polyfit(points["x"], points["y"], 1)
    line = plans.ols_fit(spark, folder, min_count=3).first()
    assert (line["n"], line["slope"], line["intercept"]) == (len(points), pytest.approx(slope), pytest.approx(intercept))
    residuals = plans.ols_residuals(spark, folder, min_count=3).toPandas()
    assert np.allclose(residuals["fitted"], intercept + slope * residuals["x"])


def test_size_study_matches_each_sketch_alone(spark):
    rows = [(k, 1 + 40 * (k % 7 == 0)) for k in range(-50, 3000)] + [(123457 + k, 3) for k in range(0, 200, 7)]
    exact = spark.createDataFrame(rows, "key bigint, exact bigint")
    study = {(r["depth"], r["width"]): r for r in sk.size_study(exact, (100, 1000), 20).collect()}
    assert len(study) == 10
    for depth, width in study:
        spec = sk.SketchSpec(width, sk.DEFAULT_SPEC.prime, sk.DEFAULT_SPEC.pairs[:depth])
        cells, over, errors, x, y = Counter(), 0, [], [], []
        place = lambda k: [(i, (a * k + b) % spec.prime % width) for i, (a, b) in enumerate(spec.pairs)]
        for k, n in rows:
            for cell in place(k):
                cells[cell] += n
        for k, n in rows:
            estimate = min(cells[cell] for cell in place(k))
            over += estimate > n
            errors.append((estimate - n) / n)
            if estimate > n > 20:
                x.append(math.log(n))
                y.append(math.log(errors[-1]))
        got = study[depth, width]
        assert (got["n_overestimated"], got["n_fitted"]) == (over, len(x))
        assert (got["mean_rel_error"], got["max_rel_error"]) == (pytest.approx(sum(errors) / len(errors)), pytest.approx(max(errors)))
        assert got["slope"] is None
    assert [r["mean_rel_error"] for r in sk.size_study(exact.limit(0), (100,), 20).collect()] == [None] * 5


def test_delivered_counts_are_measured_as_delivered(spark, tmp_path):
    # Made-up deliveries: key 7 in two spellings, a count above what the files hold, junk in both.
    (tmp_path / "keys").mkdir()
    (tmp_path / "keys/a.gz").write_bytes(gzip.compress(b"7\n007\nx1\n9\n"))
    (tmp_path / "counts.gz").write_bytes(gzip.compress(b"7\t1\n007\t1\n9\t2\nx1\t1\n 5 \t\t4\n"))
    out = plans.delivered_counts_error(spark, str(tmp_path / "keys"), str(tmp_path / "counts.gz"), str(tmp_path / "out"))
    assert sorted(map(tuple, out.collect())) == [(5, 4, 0, -1.0), (7, 2, 2, 0.0), (9, 2, 1, -0.5)]
    for table in ("quarantined_keys", "quarantined_counts"):
        assert read_current(spark, str(tmp_path / "out" / table)).count() == 1
