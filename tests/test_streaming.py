"""Streaming jobs equal the batch jobs on the same rows, across a stop and restart."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from orrery.operators import bandits as bd
from orrery.operators import sketch as sk
from orrery.streaming import (
    StreamFolders,
    latest_arm_stats,
    latest_decisions,
    latest_sketch,
    run_arm_pull_stream,
    run_sketch_stream,
)
from tests.helpers import assert_same_rows


def _folders(tmp_path):
    base = str(tmp_path / uuid.uuid4().hex[:8])
    return base, StreamFolders(state=f"{base}/state", out=f"{base}/out")


def test_sketch_stream_equals_batch_after_restart(spark, tmp_path):
    base, folders = _folders(tmp_path)
    schema = "file_name string, line_no bigint, raw string, arrived_at timestamp"
    # Made-up delivered files: the second repeats the first file, the third has junk lines.
    f1 = [("a", i, str(i % 7), "2026-01-05 00:00:00") for i in range(1, 50)]
    f2 = list(f1)
    f3 = [("b", 1, " 12 ", "2026-01-06 00:00:00"), ("b", 2, "NA", "2026-01-06 00:00:00"),
          ("b", 3, "-5", "2026-01-06 00:00:00"), ("b", 4, "9999999999", "2026-01-06 00:00:00")]
    frames = [spark.createDataFrame(rows, schema.replace("timestamp", "string")).selectExpr(
        "file_name", "line_no", "raw", "cast(arrived_at as timestamp) as arrived_at") for rows in (f1, f2, f3)]
    frames[0].coalesce(1).write.parquet(f"{base}/landing/1")
    run_sketch_stream(spark, f"{base}/landing", folders)
    first = latest_sketch(spark, folders).collect()
    for i, df in enumerate(frames[1:], start=2):
        df.coalesce(1).write.parquet(f"{base}/landing/{i}")
    run_sketch_stream(spark, f"{base}/landing", folders)
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2])
    good, _ = sk.parse_key_lines(whole)
    assert_same_rows(latest_sketch(spark, folders).collect(), sk.sketch_build(good).collect())
    assert sum(r["count"] for r in first) == 5 * 49
    rejects = spark.read.parquet(folders.table("quarantine")).collect()
    assert sorted((r["line_no"], r["reason"]) for r in rejects) == [(2, "missing"), (4, "out_of_range")]


@pytest.mark.parametrize("dedup_delay", ["1 hour", None], ids=["watermark", "exact"])
def test_arm_stream_equals_batch_after_restart(spark, tmp_path, dedup_delay):
    base, folders = _folders(tmp_path)
    schema = "experiment_id bigint, strategy string, seq bigint, arm int, reward double, logged_at timestamp"
    experiments = spark.createDataFrame([(1, "made-up", 3, 0.2)], "experiment_id bigint, title string, n_arms int, threshold double")

    def pulls(lo, hi):
        rows = [(1, s, q, 1 + q % 3, (q % 10) / 10.0, f"2026-01-05 00:{q:02d}:00") for s in ("ucb1", "thompson") for q in range(lo, hi)]
        return spark.createDataFrame(rows, schema.replace("timestamp", "string")).selectExpr(
            "experiment_id", "strategy", "seq", "arm", "reward", "cast(logged_at as timestamp) as logged_at")

    early, late = pulls(1, 30), pulls(30, 50)
    bad = spark.createDataFrame([(1, "ucb1", 99, 7, 0.5, None), (2, "ucb1", 1, 1, 0.5, None)], schema)
    early.coalesce(1).write.parquet(f"{base}/landing/1")
    run_arm_pull_stream(spark, f"{base}/landing", experiments, folders, dedup_delay=dedup_delay)
    late.unionByName(early.limit(5)).unionByName(bad).coalesce(1).write.parquet(f"{base}/landing/2")
    run_arm_pull_stream(spark, f"{base}/landing", experiments, folders, dedup_delay=dedup_delay)
    log = bd.clean_log(bd.validate_pulls(early.unionByName(late), experiments))
    assert_same_rows(latest_arm_stats(spark, folders).collect(), bd.arm_stats(log).collect())
    decisions = {r["strategy"]: (r["rule"], r["next_arm"]) for r in latest_decisions(spark, folders).collect()}
    table = bd.arm_table(bd.arm_stats(log), experiments)
    ucb_arm = [r["arm"] for r in bd.ucb1(table).collect() if r["chosen"] and r["strategy"] == "ucb1"]
    assert decisions["ucb1"] == ("ucb1", ucb_arm[0])
    assert decisions["thompson"][0] == "thompson" and 1 <= decisions["thompson"][1] <= 3


def test_files_that_land_days_late_count_once(spark, tmp_path):
    base, folders = _folders(tmp_path)
    rows = lambda name, day, raws: spark.createDataFrame(
        [(name, i, raw, f"2026-01-{day:02d} 00:00:00") for i, raw in enumerate(raws, 1)],
        "file_name string, line_no bigint, raw string, arrived_at string",
    ).selectExpr("file_name", "line_no", "raw", "cast(arrived_at as timestamp) as arrived_at")
    new, old = rows("new", 20, ["1", "2"]), rows("old", 3, ["7", "junk"])
    for i, df in enumerate([new, old, old], start=1):
        df.coalesce(1).write.parquet(f"{base}/landing/{i}")
        run_sketch_stream(spark, f"{base}/landing", folders)
    good, _ = sk.parse_key_lines(new.unionByName(old))
    assert_same_rows(latest_sketch(spark, folders).collect(), sk.sketch_build(good).collect())
    assert [r["raw"] for r in spark.read.parquet(folders.table("quarantine")).collect()] == ["junk"]


def test_files_with_old_modification_times_count_once(spark, tmp_path):
    """Files copied with the time of their origin land between newer ones, also across restarts."""
    base, folders = _folders(tmp_path)
    ages = [0, 10, 400, 0, 3650]
    for i, days in enumerate(ages):
        line = spark.createDataFrame([(f"file{i}", 1, str(i))], "file_name string, line_no bigint, raw string")
        line.selectExpr("*", "timestamp'2026-01-05 00:00:00' as arrived_at").coalesce(1).write.parquet(f"{base}/landing/{i}")
        for folder, _, names in os.walk(f"{base}/landing/{i}"):
            for path in [folder, *(os.path.join(folder, n) for n in names)]:
                os.utime(path, (time.time() - days * 86400,) * 2)
        run_sketch_stream(spark, f"{base}/landing", folders)
        counted = latest_sketch(spark, folders).where("row = 0").groupBy().sum("count").first()[0]
        assert counted == i + 1
