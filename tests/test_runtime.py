"""Versioned table writes and the iteration workspace."""

from __future__ import annotations

import os

from orrery.runtime import Workspace, read_current, write_table


def test_reruns_publish_new_versions_without_deleting(spark, tmp_path):
    path = str(tmp_path / "table")
    first = write_table(spark.createDataFrame([(1,)], "x int"), path)
    second = write_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert [r.x for r in first.collect()] == [1]
    assert sorted(r.x for r in second.collect()) == [2, 3]
    assert sorted(r.x for r in read_current(spark, path).collect()) == [2, 3]
    assert len([d for d in os.listdir(path) if d.startswith("run=")]) == 2


def test_workspace_releases_only_its_own_tables(spark):
    ws = Workspace(spark, "test")
    kept = ws.persist(spark.range(5), "kept")
    dropped = ws.persist(spark.range(3), "dropped")
    ws.release(dropped)
    ws.release(spark.range(2))
    assert kept.count() == 5
    assert not any(name.endswith("-dropped") for name in os.listdir(ws.root.replace("file:", "")))
