"""Every job on tables that have their declared schemas and no rows."""

from __future__ import annotations

import pytest

from orrery.plans import graph, sketch
from orrery.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{d}/{name}.parquet")
    return d


def test_one_row_summaries_on_empty_tables(spark, empty_dir):
    assert tuple(graph.graph_density(spark, empty_dir).first()) == (0, 0, 0.0)
    assert sketch.stream_length(spark, empty_dir).first()["n_items"] == 0
    assert sketch.ols_fit(spark, empty_dir).first()["n"] == 0
    assert sketch.ols_summary(spark, empty_dir).first()["slope"] is None
    check = sketch.sketch_guarantee_check(spark, empty_dir).first()
    assert (check["n_items"], check["n_keys"], check["share_within"]) == (0, 0, None)
    report = sketch.sketch_error_report(spark, empty_dir).first()
    assert (report["n_items"], report["n_keys"], report["n_heavy"]) == (0, 0, 0)
