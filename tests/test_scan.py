"""The balanced prefix scan against a plain window, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orrery.operators.scan import positions, running_sums


def test_running_sums_match_window_on_skewed_groups(spark):
    big = spark.range(5000).select(F.lit("hot").alias("g"), (F.col("id") * 3).alias("seq"), (F.col("id") % 7).alias("v"))
    small = spark.range(40).select(F.concat(F.lit("g"), (F.col("id") % 4).cast("string")).alias("g"),
                                   F.col("id").alias("seq"), F.lit(1).alias("v"))
    df = big.unionByName(small)
    got = running_sums(df, ["g"], [F.col("seq")], {"s": F.col("v"), "before": F.lit(1)}, partitions=6)
    w = Window.partitionBy("g").orderBy("seq")
    ref = df.select("g", "seq", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s_ref"))
    joined = got.join(ref, ["g", "seq"])
    assert joined.count() == df.count()
    assert joined.where(F.col("s") != F.col("s_ref")).count() == 0
    excl = running_sums(df, ["g"], [F.col("seq")], {"n": F.lit(1)}, exclusive=True, partitions=6)
    assert excl.where((F.col("g") == "hot") & (F.col("seq") == 0)).first()["n"] == 0
    assert excl.agg(F.max("n")).first()[0] == 4999


def test_global_positions_are_a_permutation(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("score"))
    ranked = positions(df, [], [F.col("score").desc(), F.col("id")], name="rank").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))
    order = [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])]
    assert order == [r["id"] for r in df.orderBy(F.col("score").desc(), "id").collect()]
