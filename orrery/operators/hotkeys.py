"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_slices(rows: DataFrame, key: str, counted: DataFrame, chunk: int) -> DataFrame:
    """``rows`` with ``_slices``: how many slices the rows of ``counted`` with the same key fill.

    Only keys with more than one slice are joined. They number at most the rows
    of ``counted`` over ``chunk``, so Spark can broadcast them, and no task has to
    gather a hot key before it is cut.
    """
    hot = counted.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("_slices")).where(F.col("_slices") > 1)
    return rows.join(hot, key, "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))


def sliced_join(left: DataFrame, right: DataFrame, key: str, chunk: int = 4096) -> DataFrame:
    """Inner join on ``key`` in which a key with n right-hand rows is cut into
    ceil(n / chunk) slices (n from a partially aggregated count, not a window).

    Right rows go to one slice by a hash of the row; left rows of that key are
    copied to every slice. A hot key then runs as many tasks of at most
    ``chunk`` right rows each, instead of one task with all of them.
    """
    r = with_slices(right, key, right, chunk).withColumn(
        "_slice", F.pmod(F.xxhash64(*right.columns), F.col("_slices")).cast("int")
    ).drop("_slices")
    lhs = with_slices(left, key, right, chunk).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    ).drop("_slices")
    return lhs.join(r, [key, "_slice"]).drop("_slice")
