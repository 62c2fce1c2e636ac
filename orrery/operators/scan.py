"""Running sums and positions that stay balanced when one group is huge.

A window partitioned by a group runs each group in one task, so a group that
holds a third of all rows becomes one giant task. ``running_sums`` instead
range-partitions on (group, order): a big group spans many partitions, each
partition scans its own chunk, and small per-chunk totals give every chunk its
offset. Only the chunk totals (about one row per partition and group) move
between the two steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.runtime import Workspace, shuffle_partitions


def running_sums(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    sums: dict[str, Column],
    exclusive: bool = False,
    workspace: Workspace | None = None,
    partitions: int | None = None,
    rows_per_chunk: int = 4_000_000,
) -> DataFrame:
    """Add, for every row, the sum of each expression in ``sums`` over the rows of
    its ``by`` group that come before it in ``order`` (and the row itself unless
    ``exclusive``). ``order`` must be unique within a group.

    A sum of ``F.lit(1)`` gives the 1-based position (or the count of earlier rows).

    The range bounds come from a sample of the data, so the chunked table is
    written once (to ``workspace``, or a new one under the checkpoint folder)
    and both the chunk totals and the final join read that one copy; two
    evaluations of the sampling could otherwise cut the chunks differently.

    Without an explicit ``partitions``, the chunk count grows with the input
    (one chunk per ``rows_per_chunk`` rows, at least the shuffle partition
    count), so a chunk's sort and window stay bounded at any scale; counting
    the input costs one extra pass over it.
    """
    spark = df.sparkSession
    ws = workspace or Workspace(spark, "scan")
    n_parts = partitions or max(shuffle_partitions(spark), -(-df.count() // rows_per_chunk))
    base_cols = df.columns
    ranged = df.repartitionByRange(n_parts, *[F.col(b) for b in by], *order).withColumn(
        "_chunk", F.spark_partition_id()
    )
    chunk = Window.partitionBy("_chunk", *by)
    frame = chunk.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    extra = []
    for name, expr in sums.items():
        extra.append(F.sum(expr).over(frame).alias(f"_loc_{name}"))
        extra.append(F.sum(expr).over(chunk).alias(f"_tot_{name}"))
    local = ws.persist(ranged.select("*", *extra), "scan")
    totals = local.groupBy(*by, "_chunk").agg(
        *[F.first(f"_tot_{name}").alias(f"_tot_{name}") for name in sums]
    )
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_chunk", *[F.sum(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in sums]
    )
    joined = local.join(offsets, [*by, "_chunk"], "inner")
    out = [F.col(c) for c in base_cols]
    for name, expr in sums.items():
        zero = F.lit(0).cast(local.schema[f"_tot_{name}"].dataType)
        out.append(
            (F.coalesce(F.col(f"_loc_{name}"), zero) + F.coalesce(F.col(f"_off_{name}"), zero)).alias(name)
        )
    return joined.select(*out)


def positions(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str = "position",
    workspace: Workspace | None = None,
) -> DataFrame:
    """1-based position of every row within its ``by`` group in ``order``."""
    return running_sums(df, by, order, {name: F.lit(1).cast("long")}, workspace=workspace)
