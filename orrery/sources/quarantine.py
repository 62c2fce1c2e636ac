"""Split a table into accepted rows and rejected rows with a reason.

A job that validates input writes the rejected rows next to its result, so
nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reason_column(checks: list[tuple[Column, str]]) -> Column:
    """First failing check's reason, or null when the row passes every check.

    ``checks`` pairs a condition that marks a row as bad with the reason text.
    """
    expr = None
    for bad, reason in reversed(checks):
        expr = F.when(bad, F.lit(reason)) if expr is None else F.when(bad, F.lit(reason)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the reason column, rejected rows with ``reason``)."""
    tagged = df.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
