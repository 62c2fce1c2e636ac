"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.runtime import Workspace, output_root, write_table
from orrery.sources.tables import read_table


def out_path(spark: SparkSession, out_dir: str | None, job: str, table: str) -> str:
    base = out_dir.rstrip("/") if out_dir else f"{output_root(spark)}/{job}"
    return f"{base}/{table}"


def write_result(spark: SparkSession, df: DataFrame, out_dir: str | None, job: str, table: str) -> DataFrame:
    """Publish ``df`` as the newest version of table ``table`` of ``job``; return it read back.

    Earlier runs stay on storage as older versions; readers of the table take
    the newest one (``orrery.runtime.read_current``).
    """
    return write_table(df, out_path(spark, out_dir, job, table))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate that a job reads several times (the deduplicated edge
    list, the interaction matrix, parsed keys, validated pulls) once as Parquet
    under the checkpoint folder and read it back, so its shuffle runs once and
    the later joins see its real size."""
    return Workspace(spark, label).persist(df, label)
