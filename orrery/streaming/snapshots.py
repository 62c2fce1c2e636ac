"""Snapshot tables published by streaming jobs (one per micro-batch) and by batch jobs (one per run).

A streaming job that keeps an aggregate in Spark's state store publishes the
complete aggregate after every micro-batch. Each publication goes to its own
folder ``batch=<id>/attempt-<uuid>`` and is complete once its ``_SUCCESS``
marker exists, so a batch replayed after a failure writes a second, identical
attempt instead of touching the first, and no folder is ever deleted.
Readers take the highest batch id with a complete attempt. Batch jobs use the
same layout with ``run=<time>`` folders, so a rerun publishes a new version
and leaves the earlier ones untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the snapshot of micro-batch ``batch_id`` under ``root``."""
    path = f"{root.rstrip('/')}/batch={batch_id:012d}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version ``run=<millis>/attempt-<id>`` under ``root``; return its folder."""
    path = f"{root.rstrip('/')}/run={int(time.time() * 1000):015d}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def latest_path(spark: SparkSession, root: str, prefix: str = "batch=") -> str | None:
    """Folder of the newest complete snapshot (or version) under ``root``, or None when there is none."""
    base, fs = _fs(spark, root)
    if not fs.exists(base):
        return None
    batches = sorted(
        (s.getPath() for s in fs.listStatus(base) if s.isDirectory() and s.getPath().getName().startswith(prefix)),
        key=lambda p: p.getName(),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for b in batches:
        for attempt in sorted(fs.listStatus(b), key=lambda s: s.getPath().getName()):
            if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                return attempt.getPath().toString()
    return None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete snapshot under ``root``; an empty table of ``schema`` before the first batch."""
    path = latest_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
