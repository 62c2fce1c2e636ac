"""Session-level helpers: scratch space for iterative state and output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orrery.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iteration state must live on storage every executor can reach, so on a
    cluster this refuses to guess a machine-local folder when none is
    configured. A local-mode session (one machine, as in tests) without the
    setting gets a fresh temporary folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="orrery-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "orrery needs spark.checkpoint.dir (a folder shared by all executors) "
            "to keep iteration state"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when the caller names no folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/orrery-output"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Workspace:
    """Folder of intermediate tables created by one run of one job.

    ``persist`` writes a DataFrame as Parquet and reads it back, which cuts the
    lineage (the plan of round k no longer contains rounds 1..k-1) and leaves
    the data on shared storage that survives executor loss. ``release`` removes
    a table this workspace wrote; nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/orrery-work/{label}-{uuid.uuid4().hex[:12]}"
        self._written: dict[int, str] = {}
        self._counter = 0

    def new_path(self, name: str) -> str:
        """A fresh folder inside this workspace for a table the caller writes itself."""
        self._counter += 1
        return f"{self.root}/{self._counter:04d}-{name}"

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        self._counter += 1
        path = f"{self.root}/{self._counter:04d}-{name}"
        df.write.parquet(path)
        out = self.spark.read.parquet(path)
        self._written[id(out)] = path
        return out

    def bucketed(self, df: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, str]:
        """``df`` stored by a hash of ``keys`` and sorted by them, and the name of its table.

        Joins on all of ``keys`` then read it in place and only move their other
        side. The session's catalogue needs an entry for that; :meth:`forget` it
        after the last join.
        """
        table, n = f"orrery_{uuid.uuid4().hex}", shuffle_partitions(self.spark)
        writer = df.repartition(n, *keys).write.format("parquet").option("path", self.new_path(name))
        writer.bucketBy(n, *keys).sortBy(*keys).saveAsTable(table)
        return self.spark.table(table), table

    def forget(self, table: str) -> None:
        """Remove the catalogue entry that :meth:`bucketed` made; the files stay in this workspace."""
        self.spark.sql(f"DROP TABLE {table}")

    def release(self, df: DataFrame | None) -> None:
        """Delete the table behind ``df`` if this workspace wrote it."""
        if df is None:
            return
        path = self._written.pop(id(df), None)
        if path is None:
            return
        p, fs = _hadoop_path(self.spark, path)
        fs.delete(p, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and read that version back.

    Every run writes its own folder ``run=<time>-<id>`` under ``path`` and never
    touches earlier versions; the newest complete version is the current table
    (see :func:`read_current`). A rerun therefore replaces the result for
    readers without deleting anything it did not write.
    """
    from orrery.streaming.snapshots import publish_version

    return df.sparkSession.read.parquet(publish_version(df, path))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_table`."""
    from orrery.streaming.snapshots import latest_path

    current = latest_path(spark, path, prefix="run=")
    if current is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(current)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
