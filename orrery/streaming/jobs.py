"""Structured Streaming jobs: the Count-Min sketch of the key files and the arm
statistics (and next-arm decisions) of the pull log, kept current as files land.

Both jobs read a landing folder of Parquet files with a declared schema, one or
more files per micro-batch, and use Spark's checkpointed state store:

* Repeated deliveries are dropped by line or pull key, whatever the order and
  delay in which files land; the state grows with the keys. Where files are
  known to land within some time of arrival order, ``dedup_delay`` bounds the
  state to that time by a watermark on the arrival column, and rows later than
  that are not counted.
* Rejected rows go to a quarantine written by Spark's file sink, whose commit
  log makes it exactly-once.
* The aggregate (sketch cells, or per-arm counts and sums) is a streaming
  ``groupBy`` whose state is bounded by depth x width cells or by groups x arms,
  so it needs no watermark. After every micro-batch the complete aggregate is
  published as a snapshot (see :mod:`orrery.streaming.snapshots`).

Stopping the job at any point and starting it again with the same state folder
resumes from the last committed batch without counting anything twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.keys import key_reject_reason, parse_key
from orrery.operators import bandits as bd
from orrery.operators.sketch import DEFAULT_SPEC, SketchSpec, bucket_array
from orrery.sources.tables import SCHEMAS
from orrery.streaming.snapshots import publish, read_latest

SKETCH_SCHEMA = "row int, bucket int, count bigint"
ARM_STATS_SCHEMA = (
    "experiment_id bigint, strategy string, arm int, n_played bigint, total_reward double, mean_reward double"
)
DECISIONS_SCHEMA = "experiment_id bigint, strategy string, rule string, next_arm int"
#: Spark's file source passes over files that are this much older than the newest it has seen.
#: A delivery can carry any modification time, so no real file may be older.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its state and publishes its tables.

    ``state`` holds the checkpoints (offsets, commits and state store) and must
    stay the same across restarts; ``out`` holds the quarantine and snapshots.
    Both should be on storage shared by the cluster.
    """

    state: str
    out: str

    def checkpoint(self, name: str) -> str:
        return f"{self.state.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"


def _file_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int) -> DataFrame:
    """Every file that lands, once, whatever its modification time.

    The source's log in the checkpoint folder is the ledger of files taken. As
    no file ever counts as too old, that ledger never forgets one, and a restart
    neither skips nor repeats any.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _drop_redeliveries(rows: DataFrame, time_col: str, keys: list[str], delay: str | None) -> DataFrame:
    """Drop repeated deliveries of the same ``keys``.

    With ``delay`` the dedup state only covers arrivals within ``delay`` of the
    newest one (a row arriving later than that behind the newest arrival
    counts as late and is not counted); with ``None`` every key ever seen is
    kept in state, which is exact for any arrival order but grows with the
    number of distinct keys.
    """
    if delay is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(keys)


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def run_sketch_stream(
    spark: SparkSession,
    landing_dir: str,
    folders: StreamFolders,
    spec: SketchSpec = DEFAULT_SPEC,
    files_per_batch: int = 1,
    dedup_delay: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep the Count-Min sketch of the landed key files current.

    With ``available_now`` the job processes every file present, then stops
    (and returns None); otherwise it keeps running on a ``processing_time``
    trigger and the two running queries are returned.
    """
    raw = _file_stream(spark, landing_dir, "key_stream", files_per_batch)
    tagged = raw.withColumn("reason", key_reject_reason(F.col("raw")))

    def once(rows: DataFrame) -> DataFrame:
        return _drop_redeliveries(rows, "arrived_at", ["file_name", "line_no"], dedup_delay)

    # Copies of a line are judged alike, so each query only has to remember its own lines.
    rejects = once(tagged.where(F.col("reason").isNotNull())).select("file_name", "line_no", "raw", "reason", "arrived_at")
    q1 = _run(
        rejects.writeStream.format("parquet")
        .option("path", folders.table("quarantine"))
        .option("checkpointLocation", folders.checkpoint("quarantine")),
        available_now, processing_time,
    )

    keys = once(tagged.where(F.col("reason").isNull())).select(parse_key(F.col("raw")).alias("key"))
    cells = keys.select(F.posexplode(bucket_array(F.col("key"), spec)).alias("row", "bucket")).groupBy(
        F.col("row").cast("int").alias("row"), F.col("bucket").cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("count"))
    snapshots = folders.table("sketch")

    def publish_sketch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("row", "bucket", "count"), snapshots, batch_id)

    q2 = _run(
        cells.writeStream.outputMode("complete")
        .foreachBatch(publish_sketch)
        .option("checkpointLocation", folders.checkpoint("sketch")),
        available_now, processing_time,
    )
    return None if available_now else (q1, q2)


def latest_sketch(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The most recently published sketch (row, bucket, count)."""
    return read_latest(spark, folders.table("sketch"), SKETCH_SCHEMA)


def run_arm_pull_stream(
    spark: SparkSession,
    landing_dir: str,
    experiments: DataFrame,
    folders: StreamFolders,
    files_per_batch: int = 1,
    dedup_delay: str | None = None,
    seed: int = 0,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep per-arm statistics and the next-arm decision of every group current.

    Pulls are validated as they arrive (unknown experiment, bad arm, bad reward
    go to the quarantine). After every micro-batch the complete statistics and
    the decisions derived from them (UCB1, epsilon-greedy or Thompson sampling,
    chosen by the group's strategy) are published as snapshots.
    """
    raw = _file_stream(spark, landing_dir, "arm_pulls", files_per_batch)
    pulls = _drop_redeliveries(raw, "logged_at", ["experiment_id", "strategy", "seq"], dedup_delay)
    arms = experiments.select("experiment_id", "n_arms")
    validated = bd.tag_pulls(pulls.join(arms, "experiment_id", "left"))

    q1 = _run(
        bd.rejected_log(validated).writeStream.format("parquet")
        .option("path", folders.table("quarantine"))
        .option("checkpointLocation", folders.checkpoint("quarantine")),
        available_now, processing_time,
    )

    stats = bd.arm_stats(bd.clean_log(validated))
    stats_root, decisions_root = folders.table("arm_stats"), folders.table("decisions")

    def publish_state(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(batch, stats_root, batch_id)
            table = bd.arm_table(batch, arms)
            publish(bd.decide_next_arm(table, seed=seed), decisions_root, batch_id)
        finally:
            batch.unpersist()

    q2 = _run(
        stats.writeStream.outputMode("complete")
        .foreachBatch(publish_state)
        .option("checkpointLocation", folders.checkpoint("arm_stats")),
        available_now, processing_time,
    )
    return None if available_now else (q1, q2)


def latest_arm_stats(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_latest(spark, folders.table("arm_stats"), ARM_STATS_SCHEMA)


def latest_decisions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_latest(spark, folders.table("decisions"), DECISIONS_SCHEMA)
