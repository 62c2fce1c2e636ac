"""What the vector searches share: valid vectors, hot copies folded, queries in blocks, best lists merged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.runtime import Workspace

#: Distinct query vectors that are broadcast at once; with 64 dimensions about 25 MB.
BLOCK_QUERIES = 50_000


def valid_vectors(rows: DataFrame, id_column: str, vector_column: str, zero: bool) -> DataFrame:
    """(id, v): one row for each id, v as doubles.

    Null ids, null or empty vectors and those with null or non-finite components
    take no part, nor do zero vectors unless ``zero``, nor vectors of another
    length than most. Where an id repeats with different vectors, the smallest
    vector counts.
    """
    v = F.transform(F.col(vector_column), lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    out = rows.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & (F.size("v") > 0) & finite)
    if not zero:
        out = out.where(F.exists("v", lambda x: x != 0))
    lengths = out.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    usual = lengths.first()
    return out.where(F.size("v") == (usual["n"] if usual else 0)).groupBy("id").agg(F.min("v").alias("v"))


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """At most the k + 1 smallest ids of each distinct vector: no best list holds more copies of one vector."""
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    return vectors.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class BestLists:
    """The k best (score, id) of each query, smaller scores first, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.queries = k, queries
        self.worst = np.full(queries, np.inf)
        self.kept = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        self.new: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score <= self.worst[query]
        self.new.append((query[good], score[good], ids[good]))
        self.waiting += int(good.sum())
        if self.waiting > 500_000:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        query, score, ids = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        stay = place < self.k
        last = place == self.k - 1
        self.worst[query[last]] = np.minimum(self.worst[query[last]], score[last])
        self.kept, self.new, self.waiting = (query[stay], score[stay], ids[stay]), [], 0
        return self.kept


#: Makes a function that feeds batches of (id, v, ...) into best lists, from the block's query vectors.
Search = Callable[[np.ndarray], Callable[[pa.RecordBatch, BestLists], None]]


def search(index: DataFrame, queries: DataFrame, k: int, searcher: Search, score_type: str, ws: Workspace) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best rows in ``index`` other than its own.

    Equal query vectors are searched once. Queries go to the executors in blocks
    of bounded size, each against the whole index; a task returns its best lists
    for the block, which are then merged. ``searcher`` gives smaller scores to
    better rows.
    """
    spark = index.sparkSession
    groups = ws.persist(queries.groupBy("v").agg(F.min("id").alias("group")), "query-vectors")
    blocks = max(1, -(-groups.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        own = groups.where(F.pmod(F.xxhash64("group"), F.lit(blocks)) == block).toArrow() if groups.limit(1).count() else None
        if own is None or not own.num_rows:
            continue
        shared = spark.sparkContext.broadcast((own["group"].to_numpy(), matrix(own["v"])))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, vectors = shared.value
            best, feed = BestLists(len(names), k + 1), searcher(vectors)
            for batch in batches:
                if batch.num_rows:
                    feed(batch, best)
            query, score, ids = best.settle()
            yield pa.record_batch([pa.array(names[query]), pa.array(ids), pa.array(score)], names=["group", "vec_id", "score"])

        part = ws.persist(index.mapInArrow(run, "group long, vec_id long, score double"), "best")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}")
    order = [F.col("score"), F.col("vec_id")]
    merged = found.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("place") <= k + 1).drop("place")
    merged = ws.persist(merged, "merged")
    names = queries.join(groups, "v").select(F.col("id").alias("query_id"), "group")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        names.join(merged, "group")
        .where("vec_id <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def every(step: int) -> Column:
    """Queries are the rows whose id is divisible by ``step``."""
    return F.pmod(F.col("id"), F.lit(step)) == 0
