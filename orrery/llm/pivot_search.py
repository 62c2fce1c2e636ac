"""Exact top-k search by inner product over an index of pivots and distances.

Adding one component makes all rows equally long, and then a larger inner
product with a query is a smaller distance to it. Rows are keyed by their
nearest pivot and the distance to it, and stored in that order. By the triangle
inequality a row at distance r from a pivot is at least |d - r| away from a query at
distance d from the same pivot. So a search starts in the annulus its query
lies in, expands to both sides, and stops on each side at the first annulus
that cannot hold anything better than what it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.nearest import BestLists, every, first_copies, matrix, search, valid_vectors
from orrery.runtime import Workspace

#: Pivots are centres of a sample of this many rows at most, whose scores also bound every search from the start.
SAMPLE_ROWS, PIVOTS = 2048, 64
ANNULUS_ROWS = 256


def _pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of the sample by Lloyd's method, started from rows spread over it."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.stack([sample[nearest == c].mean(axis=0) for c in used])
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def largest_inner_products(
    rows: DataFrame,
    id_column: str,
    vector_column: str,
    k: int = 5,
    query_step: int = 50,
    scale: int = 256,
    workspace: Workspace | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for every row whose id is divisible by ``query_step``.

    Components become floor(scale * x), and scores are exact integers as long as
    the largest squared length stays below 2^53. Ties go to the smaller id; a
    query's own row is no candidate. Zero vectors take part. Rows that
    ``valid_vectors`` leaves out do not. Other columns are ignored; an empty table
    gives no rows.
    """
    spark = rows.sparkSession
    ws = workspace or Workspace(spark, "pivot-search")
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    vectors = ws.persist(valid_vectors(rows, id_column, vector_column, zero=True).select("id", whole.alias("v")), "vectors")
    kept = ws.persist(first_copies(vectors, k), "kept")
    squared = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = kept.agg(F.max(squared)).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= 2**53:
        raise ValueError("vectors are too long for exact integer scores in double precision")
    sample = matrix(kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"])
    pivots = _pivots(_lifted(sample, longest), PIVOTS)

    def key(batches):
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(matrix(batch["v"]), longest), pivots)
                nearest = away.argmin(axis=1)
                yield pa.record_batch(
                    [batch["id"], batch["v"], pa.array(nearest), pa.array(away[np.arange(len(nearest)), nearest])], names=["id", "v", "pivot", "distance"]
                )

    keyed = ws.persist(kept.mapInArrow(key, "id long, v array<double>, pivot long, distance double"), "keyed")
    index = ws.persist(
        keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"), "index"
    )

    def searcher(queries: np.ndarray):
        to_pivots = _distances(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1), pivots)
        reach = (queries * queries).sum(axis=1) + longest
        # The (k + 1)-th best of the sample: no worse row can enter a best list. Rounding gets a margin.
        bound = np.full(len(queries), np.inf)
        if len(sample) > k:
            for at in range(0, len(queries), 4096):
                scores = queries[at : at + 4096] @ sample.T
                bound[at : at + 4096] = -np.partition(scores, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1]

        def feed(batch: pa.RecordBatch, best: BestLists) -> None:
            ids, own = batch["id"].to_numpy(), matrix(batch["v"])
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            best.worst = np.minimum(best.worst, bound)
            cells = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]])
            for begin, end in zip(cells, np.r_[cells[1:], len(pivot)]):
                starts = np.arange(begin, end, ANNULUS_ROWS)
                ends = np.minimum(starts + ANNULUS_ROWS, end)
                inner, outer = distance[starts], distance[ends - 1]
                away = to_pivots[:, pivot[begin]]
                home = np.minimum(np.searchsorted(outer, away), len(starts) - 1)
                for side in (1, -1):
                    active, at = np.arange(len(queries)), home if side == 1 else home - 1
                    while len(active):
                        inside = (at >= 0) & (at < len(starts))
                        active, at = active[inside], at[inside]
                        gap = np.maximum(np.maximum(inner[at] - away[active], away[active] - outer[at]), 0)
                        worst = np.sqrt(np.maximum(reach[active] + 2 * best.worst[active], 0))
                        near = gap <= worst * (1 + 1e-9) + 1e-6
                        active, at = active[near], at[near]
                        for annulus in np.unique(at):
                            asked = active[at == annulus]
                            rows_in = slice(starts[annulus], ends[annulus])
                            scores = -(queries[asked] @ own[rows_in].T)
                            q, r = np.nonzero(scores <= best.worst[asked][:, None])
                            best.add(asked[q], scores[q, r], ids[rows_in][r])
                        best.settle()
                        at = at + side

        return feed

    found = search(index, vectors.where(every(query_step)), k, searcher, "long", ws)
    return found.withColumn("score", (-F.col("score")).cast("long"))
