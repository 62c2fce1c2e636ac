"""Approximate nearest neighbours by cross-polytope hashing.

A table turns every vector, scaled to length one, by a pseudo-random rotation
and files it under the signed axis that it then lies nearest to. The rotation
is three rounds of random signs and a fast Hadamard transform, so it costs
d log d. A query looks under its nearest axes in several tables; what it finds
is ranked by the exact distance between the original vectors. The few queries
whose axes hold too few rows are compared with every row instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.nearest import BestLists, every, first_copies, matrix, search, valid_vectors
from orrery.runtime import Workspace

#: Tables, and axes a query looks under in each. On clustered unit vectors with 64 dimensions they find over 95% of the true ten nearest.
TABLES, PROBES = 16, 8
_PAIRS = 100_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def rotations(dimension: int, tables: int, seed: int = 7) -> np.ndarray:
    """Signs of each table's three rounds; the width is the next power of two."""
    width = 1 << max(dimension - 1, 0).bit_length()
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    x = np.zeros((len(vectors), signs.shape[1]))
    x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    for s in signs:
        x = _hadamard(x * s)
    return x


def nearest_axes(rotated: np.ndarray, count: int) -> np.ndarray:
    """The signed axes nearest to each row, nearest first; axis a is a, its opposite a + width."""
    both = np.concatenate([rotated, -rotated], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def nearest_neighbours(
    rows: DataFrame,
    id_column: str,
    vector_column: str,
    k: int = 10,
    query_step: int = 100,
    tables: int = TABLES,
    probes: int = PROBES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for every row whose id is divisible by ``query_step``.

    score is the Euclidean distance between the original vectors in double
    precision; ties go to the smaller id. Zero vectors have no direction and take
    no part, nor do the rows that ``valid_vectors`` leaves out. Every other row is
    filed. A query gets fewer than k rows only where the table has no more.
    Other columns are ignored; an empty table gives no rows.
    """
    ws = workspace or Workspace(rows.sparkSession, "cross-polytope")
    vectors = ws.persist(valid_vectors(rows, id_column, vector_column, zero=False), "vectors")
    index = ws.persist(first_copies(vectors, k), "index")

    def searcher(queries: np.ndarray):
        signs = rotations(queries.shape[1], tables)
        looked = []
        for s in signs:
            axes = nearest_axes(rotate(queries, s), probes)
            order = np.argsort(axes.ravel(), kind="stable")
            bounds = np.searchsorted(axes.ravel()[order], np.arange(2 * signs.shape[2] + 1))
            looked.append((order // axes.shape[1], bounds))

        def feed(batch: pa.RecordBatch, best: BestLists) -> None:
            ids, own = batch["id"].to_numpy(), matrix(batch["v"])
            filed = [nearest_axes(rotate(own, s), 1)[:, 0] for s in signs]
            # Few rows at a time, so the pairs that meet stay within memory whatever the number of queries.
            step = max(1, 4_000_000 // (len(queries) * tables))
            for at in range(0, len(ids), step):
                met = []
                for (by_axis, bounds), axis in zip(looked, filed):
                    axis = axis[at : at + step]
                    n = bounds[axis + 1] - bounds[axis]
                    row = np.repeat(np.arange(len(axis)), n)
                    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                    met.append((at + row) * len(queries) + by_axis[np.repeat(bounds[axis], n) + within])
                pairs = np.unique(np.concatenate(met))
                for part in range(0, len(pairs), _PAIRS):
                    row, query = np.divmod(pairs[part : part + _PAIRS], len(queries))
                    difference = queries[query] - own[row]
                    best.add(query, np.sqrt((difference * difference).sum(axis=1)), ids[row])

        return feed

    queries = vectors.where(every(query_step))
    found = ws.persist(search(index, queries, k, searcher, "double", ws), "found")
    possible = min(k, vectors.limit(k + 1).count() - 1)
    lengths = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    short = queries.join(lengths, "id", "left").where(F.coalesce("n", F.lit(0)) < possible).select("id", "v")
    short = ws.persist(short, "short")
    if short.isEmpty():
        return found
    rest = search(index, short, k, _every_distance, "double", ws)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def _every_distance(queries: np.ndarray):
    """Compares each query with every row."""

    def feed(batch: pa.RecordBatch, best: BestLists) -> None:
        ids, own = batch["id"].to_numpy(), matrix(batch["v"])
        for q in range(len(queries)):
            difference = own - queries[q]
            best.add(np.full(len(ids), q), np.sqrt((difference * difference).sum(axis=1)), ids)

    return feed


def exact_neighbours(rows: DataFrame, id_column: str, vector_column: str, k: int, query_step: int) -> DataFrame:
    """The same result from all pairs, to measure recall with."""
    vectors = valid_vectors(rows, id_column, vector_column, zero=False)
    ws = Workspace(rows.sparkSession, "exact-neighbours")
    return search(vectors, vectors.where(every(query_step)), k, _every_distance, "double", ws)
