"""Ranked lexical search: the documents that score highest for each query text.

Scores are BM25 in whole numbers, so they are equal on every machine. A task
keeps a block of documents as impact lists: for each term, the documents that
hold it, highest impact first. A search reads all lists of its terms from the
top and looks every document it meets up in the other lists at once (direct
access), which also marks its places there as seen. The best position of a list
is the end of its unbroken run of seen places. No document that is still unseen
can score more than the impacts behind the best positions add up to, and the
search stops once that sum is strictly below the k-th best score. Best positions
lie deeper than the last places read, so this stops earlier than a threshold
taken from those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.runtime import Workspace

#: Query texts that are searched at once; each such group reads the documents again.
BLOCK_QUERIES = 1000
#: A task searches its documents in blocks of about this many places in impact lists.
BLOCK_PLACES = 4_000_000
#: ASCII letters in lower case, digits and all other characters as they are; the rest of ASCII parts terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_RESULT = "item long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """Longest stretches of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def term_weight(documents: int, holders: np.ndarray) -> np.ndarray:
    """Weight of terms that ``holders`` of all ``documents`` hold, in thousandths."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)


def impact(tf: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What ``tf`` occurrences count in documents of ``n_terms`` terms, below a million: long documents need more."""
    length = 25 + 75 * n_terms * documents // all_terms
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end, one range after the other, and where each range begins among them."""
    n = ends - starts
    first = np.cumsum(n) - n
    return np.repeat(starts - first, n) + np.arange(n.sum()), first


class ImpactLists:
    """A block of documents by term. ``counts`` of them say how many terms each has in ``term`` and ``value``, its impacts."""

    def __init__(self, doc_ids: np.ndarray, counts: np.ndarray, term: np.ndarray, value: np.ndarray, vocabulary: int):
        self.doc_ids, self.term, self.value = doc_ids, term, value
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        order = np.argsort(term.astype(np.int64) << 20 | (1 << 20) - 1 - value, kind="stable")
        self.holder = np.repeat(np.arange(len(doc_ids)), counts)[order]
        self.listed = value[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.bounds = np.r_[0, np.cumsum(np.bincount(term, minlength=vocabulary))]

    def best(self, weights: np.ndarray, asked: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (doc_id, score) of this block and of those given; ``weights`` has a value for every term, zero unless ``asked``."""
        first, last = self.bounds[asked], self.bounds[asked + 1]
        asked, first, last = (x[last > first] for x in (asked, first, last))
        weight = weights[asked]
        met = np.zeros(len(self.doc_ids), bool)
        seen = np.zeros(len(self.listed) + 1, bool)
        read, behind, depth = first.copy(), first.copy(), 2 * k
        while len(asked):
            until = np.minimum(read + depth, last)
            new = self.holder[_spread(read, until)[0]]
            new = np.unique(new[~met[new]])
            read, depth = until, 2 * depth
            if len(new):
                met[new] = True
                at, begins = _spread(self.starts[new], self.ends[new])
                seen[self.place[at]] = True
                total = np.add.reduceat(weights[self.term[at]] * self.value[at], begins)
                ids, scores = _highest(np.r_[ids, self.doc_ids[new]], np.r_[scores, total], k)
            # Everything read is seen, so each unbroken run goes at least that far.
            behind = np.maximum(behind, read)
            for i in np.flatnonzero(behind < last):
                rest = seen[behind[i] : last[i]]
                behind[i] += len(rest) if rest.all() else int(rest.argmin())
            going = behind < last
            limit = int((weight[going] * self.listed[behind[going]]).sum())
            if limit == 0 or (len(scores) == k and limit < scores[-1]):
                break
        return ids, scores


def _highest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above zero, equal ones by id."""
    if len(scores) > k:
        stay = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[stay], scores[stay]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each document's length and how often it holds the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, held = [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                lengths.append(len(words))
                found = Counter(map(number, words))
                found.pop(None, None)
                held.append(found)
            columns = [
                batch["doc_id"],
                pa.array(lengths, pa.int64()),
                pa.array([list(f) for f in held], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in held], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, texts: list[tuple[int, str | None]], k: int, ws: Workspace) -> DataFrame | None:
    """Best documents of a bounded number of query texts, as found by each task."""
    asked = {item: Counter(terms(text)) for item, text in texts}
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    postings = ws.persist(_postings(docs, numbers), "postings")
    documents, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not documents or not numbers:
        return None
    holders = np.zeros(len(numbers), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = term_weight(documents, holders)
    queries = []
    for item, found in asked.items():
        own = np.array([numbers[t] for t in found], np.int64)
        queries.append((item, own, weights[own] * np.array(list(found.values()), np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    vocabulary = len(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {item: (none, none) for item, _, _ in shared.value}

        def search(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block)
            term, tf = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            counts = rows["terms"].combine_chunks().value_lengths().to_numpy()
            value = impact(tf, np.repeat(rows["n_terms"].to_numpy(), counts), documents, all_terms)
            lists = ImpactLists(rows["doc_id"].to_numpy(), counts, term, value, vocabulary)
            weight = np.zeros(vocabulary, np.int64)
            for item, own, own_weight in shared.value:
                weight[own] = own_weight
                best[item] = lists.best(weight, own, k, *best[item])
                weight[own] = 0

        block, places = [], 0
        for batch in batches:
            block.append(batch)
            places += len(batch["terms"].flatten())
            if places >= BLOCK_PLACES:
                search(block)
                block, places = [], 0
        if places:
            search(block)
        items = np.repeat(np.array(list(best), np.int64), [len(ids) for ids, _ in best.values()])
        ids, scores = (np.concatenate([b[i] for b in best.values()]) for i in (0, 1))
        yield pa.record_batch([pa.array(items), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    # A document without an id counts in all statistics but cannot be named in a result.
    found = postings.where("doc_id is not null and size(terms) > 0").select("doc_id", "n_terms", "terms", "counts")
    return ws.persist(found.mapInArrow(run, _RESULT), "best")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, workspace: Workspace | None = None) -> DataFrame:
    """(item_id, rank, doc_id, score): the k highest-scoring documents of each query text, whole texts on both sides.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Scores are above zero, equal ones rank by doc_id. Null and empty
    texts match nothing. Repeated rows of ``items`` are searched once, and where
    an item_id has several texts each gets a ranking of its own. Repeated rows of
    ``docs`` each take a rank; rows without doc_id only count in the statistics.
    """
    spark = docs.sparkSession
    ws = workspace or Workspace(spark, "ranked-search")
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    asked = ws.persist(asked.withColumn("item", F.monotonically_increasing_id()), "items")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    found = spark.createDataFrame([], _RESULT)
    for block in range(blocks):
        texts = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        part = _search_block(docs, [tuple(r) for r in texts], k, ws) if texts else None
        found = found if part is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
