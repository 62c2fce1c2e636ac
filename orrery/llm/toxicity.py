"""Toxicity of texts by their nearest labelled examples.

Texts become TF-IDF vectors over all terms of the examples: words, and
beginnings of words, which catch insults that a language inflects or compounds.
Terms weigh more the more they tell toxic examples from others. A text's score
is the vote of the labelled examples with the largest cosines, weighted by
nearness and calibrated on the examples themselves. Those that voted are its
evidence.

The examples sit in small blocks, alike ones together. An inverted index holds,
for each term, the blocks it occurs in and its largest value in each. Summed
over a text's terms these values bound every cosine in a block, so only blocks
that can hold a near example are compared in full, the most promising first.
"""

from __future__ import annotations

import pickle
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.runtime import Workspace

#: Labelled rows that the examples and terms are learnt from, at most about.
EXAMPLES = 12_000
NEIGHBOURS = 10
#: Examples vote from this cosine on.
NEAR = 0.45
#: An example that agrees this far has the same terms as the text. It does not vote, so no row is judged by its own label.
SAME = 1 - 1e-5
#: Votes of the usual share, beside the squared cosines of the neighbours.
USUAL_VOTES = 0.03
#: Inverse document frequencies, as logarithms, stop here: words this rare are all alike.
RAREST = 4.0
#: Examples in a block, and blocks that are compared at once.
BLOCK, TOGETHER = 4, 64
#: Terms in more than this share of the blocks go to a dense table of bounds, which is multiplied with many texts at once.
COMMON = 0.1
TEXTS = 64
_WORD = re.compile(r"[^\W_]+")
#: Latin-1 characters outside words become spaces, so that most texts are split without a pattern.
_LATIN = bytes(c if _WORD.fullmatch(chr(c)) else 32 for c in range(256))
_BEGINNINGS = (4, 6)
#: Terms that a word can have.
_FORMS = 1 + len(_BEGINNINGS)
#: A worker remembers the terms of this many words, none longer than a natural word.
_REMEMBERED, _WORD_LENGTH = 200_000, 40


def _terms_of(word: str) -> list[int]:
    """Hashes of the word, marked as whole, and of its beginnings."""
    return [xxhash.xxh3_64_intdigest(t) for t in (word + "$", *(word[:n] for n in _BEGINNINGS if n <= len(word)))]


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    try:
        return text.encode("latin-1").translate(_LATIN).decode("latin-1").split()
    except UnicodeEncodeError:
        return _WORD.findall(text)


class Terms(dict):
    """Finds the known terms in texts. ``hashes`` are those of all terms in ascending order; a term's number is its place there.

    As a dictionary it holds each remembered word's row in a table of term numbers.
    """

    def __init__(self, hashes: np.ndarray):
        self.numbers = dict(zip(hashes.tolist(), range(len(hashes))))
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.table = array("i")

    def __missing__(self, word: str) -> int:
        row = len(self.table) // _FORMS
        found = [self.numbers.get(h, -1) for h in _terms_of(word)]
        self.table.extend(found + [-1] * (_FORMS - len(found)))
        if len(word) <= _WORD_LENGTH:
            self[word] = row
        return row

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's known terms in ascending order, and how often each occurs."""
        if len(self.table) > _FORMS * _REMEMBERED:
            self._forget()
        words = Counter(_words(text))
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        terms = np.frombuffer(self.table, np.int32).reshape(-1, _FORMS)[rows].ravel()
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), _FORMS)
        order = np.argsort(terms, kind="stable")
        order = order[np.searchsorted(terms[order], 0) :]
        terms = terms[order]
        first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
        return terms[first], np.add.reduceat(times[order], first) if len(first) else first


def _vectors(sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted values of texts' terms, one text after the other, each text's as a vector of length one. ``sizes`` are above 0."""
    values = (1 + np.log(times)) * weights[terms]
    if len(sizes):
        values /= np.repeat(np.sqrt(np.add.reduceat(values * values, np.cumsum(sizes) - sizes)), sizes)
    return values.astype(np.float32)


def _spread(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` places from each start on, one stretch after the other."""
    return np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())


@dataclass
class Index:
    """Examples in blocks, with their vectors one after the other, and each term's largest value in every block that has it."""

    weights: np.ndarray  # of terms
    ends: np.ndarray  # of the examples' vectors
    terms: np.ndarray
    times: np.ndarray
    values: np.ndarray
    toxic: np.ndarray
    doc_ids: np.ndarray
    bound_ends: np.ndarray  # of each term's bounds
    bound_blocks: np.ndarray
    bounds: np.ndarray
    _common: tuple[np.ndarray, np.ndarray] | None = field(init=False, default=None)

    @classmethod
    def of(cls, weights: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, toxic: np.ndarray, doc_ids: np.ndarray) -> Index:
        """From the examples' terms and their times, one example after the other, and how many terms each has. Examples without terms are near nothing and stay out."""
        toxic, doc_ids, sizes = toxic[sizes > 0], doc_ids[sizes > 0], sizes[sizes > 0]
        starts = np.cumsum(sizes) - sizes
        values = _vectors(sizes, terms, times, weights)
        # Examples with the same strongest term become neighbours, which keeps the bounds of their blocks low.
        strongest = np.array([terms[i + values[i : i + n].argmax()] for i, n in zip(starts.tolist(), sizes.tolist())], np.int64)
        order = np.lexsort((doc_ids, sizes, strongest))
        at = _spread(starts[order], sizes[order])
        sizes, terms, times, values = sizes[order], terms[at], times[at], values[at]
        block = np.repeat(np.arange(len(sizes)) // BLOCK, sizes)
        key = terms.astype(np.int64) << 32 | block
        by_key = np.argsort(key, kind="stable")
        key = key[by_key]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        bounds = np.maximum.reduceat(values[by_key], first) if len(first) else values
        key = key[first]
        ends = np.cumsum(np.bincount(key >> 32, minlength=len(weights)))
        return cls(weights, np.cumsum(sizes), terms, times, values, toxic[order], doc_ids[order], ends, (key & (1 << 32) - 1).astype(np.int32), bounds)

    def __reduce__(self) -> tuple:
        """Only what the rest follows from, compressed, as every executor gets a copy. Terms ascend within an example, so their steps are small."""
        sizes = np.diff(self.ends, prepend=0)
        steps = np.diff(self.terms, prepend=0).astype(np.int32)
        state = pickle.dumps((self.weights, sizes, steps, self.times.astype(np.int32), self.toxic, self.doc_ids))
        return _unpacked, (zlib.compress(state, 1),)

    @property
    def blocks(self) -> int:
        return -(-len(self.toxic) // BLOCK)

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Each common term's row in the dense table of bounds, -1 for others, and the table; made once in each process."""
        if self._common is None:
            sizes = np.diff(self.bound_ends, prepend=0)
            common = np.flatnonzero(sizes > COMMON * self.blocks)
            row = np.full(len(self.weights), -1, np.int32)
            row[common] = np.arange(len(common))
            table = np.zeros((len(common), self.blocks), np.float32)
            at = _spread(self.bound_ends[common] - sizes[common], sizes[common])
            table[np.repeat(np.arange(len(common)), sizes[common]), self.bound_blocks[at]] = self.bounds[at]
            self._common = row, table
        return self._common

    def limits(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each text and block, what no cosine can exceed."""
        row, table = self._table()
        common = np.zeros((len(vectors), len(table)), np.float32)
        rare = np.empty((len(vectors), self.blocks), np.float32)
        for i, (terms, values) in enumerate(vectors):
            at_row = row[terms]
            common[i, at_row[at_row >= 0]] = values[at_row >= 0]
            terms, values = terms[at_row < 0], values[at_row < 0]
            begin = np.where(terms > 0, self.bound_ends[terms - 1], 0)
            n = self.bound_ends[terms] - begin
            at = _spread(begin, n)
            rare[i] = np.bincount(self.bound_blocks[at], self.bounds[at] * np.repeat(values, n), self.blocks)
        return common @ table + rare + 1e-5

    def neighbours(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS, least: float = NEAR) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the k examples with the largest cosines from ``least`` to SAME, and the cosines to six places; of equal ones, those with the smaller ids."""
        asked = np.zeros(len(self.weights), np.float32)
        sizes = np.diff(self.ends, prepend=0)
        for (terms, values), limits in zip(vectors, self.limits(vectors)):
            asked[terms] = values
            found, cosines, worst = np.empty(0, np.int64), np.empty(0), least
            near = np.flatnonzero(limits >= least)
            near = near[np.argsort(-limits[near])]
            for i in range(0, len(near), TOGETHER):
                blocks = near[i : i + TOGETHER]
                blocks = blocks[limits[blocks] >= worst]
                if not len(blocks):
                    break
                last = np.minimum((blocks + 1) * BLOCK, len(self.toxic))
                examples = _spread(blocks * BLOCK, last - blocks * BLOCK)
                own = [slice(a, b) for a, b in zip((self.ends[blocks * BLOCK] - sizes[blocks * BLOCK]).tolist(), self.ends[last - 1].tolist())]
                parts = asked[np.concatenate([self.terms[o] for o in own])] * np.concatenate([self.values[o] for o in own])
                n = sizes[examples]
                new = np.round(np.add.reduceat(parts, np.cumsum(n) - n, dtype=np.float64), 6)
                take = (new >= worst) & (new <= SAME)
                if take.any():
                    found, cosines = np.r_[found, examples[take]], np.r_[cosines, new[take]]
                    best = np.lexsort((self.doc_ids[found], -cosines))[:k]
                    found, cosines = found[best], cosines[best]
                    worst = cosines[-1] if len(found) == k else least
            asked[terms] = 0
            yield found, cosines


def _unpacked(state: bytes) -> Index:
    weights, sizes, steps, *rest = pickle.loads(zlib.decompress(state))
    return Index.of(weights, sizes, np.cumsum(steps, dtype=np.int32), *rest)


@dataclass
class Model:
    hashes: np.ndarray  # of terms, ascending
    index: Index
    share: float  # of toxic examples
    lone_share: float  # of toxic examples among those without a near one
    #: Calibration of the votes: shift and factor of their log-odds.
    shift: float = 0.0
    factor: float = 1.0
    _terms: Terms | None = field(init=False, default=None)
    _shared: Broadcast | None = field(init=False, default=None)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_terms": None, "_shared": None}

    def shared(self, spark: SparkSession) -> Broadcast:
        """Sent to the executors once. The calibration is not read there and may change."""
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast(self)
        return self._shared

    def vectors(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        if self._terms is None:
            self._terms = Terms(self.hashes)
        found = [self._terms.counts(t) for t in texts]
        sizes = np.array([len(terms) for terms, _ in found], np.int64)
        values = _vectors(sizes[sizes > 0], *(np.concatenate(x) for x in zip(*found)), self.index.weights)
        return list(zip((terms for terms, _ in found), np.split(values, np.cumsum(sizes)[:-1])))

    def judge(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """Share of toxic votes on each text and the ids of the examples that voted.

        Squared cosines are votes for the examples' labels. A few votes for the
        share among all examples stand for what is usual.
        """
        for at in range(0, len(texts), TEXTS):
            some = texts[at : at + TEXTS]
            found = self.index.neighbours(self.vectors(some)) if len(self.index.toxic) else ((np.empty(0, np.int64), np.empty(0)) for _ in some)
            for best, cosines in found:
                votes = cosines * cosines
                part = float((votes @ self.index.toxic[best] + USUAL_VOTES * self.share) / (votes.sum() + USUAL_VOTES))
                yield part, self.index.doc_ids[best].tolist()


def calibration(parts: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Shift and factor of log-odds that make ``parts`` fit the labels best; little evidence leaves them near 0 and 1."""
    x = np.stack([np.ones(len(parts)), np.log(parts / (1 - parts))])
    usual = np.array([0.0, 1.0])
    at = usual.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (toxic - p) - (at - usual)
        curve = (x * (p * (1 - p))) @ x.T + np.eye(2)
        step = np.linalg.solve(curve, slope)
        at += step * min(1.0, 1 / np.abs(step).max(initial=1e-12))
    return float(at[0]), float(max(at[1], 0.1))


def held_out(doc_id: str = "doc_id"):
    """Rows that no label is learnt from: crc32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _association(toxic: np.ndarray, both: np.ndarray, n_toxic: int, n: int) -> np.ndarray:
    """Root of each term's G-squared with toxicity, from examples with the term that are toxic and all with it; never quite zero."""
    cells = [
        (toxic, both, n_toxic),
        (both - toxic, both, n - n_toxic),
        (n_toxic - toxic, n - both, n_toxic),
        (n - n_toxic - both + toxic, n - both, n - n_toxic),
    ]
    total = sum(2 * o * np.log(np.where(o > 0, o * n / np.maximum(row * column, 1), 1.0)) for o, row, column in cells)
    return np.sqrt(np.maximum(total, 0) + 0.01)


def fit(docs: DataFrame, labels: DataFrame, workspace: Workspace | None = None) -> Model:
    """Learn terms, examples and the calibration from the labelled rows that are not held out.

    At most about EXAMPLES rows are taken, by a hash of their id. How many
    documents hold each term is counted over all of ``docs``. Null labels and
    labels without a document teach nothing; of several labels of a document
    the larger counts.
    """
    spark = docs.sparkSession
    ws = workspace or Workspace(spark, "toxicity")
    usable = labels.where("doc_id is not null and toxic is not null").where(~held_out())
    part = EXAMPLES / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(part, 1.0) * (1 << 30))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = ws.persist(chosen, "chosen")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    examples = ws.persist(texts.join(F.broadcast(chosen), "doc_id"), "examples")
    n, n_toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    none = np.empty(0, np.int64)
    if not 0 < n_toxic < n:
        share = n_toxic / n if n else 0.0
        return Model(none.astype(np.uint64), Index.of(none, none, none, none, none, none), share, share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, bad = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                terms = set(chain.from_iterable(map(_terms_of, set(_words(text)))))
                every.update(terms)
                if toxic:
                    bad.update(terms)
        met = np.fromiter(every, np.uint64, len(every))
        yield pa.record_batch(
            [pa.array(met.view(np.int64)), pa.array(list(every.values()), pa.int64()), pa.array([bad[t] for t in every], pa.int64())],
            names=["term", "both", "toxic"],
        )

    counted = examples.select("text", "toxic").mapInArrow(count, "term long, both long, toxic long")
    counted = counted.groupBy("term").agg(F.sum("both").alias("both"), F.sum("toxic").alias("toxic")).toArrow()
    hashes = counted["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    association = _association(counted["toxic"].to_numpy()[order], counted["both"].to_numpy()[order], n_toxic, n)
    shared = spark.sparkContext.broadcast(hashes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(shared.value)
        seen = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen[known.counts(text)[0]] += 1
                seen[-1] += 1
        met = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(met, pa.int32()), pa.array(seen[met])], names=["term", "documents"])

    found = texts.select("text").mapInArrow(find, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("n")).toArrow()
    seen = np.zeros(len(association) + 1)
    seen[found["term"].to_numpy()] = found["n"].to_numpy()
    # Squared, so that everyday words do not make all texts of a language near each other.
    weights = np.minimum(np.log((2 + seen[-1]) / (1 + seen[:-1])), RAREST) ** 2 * association

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(shared.value)
        for batch in batches:
            found = [known.counts(t) for t in batch["text"].to_pylist()]
            columns = [
                batch["doc_id"].cast(pa.int64()),
                batch["toxic"].cast(pa.int32()),
                pa.array([terms for terms, _ in found], pa.list_(pa.int32())),
                pa.array([times for _, times in found], pa.list_(pa.int32())),
            ]
            yield pa.record_batch(columns, names=["doc_id", "toxic", "terms", "times"])

    rows = examples.mapInArrow(sparse, "doc_id long, toxic int, terms array<int>, times array<int>").toArrow()
    sizes = pc.list_value_length(rows["terms"]).to_numpy().astype(np.int64)
    flat = [pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "times")]
    model = Model(hashes, Index.of(weights, sizes, *flat, rows["toxic"].to_numpy().astype(float), rows["doc_id"].to_numpy()), n_toxic / n, n_toxic / n)
    del rows, flat
    # No example votes for itself, so the examples' own scores show how far votes can be trusted.
    judged = score(examples, model).select("toxic_score", "toxic", (F.size("toxic_evidence") > 0).cast("int").alias("near")).toArrow()
    parts, toxic, near = judged["toxic_score"].to_numpy(), judged["toxic"].to_numpy().astype(float), judged["near"].to_numpy() == 1
    model.shift, model.factor = calibration(parts[near], toxic[near])
    model.lone_share = float((toxic[~near].sum() + model.share) / ((~near).sum() + 1))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with its columns, toxic_score from 0 to 1 and toxic_evidence, the ids of the examples that voted.

    Only the text is looked at, and all of it, so equal texts score alike. Texts
    without a near example, null and empty ones among them, score what is usual
    for such texts and have no evidence. Every row is kept. Columns of ``docs``
    with the new names are replaced.
    """
    shared = model.shared(docs.sparkSession)
    text = F.col("text").cast("string")

    @F.pandas_udf("struct<score double, evidence array<long>>")
    def judge(texts):
        import pandas as pd

        found = list(shared.value.judge(texts.tolist()))
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": [e for _, e in found]})

    judged = docs.withColumn("orrery_judged", judge(text))
    part = F.col("orrery_judged.score")
    calibrated = 1 / (1 + F.exp(-model.shift - model.factor * F.log(part / (1 - part))))
    return (
        judged.withColumn("toxic_score", F.when(F.size("orrery_judged.evidence") > 0, calibrated).otherwise(F.lit(model.lone_share)))
        .withColumn("toxic_evidence", F.col("orrery_judged.evidence"))
        .drop("orrery_judged")
    )
