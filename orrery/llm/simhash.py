"""Near-duplicate documents by SimHash, found with pigeonring filtering.

Each document gets a 64-bit fingerprint: every shingle's hash votes on every
bit. Documents whose fingerprints differ in at most ``max_distance`` bits are
linked, and linked documents form components.

Candidates come from the pigeonring principle. The 64 bits are cut into
max_distance + 1 segments in a ring. If two fingerprints differ in at most
max_distance bits, some chain of consecutive segments starts where every prefix
of the chain stays within its share of the budget: none in the first segment,
at most one in the first two, at most two in the first three. So the pair
agrees on a whole segment and on one of three parts of the next two, which is
what the join key holds; the prefix budgets then prune what the key lets
through before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators.graph import connected_components
from orrery.runtime import Workspace

HASH_SEED = 42
#: Fingerprints with a common key are compared in slices of about this many.
SLICE = 2048


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of a text; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Shingles count as often as they occur. A text shorter than a shingle
    is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        hashes = [digest(b" ".join(found), HASH_SEED)]
    else:
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(found[k:] for k in range(words)))]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits) for every row; bits is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(bits)], names=["doc_id", "text_hash", "bits"])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def _ring(max_distance: int) -> tuple[list[int], list[list[int]]]:
    """The bits that each join key compares, and the chain of growing masks that its pairs must satisfy."""
    n = max_distance + 1
    cuts = [round(64 * k / n) for k in range(n + 1)]
    segments = [range(cuts[k], cuts[k + 1]) for k in range(n)]
    mask = lambda bits: sum(1 << b for b in bits)
    keys, chains = [], []
    for first in range(n):
        ring = [segments[(first + k) % n] for k in range(n)]
        following = [b for s in ring[1:3] for b in s]
        parts = min(2, n - 1) + 1
        chain = [mask(b for s in ring[: k + 1] for b in s) for k in range(n)]
        for p in range(parts if following else 1):
            part = following[len(following) * p // parts : len(following) * (p + 1) // parts]
            keys.append(mask([*ring[0], *part]))
            chains.append(chain)
    return keys, chains


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _stars(batches: Iterator[pa.RecordBatch], chains: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links that hold together the fingerprints of each group, one for each fingerprint at most.

    Rows arrive ordered by group. Row i is compared with row i + 1, then with
    i + 2, and so on, for all groups at once; pairs already connected are passed
    over, so a dense group ends after a few steps.
    """
    rest = None

    def linked(table: pa.Table) -> pa.RecordBatch:
        groups = np.stack([table[c].to_numpy() for c in ("k", "key", "a", "b")])
        bits = table["bits"].to_numpy().view(np.uint64)
        new = np.r_[True, (groups[:, 1:] != groups[:, :-1]).any(axis=0)]
        starts = np.flatnonzero(new)
        last = np.repeat(np.r_[starts[1:], len(bits)] - 1, np.diff(np.r_[starts, len(bits)]))
        budget = chains[groups[0]]
        parent = np.arange(len(bits))
        left, step = np.flatnonzero(last > parent), 1
        while len(left):
            right = left + step
            apart = parent[left] != parent[right]
            i, j = left[apart], right[apart]
            differ = bits[i] ^ bits[j]
            for most in range(max_distance + 1):
                near = np.bitwise_count(differ & budget[i, most]) <= most
                i, j, differ = i[near], j[near], differ[near]
            for x, y in zip(i.tolist(), j.tolist()):
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
            if len(i):
                while not np.array_equal(above := parent[parent], parent):
                    parent = above
            step += 1
            left = left[left + step <= last[left]]
        hung = np.flatnonzero(parent != np.arange(len(bits)))
        ends = np.sort(np.stack([bits[hung].view(np.int64), bits[parent[hung]].view(np.int64)]), axis=0)
        return pa.record_batch([pa.array(ends[0]), pa.array(ends[1])], names=["src", "dst"])

    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        groups = np.stack([table[c].to_numpy() for c in ("k", "key", "a", "b")])
        same = (groups == groups[:, -1:]).all(axis=0)
        cut = len(same) if not len(same) else int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        rest = table.slice(cut)
        if cut:
            yield linked(table.slice(0, cut))
    if rest is not None and rest.num_rows:
        yield linked(rest)


def links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """(src, dst) links with src < dst that connect exactly the fingerprints a chain of near ones connects.

    ``distinct`` holds each fingerprint once in ``bits``. A key that very many
    fingerprints share is cut into slices, and each pair of slices is a group of
    its own, so no task receives more than two slices at once.
    """
    masks, chains = _ring(max_distance)
    keyed = distinct.select(
        "bits",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("k"), F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(_signed(m)))).alias("key")) for k, m in enumerate(masks)])
        ).alias("at"),
    ).select("bits", "at.k", "at.key")
    shared = keyed.groupBy("k", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slices = keyed.join(shared, ["k", "key"]).select(
        "k", "key", "bits", F.ceil(F.col("n") / SLICE).cast("int").alias("slices")
    ).withColumn("own", F.pmod(F.xxhash64("bits", F.lit(1)), F.col("slices")).cast("int"))
    others = F.when(F.col("slices") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != F.col("own"))
    )
    groups = slices.select("k", "key", "bits", "own", F.explode(others).alias("other")).select(
        "k", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "bits"
    )
    table = np.array(chains, np.uint64)
    return (
        groups.repartition("k", "key", "a", "b")
        .sortWithinPartitions("k", "key", "a", "b", "bits")
        .mapInArrow(lambda batches: _stars(batches, table, max_distance), "src long, dst long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3, workspace: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id, text_hash, bits, component_id, representative.

    component_id is the smallest doc_id that links reach, the document's own
    included. ``representative`` is true for the rows that stand for their
    component: those with the smallest doc_id and, where that id repeats, the
    smallest text_hash. Texts that are null, empty or without words have
    fingerprint zero and link to each other like any others. A null doc_id
    never names a component unless all its documents lack one. Other columns of
    ``docs`` are ignored.
    """
    ws = workspace or Workspace(docs.sparkSession, "simhash")
    rows = ws.persist(fingerprints(docs, words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    distinct = ws.persist(rows.groupBy("bits").agg(F.min(first).alias("first")), "distinct")
    edges = ws.persist(links(distinct.select("bits"), max_distance), "links")
    labels = connected_components(distinct.select(F.col("bits").alias("id")), edges, ws)
    members = distinct.join(labels, distinct.bits == labels.id).select("bits", "component", "first")
    chosen = members.groupBy("component").agg(F.min("first").alias("chosen"))
    classes = ws.persist(members.join(chosen, "component").select("bits", "chosen"), "classes")
    return rows.join(classes, "bits").select(
        "doc_id",
        "text_hash",
        "bits",
        F.col("chosen.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("text_hash") == F.col("chosen.text_hash"))).alias("representative"),
    )


def keep_one_of_each(docs: DataFrame, words: int = 3, max_distance: int = 3, workspace: Workspace | None = None) -> DataFrame:
    """The rows of ``docs`` with all their columns, one of each near-duplicate component."""
    key = "orrery_text_hash"
    stay = near_duplicates(docs, words, max_distance, workspace).where("representative")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].cast("long").eqNullSafe(stay["doc_id"]) & (keyed[key] == stay["text_hash"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
