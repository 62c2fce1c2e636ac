"""Best-fit packing of documents into training sequences under conflicts.

Every document goes to the fullest sequence that still has room for it and that
it does not conflict with. Two documents of one duplicate cluster never share a
sequence, and one source fills at most a few places in it, so that a sequence does
not repeat itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents are packed in groups of about this many; each group leaves a few sequences unfilled.
GROUP_DOCUMENTS = 2048


class _Bin:
    __slots__ = ("number", "clusters", "sources")

    def __init__(self, number: int, source_places: int):
        self.number, self.clusters, self.sources = number, 0, [0] * source_places


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int, source_places: int) -> list[int]:
    """A bin number for each item, in the given order.

    Open bins are ordered by what room they have left. Each carries a bitmap of
    its duplicate clusters and, for every further document of a source, another
    bitmap of sources. The search starts at the tightest bin with room and goes on
    to its successors until one is compatible; else a new bin opens.
    """
    open_bins: list[tuple[int, int]] = []
    bins: list[_Bin] = []
    out = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster
        for at in range(bisect_left(open_bins, (length, -1)), len(open_bins)):
            room, number = open_bins[at]
            taken = bins[number]
            if not taken.clusters & cluster_bit and not taken.sources[-1] & source_bit:
                del open_bins[at]
                break
        else:
            room, taken = capacity, _Bin(len(bins), source_places)
            bins.append(taken)
        taken.clusters |= cluster_bit
        level = next(k for k in range(source_places) if not taken.sources[k] & source_bit)
        taken.sources[level] |= source_bit
        insort(open_bins, (room - length, taken.number))
        out.append(taken.number)
    return out


def pack(docs: DataFrame, capacity: int = 4096, source_places: int = 4) -> DataFrame:
    """(doc_id, piece, sequence_id, position, start, length): where each piece of each document goes.

    ``docs`` has doc_id, length, source and cluster; further columns are ignored.
    Documents longer than ``capacity`` are cut into full pieces, each a sequence of
    its own, and a remainder that is packed like a document; nothing is dropped.
    A null or negative length counts as 0, and such documents get a place too.
    Null sources are one source; a null cluster conflicts with nothing.
    Repeated rows are packed as often as they occur, never together if they have
    a cluster. Documents are dealt into groups by a hash of all four columns, so one
    source or cluster spreads over all groups, and each group is packed
    on its own, longest documents first.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.col("cluster").cast("string").alias("cluster"),
    )
    groups = max(1, -(-rows.count() // GROUP_DOCUMENTS))
    # Copies of a row are numbered within their task, so that they too spread over the groups.
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "length", "source", "cluster", F.monotonically_increasing_id() % 997), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(rest=part["length"] % capacity)
        part.loc[(part["rest"] == 0) & (part["length"] > 0), "rest"] = capacity
        part = part.sort_values(["rest", "length", "doc_id", "cluster", "source"], ascending=[False, False, True, True, True], ignore_index=True)
        source = pd.factorize(part["source"])[0].tolist()
        cluster = pd.factorize(part["cluster"].where(part["cluster"].notna(), "\0" + part.index.astype(str).to_series(index=part.index)))[0].tolist()
        part["bin"] = best_fit(part["rest"].tolist(), source, cluster, capacity, source_places)
        part["position"] = part.groupby("bin")["rest"].cumsum() - part["rest"]
        base = int(part["group"].iloc[0]) << 32
        full = ((part["length"] - part["rest"]) // capacity).astype(int)
        last = pd.DataFrame(
            {"doc_id": part["doc_id"], "piece": full, "sequence_id": base + part["bin"], "position": part["position"], "start": full * capacity, "length": part["rest"]}
        )
        cut = part.loc[part.index.repeat(full), ["doc_id"]]
        piece = cut.groupby(level=0).cumcount()
        first = int(part["bin"].max()) + 1
        cut = cut.assign(piece=piece, sequence_id=base + first + pd.RangeIndex(len(cut)), position=0, start=piece * capacity, length=capacity)
        return pd.concat([last, cut], ignore_index=True)

    return dealt.groupBy("group").applyInPandas(run, "doc_id long, piece int, sequence_id long, position long, start long, length long")
