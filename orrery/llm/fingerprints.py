"""Document fingerprints by SimHash, and the search for near ones, in Spark expressions alone.

Every pair of neighbouring words is a term and weighs more the more often the
text holds it. The term's hash votes with that weight on each of 128 bits: for
a one where the hash has one, against it otherwise. Texts that share most terms
agree in most bits.

The search cuts the bits into blocks and keeps the fingerprints in several
tables. Each table puts another choice of blocks in front and is keyed by them.
There is one block more than bits may differ, or several more, so two near
fingerprints have equal front blocks in at least one table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.operators.hotkeys import sliced_join

BITS = 128
#: Bits n and n + 32 of a hash, whose votes are summed in the two halves of one long.
_TWO_BITS = 1 << 32 | 1
_LOWER_HALF = (1 << 32) - 1


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words in ascending order; the last word also stands alone."""
    words = F.split(F.lower(text), r"\s+")
    return F.sort_array(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b)))


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row for each value of ``keys``, which should tell the rows of ``docs`` apart, with its fingerprint in two longs, ``high`` and ``low``.

    Whole texts count. A null text counts as empty, and texts without words
    share one fingerprint. Rows that agree in all keys are taken as one text.
    Null keys are values like any other. Columns that are not asked for are ignored.
    """
    named = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    kept = [f"key{i}" for i in range(len(keys))]
    terms = docs.select(*named, _terms(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("terms"))
    # Terms are sorted, so each one's occurrences end where another term follows.
    following = F.arrays_zip(F.col("terms").alias("term"), F.slice("terms", F.lit(2), F.size("terms")).alias("next"))
    ends = F.filter(
        F.transform(following, lambda t, i: F.struct(t["term"].alias("term"), (i + 1).alias("end"), t["term"].eqNullSafe(t["next"]).alias("more"))), lambda t: ~t["more"]
    )
    ends = terms.select(*kept, ends.alias("ends"))
    before = F.slice(F.concat(F.array(F.lit(0)), F.col("ends.end")), F.lit(1), F.size("ends"))
    counted = ends.select(*kept, F.inline(F.arrays_zip(F.col("ends.term").alias("term"), F.col("ends.end").alias("end"), before.alias("before"))))
    weighed = counted.select(
        *kept,
        F.floor(8 + 8 * F.log((F.col("end") - F.col("before")).cast("double"))).alias("weight"),
        F.xxhash64("term", F.lit(0)).alias("low"),
        F.xxhash64("term", F.lit(1)).alias("high"),
    )
    votes = [
        F.sum(F.shiftrightunsigned(half, n).bitwiseAND(F.lit(_TWO_BITS)) * F.col("weight")).alias(f"{half}{n}") for half in ("high", "low") for n in range(32)
    ]
    summed = weighed.groupBy(*kept).agg(F.sum("weight").alias("weight"), *votes)

    def bits(half: str) -> Column:
        def won(votes: Column, n: int) -> Column:
            return F.when(2 * votes > F.col("weight"), F.lit(_signed(1 << n))).otherwise(F.lit(0))

        each = [
            won(v, at)
            for n in range(32)
            for v, at in ((F.col(f"{half}{n}").bitwiseAND(F.lit(_LOWER_HALF)), n), (F.shiftrightunsigned(f"{half}{n}", 32), n + 32))
        ]
        return reduce(Column.bitwiseOR, each)

    return summed.select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys)], bits("high").alias("high"), bits("low").alias("low"))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """1 for equal fingerprints, 0.5 about for unrelated texts, 0 where every bit differs."""
    return 1 - distance(high, low, other_high, other_low) / F.lit(float(BITS))


def _tables(radius: int, front: int) -> list[tuple[int, int]]:
    """Masks of the front blocks, one for each table, as (high, low)."""
    blocks = radius + front
    cuts = [BITS * b // blocks for b in range(blocks + 1)]
    masks = [(1 << cuts[b + 1]) - (1 << cuts[b]) for b in range(blocks)]
    joined = [sum(masks[b] for b in chosen) for chosen in combinations(range(blocks), front)]
    return [(_signed(m >> 64), _signed(m & (1 << 64) - 1)) for m in joined]


def within(queries: DataFrame, index: DataFrame, radius: int = 3, front: int = 1) -> DataFrame:
    """(high, low, near_high, near_low, distance): all fingerprints of ``index`` within ``radius`` bits of each one in ``queries``.

    Both tables have high and low; repeated fingerprints are searched and found
    once, and further columns are ignored. Rows with a null half take no part.
    More ``front`` blocks make longer keys, which suits larger tables, and more
    tables. Fingerprints that crowd under one key are spread over tasks.
    """
    masks = _tables(radius, front)

    def keyed(rows: DataFrame, high: str, low: str) -> DataFrame:
        whole = rows.where("high is not null and low is not null").select(F.col("high").alias(high), F.col("low").alias(low)).distinct()
        keys = [
            F.struct(F.lit(n).alias("at"), F.xxhash64(F.lit(n), F.col(high).bitwiseAND(F.lit(h)), F.col(low).bitwiseAND(F.lit(w))).alias("key"))
            for n, (h, w) in enumerate(masks)
        ]
        return whole.select(high, low, F.inline(F.array(*keys)))

    pairs = sliced_join(keyed(queries, "high", "low").drop("at"), keyed(index, "near_high", "near_low"), "key")
    apart = [F.col("high").bitwiseXOR(F.col("near_high")), F.col("low").bitwiseXOR(F.col("near_low"))]
    first = F.coalesce(*[F.when((apart[0].bitwiseAND(F.lit(h)) == 0) & (apart[1].bitwiseAND(F.lit(w)) == 0), F.lit(n)) for n, (h, w) in enumerate(masks)])
    differ = F.bit_count(apart[0]) + F.bit_count(apart[1])
    return pairs.where((differ <= radius) & (F.col("at") == first)).select("high", "low", "near_high", "near_low", differ.alias("distance"))
