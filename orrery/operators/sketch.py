"""Count-Min frequency sketches as relational tables.

A sketch is ``(row, bucket, count)`` with one row per non-empty cell, at most
depth x width rows whatever the stream length. Building one is an explode and a
grouped count (partially aggregated before the shuffle, so each task ships at
most depth x width cells); merging is a cell-wise sum; estimating is a lookup
join against the sketch, which has a fixed size bound and is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.keys import key_reject_reason, parse_key


@dataclass(frozen=True)
class SketchSpec:
    """Hash family h_r(x) = ((a_r * x + b_r) mod prime) mod width, one (a, b) pair per row."""

    width: int
    prime: int
    pairs: tuple[tuple[int, int], ...]

    @property
    def depth(self) -> int:
        return len(self.pairs)


# The sketch of the stream-counting job: width 10,000, prime 123,457 and these
# five (a, b) hash pairs for rows 0 to 4.
DEFAULT_SPEC = SketchSpec(
    width=10000,
    prime=123457,
    pairs=((3, 1561), (17, 277), (38, 394), (61, 13), (78, 246)),
)


def bucket_array(key: Column, spec: SketchSpec) -> Column:
    """Array of the key's bucket in every row (non-negative modulo, 0-based).

    The key is first reduced modulo the prime, which leaves every bucket
    unchanged and keeps a * x far from 64-bit overflow for any key.
    """
    x = F.pmod(key.cast("long"), F.lit(spec.prime).cast("long"))
    return F.array(
        *[
            F.pmod(F.pmod(x * F.lit(a) + F.lit(b), F.lit(spec.prime)), F.lit(spec.width)).cast("int")
            for a, b in spec.pairs
        ]
    )


def _cells(items: DataFrame, buckets: Column) -> DataFrame:
    return items.select(F.posexplode(buckets).alias("row", "bucket")).select(
        F.col("row").cast("int"), F.col("bucket").cast("int")
    )


def sketch_build(items: DataFrame, spec: SketchSpec = DEFAULT_SPEC, key: str = "key") -> DataFrame:
    """(row, bucket, count) of the items' keys."""
    return _cells(items, bucket_array(F.col(key), spec)).groupBy("row", "bucket").agg(
        F.count(F.lit(1)).alias("count")
    )


def sketch_merge(*sketches: DataFrame) -> DataFrame:
    """Cell-wise sum of sketches built with the same spec; a missing cell counts 0."""
    union = sketches[0].select("row", "bucket", "count")
    for s in sketches[1:]:
        union = union.unionByName(s.select("row", "bucket", "count"))
    return union.groupBy("row", "bucket").agg(F.sum("count").cast("long").alias("count")).where(F.col("count") > 0)


def stream_length(items: DataFrame) -> DataFrame:
    return items.agg(F.count(F.lit(1)).cast("long").alias("n_items"))


def exact_counts(items: DataFrame, key: str = "key") -> DataFrame:
    return items.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("exact"))


def _estimate(keys: DataFrame, sketch: DataFrame, buckets: Column) -> DataFrame:
    probes = keys.select("key", F.posexplode(buckets).alias("row", "bucket"))
    cells = F.broadcast(sketch.select("row", "bucket", "count"))
    return (
        probes.join(cells, ["row", "bucket"], "left")
        .groupBy("key")
        .agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("estimate"))
    )


def sketch_estimate(sketch: DataFrame, keys: DataFrame, spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """(key, estimate): minimum over rows of the key's counters. Never below the true count."""
    k = keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    return _estimate(k, sketch, bucket_array(F.col("key"), spec))


def sketch_error(estimates: DataFrame, exact: DataFrame) -> DataFrame:
    """(key, exact, estimate, rel_error) with rel_error = (estimate - exact) / exact."""
    return exact.join(estimates, "key").select(
        "key", "exact", "estimate",
        ((F.col("estimate") - F.col("exact")) / F.col("exact").cast("double")).alias("rel_error"),
    )


def size_study(
    exact: DataFrame, widths: tuple[int, ...], min_count: int, spec: SketchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate errors and their fitted line for sketches of every depth up to that of ``spec`` and every width.

    (depth, width, n_overestimated, mean_rel_error, max_rel_error, n_fitted, intercept, slope).
    A key's buckets depend only on its residue modulo the prime, so estimates
    are made per residue, of which there are at most ``spec.prime``, and keys
    look theirs up. The line fits log relative error to log count, over
    overestimated keys that occur more than ``min_count`` times.
    """
    residue = F.pmod("key", F.lit(spec.prime)).alias("residue")
    totals = exact.groupBy(residue).agg(F.sum("exact").alias("n"))
    hashes = F.array(*[F.pmod(F.col("residue") * a + b, F.lit(spec.prime)) for a, b in spec.pairs])
    probes = totals.select("residue", "n", F.posexplode(hashes).alias("row", "hash")).select(
        "residue", "n", "row", "hash", F.explode(F.array(*map(F.lit, widths))).alias("width")
    ).withColumn("bucket", F.pmod("hash", "width"))
    cells = probes.groupBy("width", "row", "bucket").agg(F.sum("n").alias("count"))
    deeper = Window.partitionBy("residue", "width").orderBy("row")
    estimates = probes.join(cells, ["width", "row", "bucket"]).select(
        "residue", "width", (F.col("row") + 1).alias("depth"), F.min("count").over(deeper).alias("estimate")
    )
    by_residue = estimates.groupBy("residue").agg(F.collect_list(F.struct("depth", "width", "estimate")).alias("sizes"))
    errors = (
        exact.select("exact", residue).join(by_residue, "residue").select("exact", F.inline("sizes"))
        .withColumn("rel_error", (F.col("estimate") - F.col("exact")) / F.col("exact"))
    )
    over = F.col("estimate") > F.col("exact")
    fitted = over & (F.col("exact") > min_count)
    x, y = F.when(fitted, F.log("exact")), F.when(fitted, F.log("rel_error"))
    line = F.min(x) < F.max(x)
    measured = errors.groupBy("depth", "width").agg(
        F.count_if(over).alias("n_overestimated"),
        F.avg("rel_error").alias("mean_rel_error"),
        F.max("rel_error").alias("max_rel_error"),
        F.count_if(fitted).alias("n_fitted"),
        F.when(line, F.regr_intercept(y, x)).alias("intercept"),
        F.when(line, F.regr_slope(y, x)).alias("slope"),
    )
    sizes = exact.sparkSession.createDataFrame(
        [(d, w) for d in range(1, spec.depth + 1) for w in widths], "depth int, width int"
    )
    return sizes.join(measured, ["depth", "width"], "left").fillna(0, ["n_overestimated", "n_fitted"])


def guarantee_check(errors: DataFrame, n_items: int, width: int = DEFAULT_SPEC.width) -> DataFrame:
    """Share of keys whose over-count is within e / width * n_items."""
    bound = math.e / width * n_items
    over = F.col("estimate") - F.col("exact")
    return errors.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(over <= F.lit(bound), 1).otherwise(0)).cast("long").alias("n_within"),
        F.max(over).cast("long").alias("max_excess"),
    ).select(
        F.lit(n_items).cast("long").alias("n_items"),
        "n_keys",
        F.lit(bound).alias("bound"),
        F.coalesce("n_within", F.lit(0)).cast("long").alias("n_within"),
        F.try_divide(F.col("n_within").cast("double"), F.col("n_keys")).alias("share_within"),
        "max_excess",
    )


def random_bucket_array(key: Column, depth: int, width: int, seed: int) -> Column:
    """Buckets from independently seeded 64-bit hashes, one per row."""
    return F.array(
        *[F.pmod(F.xxhash64(key, F.lit(seed * 7919 + r)), F.lit(width)).cast("int") for r in range(depth)]
    )


def heavy_keys(items: DataFrame, phi: float, eps: float = 0.0003, seed: int = 0, key: str = "key") -> DataFrame:
    """(key, est_count) for keys with at least ``phi`` of all items.

    A Count-Min sketch with random hashes (width e / eps, depth 5, independent
    of the stream length) is built and broadcast; every item then looks up its
    key's estimate locally and only items whose estimate reaches phi * N go on
    to be counted. Count-Min never under-counts, so no heavy key is lost, and
    the surviving keys are counted exactly, so est_count is the true count and
    keys below the threshold are dropped. The shuffle carries heavy keys only.
    """
    width = int(math.ceil(math.e / eps))
    depth = 5
    n = items.count()
    threshold = phi * n
    buckets = random_bucket_array(F.col(key), depth, width, seed)
    sketch = _cells(items, buckets).groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count"))
    sketch = sketch.where(F.col("count") >= F.lit(threshold))
    probes = items.select(F.col(key).alias("key"), F.posexplode(buckets).alias("row", "bucket"))
    # Every item of a key probes the same cells; the key qualifies when its cell
    # reaches the threshold in all rows, and then each of its items left one
    # probe per row.
    hot = (
        probes.join(F.broadcast(sketch), ["row", "bucket"], "left_semi")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("_probes"), F.bit_or(F.expr("shiftleft(1, `row`)")).alias("_rows"))
    )
    counted = hot.where(F.col("_rows") == (1 << depth) - 1).select(
        "key", (F.col("_probes") / depth).cast("long").alias("est_count")
    )
    return counted.where(F.col("est_count") >= F.lit(threshold))


def parse_key_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines with ``key``, rejected lines with ``reason``) of distinct (file_name, line_no).

    A file delivered twice gives identical rows; each line counts once. Lines are
    parsed before repeats are dropped, so keys are shuffled as numbers and only
    the few rejected lines as text.
    """
    key, once = parse_key(F.col("raw")), ["file_name", "line_no"]
    good = lines.where(key.isNotNull()).select(*once, key.alias("key"), "arrived_at").dropDuplicates(once)
    bad = lines.where(key.isNull()).select(*once, "raw", key_reject_reason(F.col("raw")).alias("reason"), "arrived_at").dropDuplicates(once)
    return good, bad


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, parsed and rejected lines, first arrival."""
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.first("raw").alias("raw"), F.min("arrived_at").alias("arr")
    )
    ok = key_reject_reason(F.col("raw")).isNull()
    return per_line.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_keys"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_rejected"),
        F.min("arr").alias("first_arrival"),
    )


def rising_keys(items: DataFrame, k: int = 10) -> DataFrame:
    """(week, rank, key, n_items, share, rise): the ``k`` keys of each week whose share of all items grew most over the week before.

    ``items`` has key and arrived_at; weeks begin on Monday. A key without items
    in the week before had a share of 0 there. Only keys that rose are ranked,
    after rounding to 12 places, equal ones by key. Weeks after one without any
    items have no rows.
    """
    counted = items.groupBy(F.to_date(F.date_trunc("week", "arrived_at")).alias("week"), "key").agg(F.count(F.lit(1)).alias("n_items"))
    totals = counted.groupBy("week").agg(F.sum("n_items").alias("total"))
    shares = counted.join(totals, "week").select("week", "key", "n_items", (F.col("n_items") / F.col("total")).alias("share"))
    before = shares.select(F.date_add("week", 7).alias("week"), "key", F.col("share").alias("share_before"))
    after_items = totals.select(F.date_add("week", 7).alias("week"))
    rises = shares.join(after_items, "week", "left_semi").join(before, ["week", "key"], "left")
    rises = rises.withColumn("rise", F.col("share") - F.coalesce("share_before", F.lit(0.0)))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.round("rise", 12).desc(), "key"))
    ranked = rises.where(F.round("rise", 12) > 0).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("week", "rank", "key", "n_items", "share", "rise")
