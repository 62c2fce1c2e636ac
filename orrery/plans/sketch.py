"""Key-stream jobs: ingestion, Count-Min sketches, their accuracy and an error model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import regression as rg
from orrery.operators import sketch as sk
from orrery.plans.common import staged, tables, write_result
from orrery.runtime import Workspace
from orrery.sources import read_counts, read_key_lines

MIN_COUNT = 10000
STUDY_WIDTHS = (1000, 10000, 100000)
# Lines arriving before this instant form the "early" sketch of the merge job.
MERGE_SPLIT = "2026-03-31 00:00:00"


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    (ks,) = tables(spark, data_dir, "key_stream")
    return sk.parse_key_lines(ks)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, _lines(spark, data_dir)[0].select("key"), "items")


def key_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered lines into keys, once per (file_name, line_no); quarantine the rest."""
    good, bad = _lines(spark, data_dir)
    write_result(spark, bad.select("file_name", "line_no", "raw", "reason"), out_dir, "key_stream_ingest", "quarantine")
    return write_result(spark, good.select("file_name", "line_no", "key"), out_dir, "key_stream_ingest", "keys")


def key_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that are not 32-bit integer keys, with the reason."""
    return _lines(spark, data_dir)[1].select("file_name", "line_no", "raw", "reason")


def key_stream_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, parsed and rejected lines, first arrival."""
    (ks,) = tables(spark, data_dir, "key_stream")
    return sk.file_audit(ks)


def sketch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-Min sketch cells (row, bucket, count) of all parsed keys."""
    return sk.sketch_build(_items(spark, data_dir))


def sketch_merge(spark: SparkSession, data_dir: str, split_at: str = MERGE_SPLIT) -> DataFrame:
    """Sketch of the lines arriving before ``split_at`` merged with the sketch of the rest."""
    good = staged(spark, _lines(spark, data_dir)[0].select("key", "arrived_at"), "items")
    early = F.col("arrived_at") < F.lit(split_at).cast("timestamp")
    return sk.sketch_merge(sk.sketch_build(good.where(early)), sk.sketch_build(good.where(~early)))


def stream_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of parsed key items (distinct delivered lines that are keys)."""
    return sk.stream_length(_items(spark, data_dir))


def exact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True frequency of every parsed key."""
    return sk.exact_counts(_items(spark, data_dir))


def sketch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-Min estimate of every key seen in the stream."""
    items = _items(spark, data_dir)
    return sk.sketch_estimate(sk.sketch_build(items), items)


def _errors(items: DataFrame) -> DataFrame:
    return sk.sketch_error(sk.sketch_estimate(sk.sketch_build(items), items), sk.exact_counts(items))


def sketch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative over-count of the sketch estimate against the true count, per key."""
    return _errors(_items(spark, data_dir))


def heavy_points(errors: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(key, x, y): ln exact count and ln relative error of frequent over-estimated keys."""
    kept = errors.where((F.col("exact") > F.lit(min_count)) & (F.col("estimate") > F.col("exact")))
    return kept.select("key", F.log(F.col("exact").cast("double")).alias("x"), F.log("rel_error").alias("y"))


def heavy_key_errors(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """ln(true count) and ln(relative error) of frequent keys the sketch over-counts."""
    return heavy_points(_errors(_items(spark, data_dir)), min_count)


def _points(spark: SparkSession, data_dir: str, min_count: int, ws: Workspace) -> DataFrame:
    return ws.persist(heavy_points(_errors(_items(spark, data_dir)), min_count), "heavy-points")


def ols_fit(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Least-squares line of the error model (log relative error on log true count)."""
    return rg.ols_fit(_points(spark, data_dir, min_count, Workspace(spark, "ols")))


def ols_summary(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Full summary of the error model: standard errors, t and p values, R squared, F, residual quartiles."""
    return rg.ols_summary(_points(spark, data_dir, min_count, Workspace(spark, "ols")))


def ols_residuals(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Fitted value and residual of every point of the error model."""
    res = rg.ols_residuals(_points(spark, data_dir, min_count, Workspace(spark, "ols")))
    return res.select("key", "x", "y", "fitted", "residual")


def normal_qq(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Normal Q-Q table of the error-model residuals with reference line and 95% band."""
    res = rg.ols_residuals(_points(spark, data_dir, min_count, Workspace(spark, "ols")))
    return rg.normal_qq(res, "residual")


def sketch_error_report(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, out_dir: str | None = None) -> DataFrame:
    """Stream in, sketch, estimate against truth and fit the error model; every table is written."""
    job = "sketch_error_report"
    good, bad = _lines(spark, data_dir)
    write_result(spark, bad.select("file_name", "line_no", "raw", "reason"), out_dir, job, "quarantine")
    items = write_result(spark, good.select("file_name", "line_no", "key"), out_dir, job, "keys").select("key")
    sketch = write_result(spark, sk.sketch_build(items), out_dir, job, "sketch")
    est = write_result(spark, sk.sketch_estimate(sketch, items), out_dir, job, "estimates")
    errors = write_result(spark, sk.sketch_error(est, sk.exact_counts(items)), out_dir, job, "errors")
    points = write_result(spark, heavy_points(errors, min_count), out_dir, job, "heavy_points")
    summary = write_result(spark, rg.ols_summary(points), out_dir, job, "summary")
    residuals = write_result(spark, rg.ols_residuals(points), out_dir, job, "residuals")
    write_result(spark, rg.normal_qq(residuals, "residual"), out_dir, job, "normal_qq")
    agg = errors.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("exact").cast("long").alias("n_items"),
        F.sum(F.when(F.col("estimate") > F.col("exact"), 1).otherwise(0)).cast("long").alias("n_overestimated"),
        F.max("rel_error").alias("max_rel_error"),
    )
    fit = summary.select("n", "intercept", "slope", "r_squared").first()
    report = agg.select(
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.col("n_keys").cast("long"),
        F.coalesce("n_overestimated", F.lit(0)).cast("long").alias("n_overestimated"),
        "max_rel_error",
        F.lit(fit["n"]).cast("long").alias("n_heavy"),
        F.lit(fit["intercept"]).cast("double").alias("intercept"),
        F.lit(fit["slope"]).cast("double").alias("slope"),
        F.lit(fit["r_squared"]).cast("double").alias("r_squared"),
    )
    return write_result(spark, report, out_dir, job, "report")


def sketch_size_study(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Estimate errors and the fitted error model for every depth up to 5 and three widths, to choose a sketch size."""
    exact = staged(spark, sk.exact_counts(_lines(spark, data_dir)[0]), "exact")
    return sk.size_study(exact, STUDY_WIDTHS, min_count)


def delivered_counts_error(spark: SparkSession, keys_path: str, counts_path: str, out_dir: str | None = None) -> DataFrame:
    """(key, delivered, estimate, rel_error): sketch estimates from delivered key files against delivered counts.

    Lines of either that do not parse go to the quarantine.
    """
    job = "delivered_counts_error"
    good, bad = sk.parse_key_lines(read_key_lines(spark, keys_path))
    counts, bad_counts = read_counts(spark, counts_path)
    write_result(spark, bad.select("file_name", "line_no", "raw", "reason"), out_dir, job, "quarantined_keys")
    write_result(spark, bad_counts, out_dir, job, "quarantined_counts")
    delivered = staged(spark, counts.groupBy("key").agg(F.sum("exact").alias("exact")), "delivered")
    estimates = sk.sketch_estimate(sk.sketch_build(good), delivered)
    return sk.sketch_error(estimates, delivered).withColumnRenamed("exact", "delivered")


def approx_heavy_keys(spark: SparkSession, data_dir: str, phi: float = 0.001, seed: int = 0) -> DataFrame:
    """Keys holding at least ``phi`` of the stream, found with a bounded-memory sketch."""
    return sk.heavy_keys(_items(spark, data_dir), phi=phi, seed=seed)


def sketch_guarantee_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of keys whose over-count stays within e / width times the stream length."""
    ws = Workspace(spark, "guarantee")
    errors = ws.persist(_errors(_items(spark, data_dir)), "errors")
    n_items = errors.agg(F.sum("exact")).first()[0] or 0
    return sk.guarantee_check(errors, int(n_items))


def rising_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys of every week whose share of the stream grew most over the week before."""
    return sk.rising_keys(staged(spark, _lines(spark, data_dir)[0].select("key", "arrived_at"), "items"), k)


# Expected-result SQL (DuckDB, raw tables as views under their names) stating what
# each deterministic key-stream job returns; the tests compare the jobs with it.

LINES_CTE = """
l AS (SELECT DISTINCT file_name, line_no, raw, arrived_at FROM key_stream),
p AS (SELECT *, trim(raw, ' ' || chr(9)) AS t FROM l),
q AS (SELECT *, regexp_replace(regexp_replace(t, '^[+-]', ''), '^0+', '') AS digits FROM p),
k AS (
    SELECT file_name, line_no, raw, arrived_at,
           CASE WHEN raw IS NULL OR t = '' OR t = 'NA' THEN 'missing'
                WHEN NOT regexp_matches(t, '^[+-]?[0-9]+$') THEN 'not_integer'
                WHEN length(digits) > 10
                     OR (CASE WHEN starts_with(t, '-') THEN -1 ELSE 1 END)
                        * TRY_CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS BIGINT)
                        NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
           END AS reason,
           (CASE WHEN starts_with(t, '-') THEN -1 ELSE 1 END)
               * TRY_CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS BIGINT) AS value
    FROM q
),
items AS (SELECT file_name, line_no, value AS key, arrived_at FROM k WHERE reason IS NULL)
"""

# Hash pairs (a, b) of the five sketch rows; prime 123457, width 10000.
SKETCH_CTE = """
h("row", a, b) AS (VALUES (0, 3, 1561), (1, 17, 277), (2, 38, 394), (3, 61, 13), (4, 78, 246)),
cells AS (
    SELECT h."row", (a * (((key % 123457) + 123457) % 123457) + b) % 123457 % 10000 AS bucket
    FROM items CROSS JOIN h
),
sk AS (SELECT CAST("row" AS INTEGER) AS "row", CAST(bucket AS INTEGER) AS bucket, count(*) AS count
       FROM cells GROUP BY "row", bucket),
ex AS (SELECT key, count(*) AS exact FROM items GROUP BY key),
est AS (
    SELECT pr.key, min(coalesce(sk.count, 0)) AS estimate
    FROM (SELECT x.key, h."row", (a * (((x.key % 123457) + 123457) % 123457) + b) % 123457 % 10000 AS bucket
          FROM ex x CROSS JOIN h) pr
    LEFT JOIN sk ON sk."row" = pr."row" AND sk.bucket = pr.bucket
    GROUP BY pr.key
),
err AS (
    SELECT ex.key, ex.exact, est.estimate, CAST(est.estimate - ex.exact AS DOUBLE) / ex.exact AS rel_error
    FROM ex JOIN est ON est.key = ex.key
),
pts AS (SELECT key, ln(exact) AS x, ln(rel_error) AS y FROM err WHERE exact > 10000 AND estimate > exact),
fit AS (
    SELECT count(*) AS n,
           CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_r2(y, x) END AS r_squared
    FROM pts
)
"""

KEY_STREAM_INGEST_SQL = f"WITH {LINES_CTE} SELECT file_name, line_no, key FROM items"

KEY_STREAM_REJECTS_SQL = f"WITH {LINES_CTE} SELECT file_name, line_no, raw, reason FROM k WHERE reason IS NOT NULL"

KEY_STREAM_FILE_AUDIT_SQL = f"""
WITH {LINES_CTE},
rows AS (SELECT file_name, count(*) AS n_rows, min(arrived_at) AS first_arrival FROM key_stream GROUP BY file_name),
lines AS (
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (WHERE reason IS NULL) AS n_keys,
           count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
    FROM k GROUP BY file_name
)
SELECT rows.file_name, n_rows, n_lines, n_keys, n_rejected, first_arrival
FROM rows JOIN lines ON lines.file_name = rows.file_name
"""

SKETCH_BUILD_SQL = f'WITH {LINES_CTE}, {SKETCH_CTE} SELECT "row", bucket, count FROM sk'

# Merging the sketches of any split of the lines gives the sketch of all of them.
SKETCH_MERGE_SQL = SKETCH_BUILD_SQL

STREAM_LENGTH_SQL = f"WITH {LINES_CTE} SELECT count(*) AS n_items FROM items"

EXACT_COUNTS_SQL = f"WITH {LINES_CTE}, {SKETCH_CTE} SELECT key, exact FROM ex"

SKETCH_ESTIMATE_SQL = f"WITH {LINES_CTE}, {SKETCH_CTE} SELECT key, estimate FROM est"

SKETCH_ERROR_SQL = f"WITH {LINES_CTE}, {SKETCH_CTE} SELECT key, exact, estimate, rel_error FROM err"

SKETCH_GUARANTEE_CHECK_SQL = f"""
WITH {LINES_CTE}, {SKETCH_CTE},
n AS (SELECT count(*) AS n_items FROM items)
SELECT n.n_items, count(*) AS n_keys, exp(1) / 10000 * n.n_items AS bound,
       count(*) FILTER (WHERE estimate - exact <= exp(1) / 10000 * n.n_items) AS n_within,
       CAST(count(*) FILTER (WHERE estimate - exact <= exp(1) / 10000 * n.n_items) AS DOUBLE) / count(*) AS share_within,
       max(estimate - exact) AS max_excess
FROM err CROSS JOIN n
GROUP BY n.n_items
"""

APPROX_HEAVY_KEYS_SQL = f"""
WITH {LINES_CTE}, {SKETCH_CTE}
SELECT key, exact AS est_count FROM ex WHERE exact >= 0.001 * (SELECT count(*) FROM items)
"""

HEAVY_KEY_ERRORS_SQL = f"WITH {LINES_CTE}, {SKETCH_CTE} SELECT key, x, y FROM pts"

OLS_FIT_SQL = f"WITH {LINES_CTE}, {SKETCH_CTE} SELECT n, intercept, slope FROM fit"

OLS_RESIDUALS_SQL = f"""
WITH {LINES_CTE}, {SKETCH_CTE}
SELECT key, x, y, intercept + slope * x AS fitted, y - (intercept + slope * x) AS residual
FROM pts CROSS JOIN fit WHERE fit.slope IS NOT NULL
"""

SKETCH_ERROR_REPORT_SQL = f"""
WITH {LINES_CTE}, {SKETCH_CTE}
SELECT (SELECT count(*) FROM items) AS n_items, count(*) AS n_keys,
       count(*) FILTER (WHERE estimate > exact) AS n_overestimated, max(rel_error) AS max_rel_error,
       (SELECT n FROM fit) AS n_heavy, (SELECT intercept FROM fit) AS intercept,
       (SELECT slope FROM fit) AS slope, (SELECT r_squared FROM fit) AS r_squared
FROM err
"""

RISING_KEYS_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT CAST(date_trunc('week', arrived_at) AS DATE) AS week, key, count(*) AS n_items FROM items GROUP BY ALL),
t AS (SELECT week, sum(n_items) AS total FROM c GROUP BY week),
s AS (SELECT c.week, key, n_items, CAST(n_items AS DOUBLE) / CAST(total AS DOUBLE) AS share FROM c JOIN t ON t.week = c.week),
r AS (
    SELECT s.week, s.key, s.n_items, s.share, s.share - coalesce(b.share, 0) AS rise
    FROM s LEFT JOIN s b ON b.key = s.key AND b.week = s.week - 7
    WHERE s.week - 7 IN (SELECT week FROM t)
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY round(rise, 12) DESC, key) AS INTEGER) AS rank, key, n_items, share, rise
FROM r WHERE round(rise, 12) > 0
QUALIFY rank <= 10
"""
