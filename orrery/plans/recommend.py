"""Show-recommendation jobs: similarity scores, rankings and their evaluation.

Targets are the members with held-out judgments (distinct member_id of
watch_truth); the truth is their distinct judged (member, show) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import recommend as rc
from orrery.plans.common import staged, tables, write_result
from orrery.runtime import Workspace

TOP_K = 5
MAX_K = 50
METHODS = ("user-user", "item-item", "page-rank")


def _matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    viewings, shows = tables(spark, data_dir, "viewings", "shows")
    return staged(spark, rc.interaction_matrix(viewings.select("member_id", "show_id"), shows), "matrix"), shows


def _validated_matrix(spark: SparkSession, data_dir: str, out_dir: str | None, job: str) -> tuple[DataFrame, DataFrame]:
    """The matrix of valid sessions, and the shows; sessions of missing or unknown shows go to the quarantine."""
    viewings, shows = tables(spark, data_dir, "viewings", "shows")
    good, bad = rc.clean_viewings(viewings, shows)
    write_result(spark, bad, out_dir, job, "quarantine")
    return staged(spark, rc.interaction_matrix(good.select("member_id", "show_id"), shows), "matrix"), shows


def _targets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    (truth,) = tables(spark, data_dir, "watch_truth")
    return truth.select("member_id").distinct(), truth.select("member_id", "show_id").distinct()


def viewings_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per valid session; sessions with a missing or unknown show are quarantined."""
    viewings, shows = tables(spark, data_dir, "viewings", "shows")
    good, bad = rc.clean_viewings(viewings, shows)
    write_result(spark, bad, out_dir, "viewings_clean", "quarantine")
    return write_result(spark, good, out_dir, "viewings_clean", "sessions")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight 1 for every distinct (member, catalogued show) pair watched."""
    return _matrix(spark, data_dir)[0]


def member_degree_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shows per member and its inverse square root."""
    return rc.degree_norms(_matrix(spark, data_dir)[0], "member_id")


def show_degree_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per show and its inverse square root."""
    return rc.degree_norms(_matrix(spark, data_dir)[0], "show_id")


def show_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-viewing similarity of every pair of shows with a common viewer."""
    return rc.show_similarity(_matrix(spark, data_dir)[0])


def bipartite_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member-show graph: one edge per watched pair, with both ends' degrees."""
    return rc.bipartite_graph(_matrix(spark, data_dir)[0])


def item_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based score of every show for every judged member."""
    r, _ = _matrix(spark, data_dir)
    return rc.item_item_scores(r, _targets(spark, data_dir)[0])


def member_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of every judged member to every member sharing a show."""
    r, _ = _matrix(spark, data_dir)
    return rc.member_similarity(r, _targets(spark, data_dir)[0])


def user_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based score of every show for every judged member."""
    r, _ = _matrix(spark, data_dir)
    return rc.user_user_scores(r, _targets(spark, data_dir)[0])


def pagerank_scores(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Random-walk-with-restart score of every show for every judged member."""
    r, _ = _matrix(spark, data_dir)
    return rc.pagerank_scores(r, _targets(spark, data_dir)[0], damping=damping)


def _scores(method: str, r: DataFrame, targets: DataFrame, ws: Workspace, weighted: bool = False, best: int | None = None) -> DataFrame:
    """Scores by ``method``; with ``best``, at least those of each target's first so many shows."""
    if method == "item-item":
        return rc.item_item_scores(r, targets, weighted=weighted, best=best, workspace=ws)
    if method == "user-user":
        return rc.user_user_scores(r, targets, best=best, workspace=ws)
    if method == "page-rank":
        return rc.pagerank_scores(r, targets, workspace=ws, best=best)
    raise ValueError(f"unknown method {method!r}")


def _top_shows(spark: SparkSession, data_dir: str, method: str, k: int) -> DataFrame:
    ws = Workspace(spark, "top-shows")
    r, shows = _matrix(spark, data_dir)
    targets, _ = _targets(spark, data_dir)
    ranked = rc.rank_all_items(_scores(method, r, targets, ws, best=k), targets, shows, k)
    return rc.attach_titles(ranked, shows)


def top_shows(spark: SparkSession, data_dir: str, k: int = TOP_K, out_dir: str | None = None) -> DataFrame:
    """Five best shows per judged member by item-based score, with titles, written out.

    Sessions are validated first (repeats dropped, unknown shows quarantined).
    """
    r, shows = _validated_matrix(spark, data_dir, out_dir, "top_shows")
    targets, _ = _targets(spark, data_dir)
    ranked = rc.rank_all_items(rc.item_item_scores(r, targets, best=k), targets, shows, k)
    return write_result(spark, rc.attach_titles(ranked, shows), out_dir, "top_shows", "recommendations")


def genre_shelves(spark: SparkSession, data_dir: str, k: int = TOP_K, out_dir: str | None = None) -> DataFrame:
    """Five best shows of every genre for every viewer by item-based score, with titles, written out.

    Sessions are validated first (repeats dropped, unknown shows quarantined).
    """
    r, shows = _validated_matrix(spark, data_dir, out_dir, "genre_shelves")
    members = r.select("member_id")
    shelves = rc.genre_shelves(rc.item_item_scores(r, members, best=k, shelves=shows), members, shows, k)
    return write_result(spark, shelves, out_dir, "genre_shelves", "shelves")


def _timed_sessions(spark: SparkSession, data_dir: str, out_dir: str | None, job: str) -> tuple[DataFrame, DataFrame]:
    """Sessions with a usable watch time, and the shows; other sessions with a fault go to the quarantine."""
    viewings, shows = tables(spark, data_dir, "viewings", "shows")
    good, bad = rc.clean_viewings(viewings, shows)
    sessions, absurd = rc.split_absurd_sessions(staged(spark, good, "sessions"))
    write_result(spark, bad.unionByName(absurd), out_dir, job, "quarantine")
    return sessions, shows


def top_shows_by_watch_time(spark: SparkSession, data_dir: str, k: int = TOP_K, out_dir: str | None = None) -> DataFrame:
    """Five best shows per judged member when seconds watched weight the interactions, with titles, written out.

    Sessions of missing or unknown shows and those with absurd seconds go to the quarantine.
    """
    job = "top_shows_by_watch_time"
    sessions, shows = _timed_sessions(spark, data_dir, out_dir, job)
    seconds = staged(spark, rc.watch_time_matrix(sessions), "matrix")
    targets, _ = _targets(spark, data_dir)
    scores = rc.item_item_scores(seconds, targets, weighted=True, best=k)
    return write_result(spark, rc.attach_titles(rc.rank_all_items(scores, targets, shows, k), shows), out_dir, job, "recommendations")


def show_watch_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total and median watch time per show and device; the member-by-show matrix of watch seconds is written beside it.

    Sessions of missing or unknown shows and those with absurd seconds go to the quarantine.
    """
    job = "show_watch_time"
    sessions, _ = _timed_sessions(spark, data_dir, out_dir, job)
    write_result(spark, rc.watch_time_matrix(sessions), out_dir, job, "matrix")
    return rc.watch_time(sessions)


def top_shows_pagerank(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Five best shows per judged member by random-walk score, with titles."""
    return _top_shows(spark, data_dir, "page-rank", k)


def top_shows_user_user(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Five best shows per judged member by user-based score, with titles."""
    return _top_shows(spark, data_dir, "user-user", k)


def precision_at_k(spark: SparkSession, data_dir: str, max_k: int = MAX_K) -> DataFrame:
    """Precision at every cut-off up to ``max_k`` of the item-based ranking, per judged member."""
    r, shows = _matrix(spark, data_dir)
    targets, truth = _targets(spark, data_dir)
    ranked = rc.rank_all_items(rc.item_item_scores(r, targets, best=max_k), targets, shows, max_k)
    return rc.precision_at_k(ranked, truth)


def _curves(
    spark: SparkSession, data_dir: str, max_k: int, ws: Workspace, r: DataFrame, shows: DataFrame, weighted: bool = False
) -> DataFrame:
    targets, truth = _targets(spark, data_dir)
    targets = ws.persist(targets, "targets")
    stacked = None
    for method in METHODS:
        ranked = rc.rank_all_items(_scores(method, r, targets, ws, weighted, max_k), targets, shows, max_k)
        part = rc.precision_at_k(ranked, truth).select(F.lit(method).alias("method"), "*")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def compare_recommenders(spark: SparkSession, data_dir: str, max_k: int = MAX_K, out_dir: str | None = None) -> DataFrame:
    """Precision-at-k curves of the three recommenders from one clean matrix, written out."""
    curves = _curves(spark, data_dir, max_k, Workspace(spark, "compare"), *_matrix(spark, data_dir))
    return write_result(spark, curves, out_dir, "compare_recommenders", "curves")


def mean_precision_by_method(spark: SparkSession, data_dir: str, max_k: int = MAX_K) -> DataFrame:
    """Precision at each cut-off averaged over judged members, per recommender."""
    return rc.mean_precision(_curves(spark, data_dir, max_k, Workspace(spark, "compare"), *_matrix(spark, data_dir)))


def watch_time_weighting_study(spark: SparkSession, data_dir: str, max_k: int = MAX_K, out_dir: str | None = None) -> DataFrame:
    """Mean precision of the three recommenders when seconds watched weight the interactions, beside that without weights.

    Sessions of missing or unknown shows and those with absurd seconds go to the
    quarantine; the comparison is written out.
    """
    job = "watch_time_weighting_study"
    sessions, shows = _timed_sessions(spark, data_dir, out_dir, job)
    seconds = staged(spark, rc.watch_time_matrix(sessions), "matrix")
    weighted = rc.mean_precision(_curves(spark, data_dir, max_k, Workspace(spark, "weighted"), seconds, shows, weighted=True))
    plain = mean_precision_by_method(spark, data_dir, max_k)
    both = weighted.select("method", "k", F.col("mean_precision").alias("weighted_precision")).join(
        plain.select("method", "k", F.col("mean_precision").alias("plain_precision")), ["method", "k"]
    )
    return write_result(spark, both, out_dir, job, "comparison")


# Expected-result SQL (DuckDB, raw tables as views under their names) stating what
# each deterministic recommendation job returns; the tests compare the jobs with it.

MATRIX_CTE = """
r AS (SELECT DISTINCT v.member_id, v.show_id FROM viewings v JOIN shows s ON s.show_id = v.show_id),
t AS (SELECT DISTINCT member_id FROM watch_truth),
sdeg AS (SELECT show_id, count(*) AS d FROM r GROUP BY show_id),
mdeg AS (SELECT member_id, count(*) AS d FROM r GROUP BY member_id)
"""

SHOW_SIMILARITY_CTE = """
ssim AS (
    SELECT co.a, co.b, co.overlap, co.overlap / sqrt(CAST(da.d AS DOUBLE) * CAST(db.d AS DOUBLE)) AS similarity
    FROM (SELECT x.show_id AS a, y.show_id AS b, count(*) AS overlap
          FROM r x JOIN r y ON x.member_id = y.member_id GROUP BY x.show_id, y.show_id) co
    JOIN sdeg da ON da.show_id = co.a JOIN sdeg db ON db.show_id = co.b
),
item_scores AS (
    SELECT r.member_id, ssim.b AS show_id, sum(ssim.similarity) AS score
    FROM r JOIN t ON t.member_id = r.member_id JOIN ssim ON ssim.a = r.show_id
    GROUP BY r.member_id, ssim.b
)
"""

MEMBER_SIMILARITY_CTE = """
msim AS (
    SELECT co.a, co.b, co.overlap, co.overlap / sqrt(CAST(da.d AS DOUBLE) * CAST(db.d AS DOUBLE)) AS similarity
    FROM (SELECT x.member_id AS a, y.member_id AS b, count(*) AS overlap
          FROM r x JOIN t ON t.member_id = x.member_id JOIN r y ON x.show_id = y.show_id
          GROUP BY x.member_id, y.member_id) co
    JOIN mdeg da ON da.member_id = co.a JOIN mdeg db ON db.member_id = co.b
),
user_scores AS (
    SELECT msim.a AS member_id, r.show_id, sum(msim.similarity) AS score
    FROM msim JOIN r ON r.member_id = msim.b
    GROUP BY msim.a, r.show_id
)
"""


def _ranked_sql(scores: str, k: str) -> str:
    """All catalogue shows per target ranked by score (missing 0, rounded for ties), then show_id."""
    return f"""
ranked AS (
    SELECT t.member_id, s.show_id, s.title, coalesce(sc.score, 0.0) AS score,
           row_number() OVER (PARTITION BY t.member_id
                              ORDER BY round(coalesce(sc.score, 0.0), 12) DESC, s.show_id) AS rank
    FROM t CROSS JOIN shows s
    LEFT JOIN {scores} sc ON sc.member_id = t.member_id AND sc.show_id = s.show_id
),
top AS (SELECT * FROM ranked WHERE rank <= {k})
"""


VIEWINGS_CLEAN_SQL = """
SELECT DISTINCT view_id, member_id, show_id, started_at, seconds, device
FROM viewings WHERE show_id IN (SELECT show_id FROM shows)
"""

INTERACTION_MATRIX_SQL = f"WITH {MATRIX_CTE} SELECT member_id, show_id, CAST(1.0 AS DOUBLE) AS weight FROM r"

MEMBER_DEGREE_NORMS_SQL = f"WITH {MATRIX_CTE} SELECT member_id, d AS degree, pow(d, -0.5) AS norm FROM mdeg"

SHOW_DEGREE_NORMS_SQL = f"WITH {MATRIX_CTE} SELECT show_id, d AS degree, pow(d, -0.5) AS norm FROM sdeg"

SHOW_SIMILARITY_SQL = f"WITH {MATRIX_CTE}, {SHOW_SIMILARITY_CTE} SELECT a, b, overlap, similarity FROM ssim"

ITEM_ITEM_SCORES_SQL = f"""
WITH {MATRIX_CTE}, {SHOW_SIMILARITY_CTE}
SELECT member_id, show_id, score FROM item_scores WHERE score > 0
"""

MEMBER_SIMILARITY_SQL = f"WITH {MATRIX_CTE}, {MEMBER_SIMILARITY_CTE} SELECT a, b, overlap, similarity FROM msim"

USER_USER_SCORES_SQL = f"""
WITH {MATRIX_CTE}, {MEMBER_SIMILARITY_CTE}
SELECT member_id, show_id, score FROM user_scores WHERE score > 0
"""

BIPARTITE_GRAPH_SQL = f"""
WITH {MATRIX_CTE}
SELECT r.member_id, r.show_id, m.d AS member_degree, s.d AS show_degree
FROM r JOIN mdeg m ON m.member_id = r.member_id JOIN sdeg s ON s.show_id = r.show_id
"""

TOP_SHOWS_SQL = f"""
WITH {MATRIX_CTE}, {SHOW_SIMILARITY_CTE}, {_ranked_sql("item_scores", "5")}
SELECT member_id, CAST(rank AS INTEGER) AS rank, show_id, title, score FROM top
"""

TOP_SHOWS_USER_USER_SQL = f"""
WITH {MATRIX_CTE}, {MEMBER_SIMILARITY_CTE}, {_ranked_sql("user_scores", "5")}
SELECT member_id, CAST(rank AS INTEGER) AS rank, show_id, title, score FROM top
"""

PRECISION_AT_K_SQL = f"""
WITH {MATRIX_CTE}, {SHOW_SIMILARITY_CTE}, {_ranked_sql("item_scores", "50")},
truth AS (SELECT DISTINCT member_id, show_id FROM watch_truth)
SELECT top.member_id, CAST(top.rank AS INTEGER) AS k,
       sum(CASE WHEN truth.show_id IS NULL THEN 0 ELSE 1 END)
           OVER (PARTITION BY top.member_id ORDER BY top.rank) AS hits,
       sum(CASE WHEN truth.show_id IS NULL THEN 0 ELSE 1 END)
           OVER (PARTITION BY top.member_id ORDER BY top.rank) / top.rank AS precision
FROM top LEFT JOIN truth ON truth.member_id = top.member_id AND truth.show_id = top.show_id
"""

GENRE_SHELVES_SQL = f"""
WITH {MATRIX_CTE}, {SHOW_SIMILARITY_CTE.replace("JOIN t ON t.member_id = r.member_id ", "")},
shelf AS (
    SELECT m.member_id, s.genre, s.show_id, s.title, coalesce(i.score, 0.0) AS score
    FROM (SELECT DISTINCT member_id FROM r) m CROSS JOIN shows s
    LEFT JOIN item_scores i ON i.member_id = m.member_id AND i.show_id = s.show_id
    WHERE s.genre IS NOT NULL
)
SELECT member_id, genre,
       CAST(row_number() OVER (PARTITION BY member_id, genre ORDER BY round(score, 12) DESC, show_id) AS INTEGER) AS rank,
       show_id, title, score
FROM shelf QUALIFY rank <= 5
"""

TOP_SHOWS_BY_WATCH_TIME_SQL = """
WITH s AS (SELECT DISTINCT ON (view_id) * FROM viewings ORDER BY view_id),
w AS (
    SELECT member_id, show_id, CAST(sum(seconds) AS DOUBLE) AS weight FROM s
    WHERE show_id IN (SELECT show_id FROM shows) AND seconds BETWEEN 0 AND 86400
    GROUP BY ALL HAVING sum(seconds) > 0
),
total AS (SELECT show_id, sum(weight) AS t FROM w GROUP BY show_id),
sim AS (
    SELECT co.a, co.b, co.shared / sqrt(ta.t * tb.t) AS similarity
    FROM (SELECT x.show_id AS a, y.show_id AS b, sum(x.weight * y.weight) AS shared
          FROM w x JOIN w y ON x.member_id = y.member_id GROUP BY ALL) co
    JOIN total ta ON ta.show_id = co.a JOIN total tb ON tb.show_id = co.b
),
scores AS (SELECT w.member_id, sim.b AS show_id, sum(w.weight * sim.similarity) AS score FROM w JOIN sim ON sim.a = w.show_id GROUP BY ALL)
SELECT m.member_id,
       CAST(row_number() OVER (PARTITION BY m.member_id ORDER BY coalesce(c.score, 0) DESC, h.show_id) AS INTEGER) AS rank,
       h.show_id, h.title, coalesce(c.score, 0.0) AS score
FROM (SELECT DISTINCT member_id FROM watch_truth) m CROSS JOIN shows h
LEFT JOIN scores c ON c.member_id = m.member_id AND c.show_id = h.show_id
QUALIFY rank <= 5
"""
