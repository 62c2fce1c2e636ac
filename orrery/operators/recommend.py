"""Collaborative filtering over a sparse member x show matrix, and its evaluation.

R is stored as its non-zero cells (member_id, show_id, weight). Item-item and
user-user similarities normalise the co-occurrence counts by the square roots of
the degrees; scores sum similarities without further normalisation, and watched
shows are scored too. Scores are only computed for the target members, starting
from their rows, so the all-members user-user matrix is never formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.numeric import tie_round
from orrery.operators.co_viewing import BLOCK_CELLS, by_items, by_members, by_walks, co_viewing_scores, shelf_scores
from orrery.operators.hotkeys import sliced_join
from orrery.runtime import Workspace


def clean_viewings(viewings: DataFrame, shows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per valid session, rejected sessions with reason null_show or unknown_show).

    Repeated deliveries of a session (same view_id, identical rows) collapse to one.
    """
    sessions = viewings.dropDuplicates(["view_id"])
    catalogue = shows.select(F.col("show_id").alias("_known")).distinct()
    tagged = sessions.join(catalogue, sessions.show_id == catalogue._known, "left").withColumn(
        "reason",
        F.when(F.col("show_id").isNull(), F.lit("null_show")).when(F.col("_known").isNull(), F.lit("unknown_show")),
    ).drop("_known")
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def interaction_matrix(viewings: DataFrame, shows: DataFrame) -> DataFrame:
    """(member_id, show_id, weight=1.0) for every distinct catalogued pair watched."""
    pairs = viewings.where(F.col("show_id").isNotNull()).select("member_id", "show_id")
    pairs = pairs.join(shows.select("show_id"), "show_id", "left_semi").distinct()
    return pairs.select("member_id", "show_id", F.lit(1.0).alias("weight"))


LONGEST_SESSION = 86_400


def split_absurd_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions with a usable watch time, sessions below 0 or above a day with reason absurd_seconds).

    Sessions without a watch time are in neither.
    """
    absurd = (F.col("seconds") < 0) | (F.col("seconds") > LONGEST_SESSION)
    return sessions.where(~absurd), sessions.where(absurd).withColumn("reason", F.lit("absurd_seconds"))


def watch_time(sessions: DataFrame) -> DataFrame:
    """(show_id, device, n_sessions, total_seconds, median_seconds); the median is exact and
    counts distinct values, of which a day has few."""
    return sessions.groupBy("show_id", "device").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum(F.col("seconds").cast("long")).alias("total_seconds"),
        F.percentile("seconds", F.lit(0.5)).alias("median_seconds"),
    )


def watch_time_matrix(sessions: DataFrame) -> DataFrame:
    """(member_id, show_id, weight): seconds each member spent on each show, where above 0."""
    return sessions.groupBy("member_id", "show_id").agg(F.sum(F.col("seconds").cast("double")).alias("weight")).where("weight > 0")


def degree_norms(r: DataFrame, side: str) -> DataFrame:
    """(side, degree, norm): number of cells of each member or show, and degree^-1/2."""
    return r.groupBy(side).agg(F.count(F.lit(1)).alias("degree")).select(
        side, "degree", F.pow(F.col("degree").cast("double"), F.lit(-0.5)).alias("norm")
    )


def total_weights(r: DataFrame, side: str) -> DataFrame:
    """(side, total): summed weight of each member's or show's cells; with weights of 1 that is its degree."""
    return r.groupBy(side).agg(F.sum("weight").alias("total"))


def _cosine(overlap: str, da: str, db: str) -> F.Column:
    return F.col(overlap) / F.sqrt(F.col(da).cast("double") * F.col(db).cast("double"))


def show_similarity(r: DataFrame, chunk: int = 4096) -> DataFrame:
    """(a, b, overlap, similarity) for shows with a common viewer, a = b included.

    Each member's row pairs each of their shows with each other (deg^2 pairs),
    so a member who watched much of the catalogue is sliced across tasks.
    """
    left = r.select("member_id", F.col("show_id").alias("a"))
    right = r.select("member_id", F.col("show_id").alias("b"))
    co = sliced_join(left, right, "member_id", chunk).groupBy("a", "b").agg(F.count(F.lit(1)).alias("overlap"))
    deg = degree_norms(r, "show_id")
    return (
        co.join(deg.select(F.col("show_id").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("show_id").alias("b"), F.col("degree").alias("db")), "b")
        .select("a", "b", "overlap", _cosine("overlap", "da", "db").alias("similarity"))
    )


def weighted_show_similarity(r: DataFrame, chunk: int = 4096) -> DataFrame:
    """(a, b, similarity): products of the weights that each member gives a and b, summed over
    members and divided by the square root of both shows' total weights."""
    left = r.select("member_id", F.col("show_id").alias("a"), F.col("weight").alias("wa"))
    right = r.select("member_id", F.col("show_id").alias("b"), F.col("weight").alias("wb"))
    co = sliced_join(left, right, "member_id", chunk).groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("shared"))
    total = total_weights(r, "show_id")
    return (
        co.join(total.select(F.col("show_id").alias("a"), F.col("total").alias("ta")), "a")
        .join(total.select(F.col("show_id").alias("b"), F.col("total").alias("tb")), "b")
        .select("a", "b", (F.col("shared") / F.sqrt(F.col("ta") * F.col("tb"))).alias("similarity"))
    )


def item_item_scores(
    r: DataFrame,
    targets: DataFrame,
    similarity: DataFrame | None = None,
    chunk: int = BLOCK_CELLS,
    weighted: bool = False,
    best: int | None = None,
    workspace: Workspace | None = None,
    shelves: DataFrame | None = None,
) -> DataFrame:
    """(member_id, show_id, score): similarity of each show to the target's shows, summed by their weights.

    The similarity is that of :func:`show_similarity` or, if ``weighted``, of
    :func:`weighted_show_similarity`, taken viewer by viewer; another may be given
    as ``similarity`` (a, b, similarity). With ``best``, rows that cannot be among a
    target's first so many are left out; with ``shelves`` (show_id, genre) as well,
    those that cannot be among the first of their genre.
    """
    if similarity is None and shelves is not None and best is not None:
        return shelf_scores(r, targets, shelves, best, weighted, chunk, workspace)
    if similarity is None:
        return co_viewing_scores(r, targets, by_items, weighted, best, chunk, workspace)
    mine = r.join(targets.select("member_id").distinct(), "member_id", "left_semi").select(
        "member_id", F.col("show_id").alias("a"), "weight"
    )
    scores = sliced_join(similarity.select("a", "b", "similarity"), mine, "a").groupBy(
        "member_id", F.col("b").alias("show_id")
    ).agg(F.sum(F.col("similarity") * F.col("weight")).alias("score"))
    return scores.where(F.col("score") > 0)


def member_similarity(r: DataFrame, targets: DataFrame, chunk: int = 4096) -> DataFrame:
    """(a, b, overlap, similarity) between each target a and every member b sharing a show.

    The join runs on show_id, and a popular show is watched by a large share of
    members, so its viewers are sliced across tasks.
    """
    mine = r.join(targets.select("member_id").distinct(), "member_id", "left_semi").select(
        F.col("member_id").alias("a"), "show_id"
    )
    viewers = r.select(F.col("member_id").alias("b"), "show_id")
    co = sliced_join(mine, viewers, "show_id", chunk).groupBy("a", "b").agg(F.count(F.lit(1)).alias("overlap"))
    deg = degree_norms(r, "member_id")
    return (
        co.join(deg.select(F.col("member_id").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("member_id").alias("b"), F.col("degree").alias("db")), "b")
        .select("a", "b", "overlap", _cosine("overlap", "da", "db").alias("similarity"))
    )


def user_user_scores(
    r: DataFrame, targets: DataFrame, chunk: int = BLOCK_CELLS, best: int | None = None, workspace: Workspace | None = None
) -> DataFrame:
    """(member_id, show_id, score): summed similarity to the target of every viewer of the show.

    Two members are as similar as the products of the weights they give the same
    shows, divided by the square root of both members' total weights; a viewer
    counts by the weight they give the show. With ``best``, rows that cannot be
    among a target's first so many are left out.
    """
    return co_viewing_scores(r, targets, by_members, best=best, block_cells=chunk, workspace=workspace)


def bipartite_graph(r: DataFrame) -> DataFrame:
    """(member_id, show_id, member_degree, show_degree): one undirected edge per cell."""
    md = degree_norms(r, "member_id").select("member_id", F.col("degree").alias("member_degree"))
    sd = degree_norms(r, "show_id").select("show_id", F.col("degree").alias("show_degree"))
    return r.select("member_id", "show_id").join(md, "member_id").join(sd, "show_id").select(
        "member_id", "show_id", "member_degree", "show_degree"
    )


def pagerank_scores(
    r: DataFrame,
    targets: DataFrame,
    damping: float = 0.85,
    workspace: Workspace | None = None,
    block_shows: int = BLOCK_CELLS,
    best: int | None = None,
) -> DataFrame:
    """(member_id, show_id, score): personalized PageRank on the member-show graph,
    restarted at each target member and read at the shows.

    The walk leaves members and shows along their cells in proportion to the
    weights. It alternates members and shows, so the show scores of target u
    solve p = b_u + d^2 W p with b_u(s) = d (1 - d) * weight(u, s) / total(u) on u's
    own shows and W the step from show to show through one common viewer. Members
    are taken in blocks that watched about ``block_shows`` shows. With ``best``,
    rows that cannot be among a target's first so many are left out.
    """
    return co_viewing_scores(r, targets, by_walks(damping), best=best, block_cells=block_shows, workspace=workspace)


def rank_all_items(scores: DataFrame, targets: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(member_id, rank, show_id, score): the first ``k`` of the shows in ``items`` per target,
    by score descending (rounded for ties, missing score 0), then show_id.

    Shows without a score can only enter the first k as the lowest ids, so the
    unscored candidates are the catalogue's k smallest ids (at most k values,
    fetched to the driver) instead of the full targets x catalogue product.
    """
    scores = scores.join(items.select("show_id").distinct(), "show_id", "left_semi")
    smallest = [row[0] for row in items.select("show_id").distinct().orderBy("show_id").limit(k).collect()]
    t = targets.select("member_id").distinct()
    w = Window.partitionBy("member_id").orderBy(tie_round(F.col("score")).desc(), F.col("show_id").asc())
    scored = scores.join(t, "member_id", "left_semi").select("member_id", "show_id", "score")
    scored = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("rank")
    if smallest:
        # Where a filled-in show has a score, that counts; if it fell short of the first k, so does the 0.
        fill = t.select("member_id", F.explode(F.array(*[F.lit(x).cast("long") for x in smallest])).alias("show_id"))
        scored = scored.unionByName(fill.withColumn("score", F.lit(0.0))).groupBy("member_id", "show_id").agg(F.max("score").alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("member_id", F.col("rank").cast("int"), "show_id", "score")


def genre_shelves(scores: DataFrame, members: DataFrame, shows: DataFrame, k: int) -> DataFrame:
    """(member_id, genre, rank, show_id, title, score): each member's first ``k`` shows of every genre,
    by score descending (rounded for ties, missing score 0), then show_id.

    Shows without a score can only enter as the lowest ids of their genre, so
    each member's scores are filled up with those. That product has no more rows
    than the shelves themselves.
    """
    catalogue = shows.where("genre IS NOT NULL").select("show_id", "genre", "title")
    by_id = Window.partitionBy("genre").orderBy("show_id")
    lowest = catalogue.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k).select("show_id", "genre")
    fill = members.select("member_id").distinct().crossJoin(lowest).withColumn("score", F.lit(0.0))
    scored = scores.join(catalogue.select("show_id", "genre"), "show_id").select("member_id", "show_id", "genre", "score")
    shelf = Window.partitionBy("member_id", "genre").orderBy(tie_round(F.col("score")).desc(), "show_id")
    # Where a filled-in show has a score, that counts; if it fell short of the first k, so does the 0.
    best = scored.withColumn("place", F.row_number().over(shelf)).where(F.col("place") <= k).drop("place")
    candidates = best.unionByName(fill).groupBy("member_id", "genre", "show_id").agg(F.max("score").alias("score"))
    ranked = candidates.withColumn("rank", F.row_number().over(shelf)).where(F.col("rank") <= k)
    return ranked.join(catalogue.select("show_id", "title"), "show_id").select(
        "member_id", "genre", F.col("rank").cast("int"), "show_id", "title", "score"
    )


def attach_titles(ranked: DataFrame, shows: DataFrame) -> DataFrame:
    return ranked.join(shows.select("show_id", "title"), "show_id", "left").select(
        "member_id", "rank", "show_id", "title", "score"
    )


def precision_at_k(ranked: DataFrame, truth: DataFrame) -> DataFrame:
    """(member_id, k, hits, precision) for every rank k of ``ranked``.

    A member's ranking is at most k rows long, so a per-member window is bounded.
    """
    rel = truth.select("member_id", "show_id").distinct().withColumn("_rel", F.lit(1))
    w = Window.partitionBy("member_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    hits = ranked.join(rel, ["member_id", "show_id"], "left").withColumn(
        "hits", F.sum(F.coalesce("_rel", F.lit(0))).over(w).cast("long")
    )
    return hits.select(
        "member_id", F.col("rank").cast("int").alias("k"), "hits", (F.col("hits") / F.col("rank")).alias("precision")
    )


def mean_precision(curves: DataFrame) -> DataFrame:
    """(method, k, n_members, mean_precision) averaged over members."""
    return curves.groupBy("method", "k").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("precision").alias("mean_precision")
    )
