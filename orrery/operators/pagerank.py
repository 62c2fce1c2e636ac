"""Personalized PageRank and the conductance sweep over its order.

PageRank solves p = (1 - d) e_seed + d A D^-1 p. Plain power iteration shrinks
the error by d = 0.85 per round. The iteration matrix is similar to the
symmetric d D^-1/2 A D^-1/2, whose eigenvalues lie in [-d, d], so the
Chebyshev semi-iterative method applies with no global reductions: it mixes
the last two iterates with fixed weights and shrinks the error by about
d / (1 + sqrt(1 - d^2)) = 0.56 per round, needing about a third of the rounds.

Many seeds run in one job: the state is (seed, vertex, current, previous), so a
round is one join with the arcs and one aggregation, whatever the seed count.
The arcs are stored by their source once and stay where they are: a round only
moves the state. The arcs of a vertex with very many are cut into slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.numeric import tie_round
from orrery.operators.graph import arcs
from orrery.operators.scan import positions, running_sums
from orrery.runtime import Workspace


def chebyshev_weights(damping: float, n: int) -> list[float]:
    """Weights omega_1..omega_n of the Chebyshev semi-iteration for spectral radius ``damping``."""
    rho2 = damping * damping
    weights = [1.0]
    if n > 1:
        weights.append(1.0 / (1.0 - rho2 / 2.0))
    while len(weights) < n:
        weights.append(1.0 / (1.0 - rho2 * weights[-1] / 4.0))
    return weights[:n]


def _transition_arcs(edges: DataFrame) -> DataFrame:
    """(src, dst, w, is_self): arcs weighted 1/deg(src), plus one self row per vertex."""
    a = arcs(edges)
    deg = a.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    moves = a.join(deg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"), F.lit(False).alias("is_self")
    )
    stays = deg.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("w"), F.lit(True).alias("is_self"))
    return moves.unionByName(stays)


# Arcs of one vertex that are read in one task.
SLICE_ARCS = 1_000_000


def _sliced(trans: DataFrame, chunk: int) -> tuple[DataFrame, DataFrame]:
    """The arcs with ``slice``, and (src, slices) of the vertices that have more than one."""
    hubs = trans.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("slices")).where("slices > 1")
    placed = trans.join(hubs, "src", "left").withColumn("slice", F.pmod(F.xxhash64("dst"), F.coalesce("slices", F.lit(1))).cast("int"))
    return placed.drop("slices"), hubs


def _place(hubs: DataFrame | None) -> list[str]:
    """What the arcs are stored by."""
    return ["src"] if hubs is None else ["src", "slice"]


def _step(state: DataFrame, trans: DataFrame, hubs: DataFrame | None, omega: float, damping: float) -> DataFrame:
    """One round; ``hubs`` is None when no vertex has more than one slice."""
    at = state.withColumnRenamed("v", "src")
    if hubs is not None:
        # At most one row for every SLICE_ARCS arcs.
        at = at.join(F.broadcast(hubs), "src", "left").withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")
    j = at.join(trans, _place(hubs))
    new = F.when(
        F.col("is_self"),
        (1.0 - omega) * F.col("prev")
        + F.when(F.col("dst") == F.col("seed"), F.lit(omega * (1.0 - damping))).otherwise(F.lit(0.0)),
    ).otherwise(F.lit(omega * damping) * F.col("w") * F.col("cur"))
    carry = F.when(F.col("is_self"), F.col("cur")).otherwise(F.lit(0.0))
    return j.groupBy("seed", F.col("dst").alias("v")).agg(F.sum(new).alias("cur"), F.sum(carry).alias("prev"))


# Scores below this are not waited for.
SMALLEST_SCORE = 1e-12


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tol: float | None = 1e-5,
    max_iter: int = 300,
    rounds_per_job: int = 12,
    workspace: Workspace | None = None,
    slice_arcs: int = SLICE_ARCS,
) -> DataFrame:
    """(seed, id, score) for every vertex reached from each seed.

    ``seeds`` has a column ``seed`` of vertex ids. Iteration stops when no score
    above SMALLEST_SCORE changes by ``tol`` of itself in a round (checked every
    ``rounds_per_job`` rounds), or after ``max_iter`` rounds; ``tol=None`` runs
    exactly ``max_iter`` rounds. A seed without edges keeps score 1.
    """
    spark = edges.sparkSession
    ws = workspace or Workspace(spark, "ppr")
    trans = ws.persist(_transition_arcs(edges), "ppr-arcs")
    has_edge = trans.where("is_self").select(F.col("src").alias("seed"))
    s = seeds.select(F.col("seed").cast("long")).distinct()
    lonely = s.join(has_edge, "seed", "left_anti").select(
        "seed", F.col("seed").alias("id"), F.lit(1.0).alias("score")
    )
    placed, hubs = _sliced(trans, slice_arcs)
    hubs = ws.persist(hubs, "ppr-hubs")
    hubs = hubs if hubs.limit(1).count() else None
    stored, table = ws.bucketed(placed, _place(hubs), "ppr-arcs-by-source")
    state = ws.persist(
        s.join(has_edge, "seed", "left_semi").select(
            "seed", F.col("seed").alias("v"), F.lit(1.0).alias("cur"), F.lit(0.0).alias("prev")
        ),
        "ppr-state",
    )
    weights = chebyshev_weights(damping, max_iter)
    done = 0
    while done < max_iter:
        nxt = state
        for _ in range(min(rounds_per_job, max_iter - done)):
            nxt = _step(nxt, stored, hubs, weights[done], damping)
            done += 1
        nxt = ws.persist(nxt, "ppr-state")
        ws.release(state)
        state = nxt
        if tol is not None:
            counted = state.where(F.greatest(F.abs("cur"), F.abs("prev")) > SMALLEST_SCORE)
            delta = counted.agg(F.max(F.abs(F.col("cur") - F.col("prev")) / F.greatest(F.abs("cur"), F.abs("prev")))).first()[0]
            if delta is None or delta < tol:
                break
    ws.forget(table)
    scores = state.select("seed", F.col("v").alias("id"), F.col("cur").alias("score"))
    return scores.unionByName(lonely)


def sweep_order(scores: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(rank, id, score): vertices by descending score (rounded for ties), then id.

    The rank is a distributed prefix count, so a component of any size is
    ranked without funnelling it through one task.
    """
    ranked = positions(
        scores.select("id", "score"),
        by=[],
        order=[tie_round(F.col("score")).desc(), F.col("id").asc()],
        name="rank",
        workspace=workspace,
    )
    return ranked.select("rank", "id", "score")


def conductance_sweep(
    order: DataFrame, degrees: DataFrame, edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """(rank, id, volume, cut, conductance) for every prefix of ``order``.

    An edge is inside prefix r once both ends are ranked <= r, so counting edges
    by the larger rank of their ends and running a prefix sum gives the inner
    edge count of every prefix in one pass; cut = volume - 2 * inner.
    """
    rk = order.select("id", "rank")
    inner = (
        edges.join(rk.select(F.col("id").alias("src"), F.col("rank").alias("rs")), "src")
        .join(rk.select(F.col("id").alias("dst"), F.col("rank").alias("rd")), "dst")
        .groupBy(F.greatest("rs", "rd").alias("rank"))
        .agg(F.count(F.lit(1)).alias("closing"))
    )
    t = order.select("rank", "id").join(degrees, "id").join(inner, "rank", "left").select(
        "rank", "id", "degree", F.coalesce("closing", F.lit(0)).cast("long").alias("closing")
    )
    run = running_sums(
        t, by=[], order=[F.col("rank")], sums={"volume": F.col("degree"), "inner": F.col("closing")},
        workspace=workspace,
    )
    cut = F.col("volume") - 2 * F.col("inner")
    return run.select(
        "rank", "id", "volume", cut.alias("cut"), F.try_divide(cut.cast("double"), F.col("volume")).alias("conductance")
    )


def local_community(sweep: DataFrame) -> DataFrame:
    """(id, conductance): the proper prefix of the sweep with the smallest
    cut / min(volume, total - volume), lowest rank on ties. A single-vertex
    sweep returns that vertex with null conductance.
    """
    totals = sweep.agg(F.max("rank").alias("n"), F.max("volume").alias("total")).first()
    n, total = totals["n"], totals["total"]
    if n is None:
        return sweep.select("id", F.lit(None).cast("double").alias("conductance")).limit(0)
    if n == 1:
        return sweep.select("id", F.lit(None).cast("double").alias("conductance"))
    score = F.col("cut") / F.least(F.col("volume"), F.lit(total) - F.col("volume"))
    best = (
        sweep.where(F.col("rank") < n)
        .select(F.struct(tie_round(score).alias("s"), F.col("rank").alias("r"), score.alias("raw")).alias("b"))
        .agg(F.min("b").alias("b"))
        .first()["b"]
    )
    return sweep.where(F.col("rank") <= best["r"]).select("id", F.lit(best["raw"]).alias("conductance"))
