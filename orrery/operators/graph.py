"""Undirected graphs as two DataFrames: ``vertices(id)`` and ``edges(src, dst)`` with src < dst.

Iterative algorithms (peeling, components, breadth-first search) keep each
round's graph in a :class:`~orrery.runtime.Workspace`, so the plan of a round
never contains the earlier rounds and only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.runtime import Workspace
from orrery.sources.quarantine import reason_column, split_by_reason


def friendship_rejects_reason() -> F.Column:
    return reason_column(
        [
            (F.col("friend_id").isNull(), "null_friend"),
            (F.col("user_id") == F.col("friend_id"), "self_loop"),
        ]
    )


def split_friendships(friendships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that form an edge, rejected rows with ``reason``)."""
    return split_by_reason(friendships, friendship_rejects_reason())


def simple_graph_edges(friendships: DataFrame) -> DataFrame:
    """Undirected simple graph of a (user_id, friend_id) export: src < dst, each pair once.

    Both directions, repeats and rows differing only in other columns collapse;
    null ends and self-loops form no edge.
    """
    ok = friendships.where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id")))
    return ok.select(
        F.least("user_id", "friend_id").alias("src"), F.greatest("user_id", "friend_id").alias("dst")
    ).distinct()


def arcs(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, as (src, dst)."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def graph_vertices(edges: DataFrame, extra_ids: DataFrame | None = None) -> DataFrame:
    """Every edge endpoint plus ``extra_ids`` (a one-column DataFrame of ids), each once."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if extra_ids is not None:
        ends = ends.unionByName(extra_ids.select(F.col(extra_ids.columns[0]).alias("id")))
    return ends.distinct()


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, degree) for every vertex, 0 for vertices without edges."""
    deg = arcs(edges).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return vertices.join(deg, "id", "left").select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def density(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: n_vertices, n_edges and edges per vertex (0 for an empty graph).

    Both counts come from one aggregate over the tagged union of the two tables.
    """
    tagged = vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("n_vertices"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("n_edges"),
    )
    return counts.select(
        "n_vertices",
        "n_edges",
        F.when(F.col("n_vertices") > 0, F.col("n_edges") / F.col("n_vertices")).otherwise(F.lit(0.0)).alias("density"),
    )


def induced_subgraph(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges with both ends in ``ids`` (a DataFrame with column ``id``)."""
    keep = ids.select("id").distinct()
    return (
        edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )


@dataclass
class PeelingResult:
    vertices: DataFrame
    density: float
    trace: list[tuple[int, int, int, float]]
    best_round: int


def densest_subgraph(
    vertices: DataFrame, edges: DataFrame, epsilon: float = 0.1, workspace: Workspace | None = None
) -> PeelingResult:
    """Densest subgraph by repeated peeling, a 2(1 + epsilon) approximation.

    Each round keeps the vertices whose degree inside the current graph is
    strictly greater than 2(1 + epsilon) times its density (edges / vertices),
    until no vertex is left. The first graph with the largest density wins.
    Every round removes at least an epsilon / (1 + epsilon) share of the
    vertices, so there are O(log n / epsilon) rounds.
    """
    if epsilon < 0:
        raise ValueError("epsilon must be >= 0, or peeling may never stop")
    spark = vertices.sparkSession
    ws = workspace or Workspace(spark, "peel")
    v = ws.persist(vertices.select("id").distinct(), "peel-v")
    e = ws.persist(edges.select("src", "dst"), "peel-e")
    trace: list[tuple[int, int, int, float]] = []
    best_v, best_density, best_round = None, -1.0, 0
    rnd = 0
    while True:
        n_v = v.count()
        if n_v == 0:
            break
        n_e = e.count()
        rnd += 1
        dens = n_e / n_v
        trace.append((rnd, n_v, n_e, dens))
        if dens > best_density:
            if best_v is not None:
                ws.release(best_v)
            best_v, best_density, best_round = v, dens, rnd
        threshold = 2.0 * (1.0 + epsilon) * dens
        deg = degrees(v, e)
        kept = ws.persist(deg.where(F.col("degree") > F.lit(threshold)).select("id"), "peel-v")
        kept_e = ws.persist(induced_subgraph(e, kept), "peel-e")
        if v is not best_v:
            ws.release(v)
        ws.release(e)
        v, e = kept, kept_e
    ws.release(e)
    if best_v is None:
        best_v, best_density = vertices.select("id").limit(0), 0.0
    return PeelingResult(best_v, best_density, trace, best_round)


def connected_components(vertices: DataFrame, edges: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(id, component): each vertex labelled with the smallest id of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the edge set is a forest of stars centred on each component's
    minimum, which takes O(log^2 n) rounds. Each round's edges are persisted.
    """
    spark = vertices.sparkSession
    ws = workspace or Workspace(spark, "components")
    # Parent links (child, parent) with parent < child: the undirected edges oriented downwards.
    links = ws.persist(edges.select(F.col("dst").alias("child"), F.col("src").alias("parent")), "cc")
    while True:
        # Large star: every vertex u links its larger neighbours to the minimum of u and its neighbours.
        both = links.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
            links.select(F.col("parent").alias("u"), F.col("child").alias("v"))
        )
        m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(m, "u").select(
            F.col("v").alias("child"), F.col("m").alias("parent")
        ).distinct()
        # Small star: every vertex links itself and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = (
            large.join(m2, "child")
            .select(F.col("parent").alias("child"), F.col("m").alias("parent"))
            .where(F.col("child") != F.col("parent"))
            .unionByName(m2.select("child", F.col("m").alias("parent")))
            .distinct()
        )
        nxt = ws.persist(small, "cc")
        ws.release(links)
        links = nxt
        # Converged when it is a star forest: one parent per child and no parent is a child.
        marks = links.select(F.col("child").alias("x"), F.lit(1).alias("c"), F.lit(0).alias("p")).unionByName(
            links.select(F.col("parent").alias("x"), F.lit(0).alias("c"), F.lit(1).alias("p"))
        )
        bad = (
            marks.groupBy("x")
            .agg(F.sum("c").alias("c"), F.max("p").alias("p"))
            .where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
            .limit(1)
            .count()
        )
        if bad == 0:
            break
    labels = links.select(F.col("child").alias("id"), F.col("parent").alias("component"))
    return vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_sizes(components: DataFrame, edges: DataFrame) -> DataFrame:
    """(component, n_vertices, n_edges) for every component, isolated vertices included."""
    n_v = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    n_e = (
        edges.join(components.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return n_v.join(n_e, "component", "left").select(
        "component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")
    )


#: Hops that a breadth-first search goes before it is cheaper to contract the whole graph.
SEARCH_HOPS = 12


def reachable_from(edges: DataFrame, seed: int, workspace: Workspace | None = None, max_hops: int = SEARCH_HOPS) -> DataFrame:
    """(id) of every vertex connected to ``seed``, by breadth-first search.

    Social graphs are few hops wide. Where the search has not ended after
    ``max_hops``, the component comes from :func:`connected_components` instead,
    whose rounds grow with the logarithm of the graph and not with its width.

    The visited set is one append-only table partitioned by hop: round k joins
    the hop-k partition (the frontier) to the arcs, drops vertices already
    seen and appends the rest as hop k + 1, so each round writes once and
    reads only its frontier and the ids seen so far. The seed itself is
    included even when it has no edge.
    """
    spark = edges.sparkSession
    ws = workspace or Workspace(spark, "bfs")
    a = arcs(edges)
    path = ws.new_path("bfs-seen")
    spark.range(1).select(F.lit(seed).cast("long").alias("id"), F.lit(0).alias("hop")).write.partitionBy(
        "hop"
    ).parquet(path)
    hop = 0
    while True:
        seen = spark.read.parquet(path)
        frontier = seen.where(F.col("hop") == hop).select("id")
        reached = (
            frontier.join(a, frontier.id == a.src)
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(seen.select("id"), "id", "left_anti")
        )
        reached.withColumn("hop", F.lit(hop + 1)).write.mode("append").partitionBy("hop").parquet(path)
        hop += 1
        if spark.read.parquet(path).where(F.col("hop") == hop).limit(1).count() == 0:
            break
        if hop >= max_hops:
            ends = a.select(F.col("src").alias("id")).distinct()
            labels = ws.persist(connected_components(ends, edges, ws), "labels")
            own = labels.where(F.col("id") == seed).select("component")
            return labels.join(F.broadcast(own), "component", "left_semi").select("id")
    return spark.read.parquet(path).select("id")
