"""Graph-mining jobs over the friendship graph.

The graph's vertices are all members plus every edge endpoint (friend ids
without a member row included); edges are the undirected simple friendships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import graph as g
from orrery.operators import pagerank as pr
from orrery.plans.common import staged, tables, write_result
from orrery.runtime import Workspace

# Member whose neighbourhood the local-community jobs study by default.
DEFAULT_SEED = 3000000000


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the friendship graph: members plus endpoints, undirected simple edges."""
    f, members = tables(spark, data_dir, "friendships", "members")
    edges = staged(spark, g.simple_graph_edges(f.select("user_id", "friend_id")), "edges")
    vertices = staged(spark, g.graph_vertices(edges, members.select("member_id")), "vertices")
    return vertices, edges


def member_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct friends of every vertex, 0 for members without friendships."""
    vertices, edges = load_graph(spark, data_dir)
    return g.degrees(vertices, edges)


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: vertex count, edge count and edges per vertex of the friendship graph."""
    vertices, edges = load_graph(spark, data_dir)
    return g.density(vertices, edges)


def induced_subgraph(spark: SparkSession, data_dir: str, country: str = "JP") -> DataFrame:
    """Friendships among the members of one country."""
    f, members = tables(spark, data_dir, "friendships", "members")
    ids = members.where(F.col("country") == F.lit(country)).select(F.col("member_id").alias("id"))
    return g.induced_subgraph(g.simple_graph_edges(f.select("user_id", "friend_id")), ids)


def _peel(spark: SparkSession, data_dir: str, epsilon: float) -> g.PeelingResult:
    vertices, edges = load_graph(spark, data_dir)
    return g.densest_subgraph(vertices, edges, epsilon, Workspace(spark, "peel"))


def densest_subgraph(spark: SparkSession, data_dir: str, epsilon: float = 0.1) -> DataFrame:
    """Members of the densest graph met while peeling low-degree vertices, with its density."""
    res = _peel(spark, data_dir, epsilon)
    return res.vertices.select("id", F.lit(res.density).cast("double").alias("density"))


def peeling_trace(spark: SparkSession, data_dir: str, epsilon: float = 0.1) -> DataFrame:
    """One row per peeling round: the graph's size and density at its start."""
    res = _peel(spark, data_dir, epsilon)
    rows = [(r, nv, ne, d, r == res.best_round) for r, nv, ne, d in res.trace]
    schema = "round int, n_vertices bigint, n_edges bigint, density double, is_best boolean"
    return spark.createDataFrame(rows, schema)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex labelled with the smallest id of its connected component."""
    vertices, edges = load_graph(spark, data_dir)
    return g.connected_components(vertices, edges, Workspace(spark, "components"))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge count of every connected component."""
    vertices, edges = load_graph(spark, data_dir)
    comps = g.connected_components(vertices, edges, Workspace(spark, "components"))
    return g.component_sizes(comps, edges)


def _component(spark: SparkSession, data_dir: str, seed: int, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the seed's connected component.

    The graph's vertices are the members and the edge endpoints, so a seed that
    is neither has no component (both tables come back empty).
    """
    f, members = tables(spark, data_dir, "friendships", "members")
    edges = ws.persist(g.simple_graph_edges(f.select("user_id", "friend_id")), "edges")
    comp = g.reachable_from(edges, seed, ws)
    if comp.limit(2).count() == 1 and members.where(F.col("member_id") == F.lit(seed)).limit(1).count() == 0:
        comp = comp.limit(0)
    comp_edges = ws.persist(edges.join(comp.select(F.col("id").alias("src")), "src", "left_semi"), "component-edges")
    return comp, comp_edges


def seed_component(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Edges of the connected component that contains ``seed``."""
    _, comp_edges = _component(spark, data_dir, seed, Workspace(spark, "seed-component"))
    return comp_edges.select("src", "dst")


def _seed_scores(spark: SparkSession, data_dir: str, seed: int, damping: float, ws: Workspace):
    comp, comp_edges = _component(spark, data_dir, seed, ws)
    seeds = spark.range(1).select(F.lit(seed).cast("long").alias("seed"))
    scores = pr.personalized_pagerank(comp_edges, seeds, damping=damping, workspace=ws)
    full = comp.join(scores.select("id", "score"), "id", "left").select(
        "id", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    return comp, comp_edges, ws.persist(full, "ppr-scores")


def personalized_pagerank(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, damping: float = 0.85) -> DataFrame:
    """PageRank restarted at ``seed`` for every vertex of the seed's component."""
    _, _, scores = _seed_scores(spark, data_dir, seed, damping, Workspace(spark, "ppr"))
    return scores


def sweep_order(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, damping: float = 0.85) -> DataFrame:
    """The seed component's vertices ranked by PageRank score, highest first, ties by id."""
    ws = Workspace(spark, "sweep")
    _, _, scores = _seed_scores(spark, data_dir, seed, damping, ws)
    return pr.sweep_order(scores, ws)


def _sweep(spark: SparkSession, data_dir: str, seed: int, damping: float, ws: Workspace) -> DataFrame:
    comp, comp_edges, scores = _seed_scores(spark, data_dir, seed, damping, ws)
    order = ws.persist(pr.sweep_order(scores, ws), "sweep-order")
    deg = g.degrees(comp, comp_edges)
    return ws.persist(pr.conductance_sweep(order, deg, comp_edges, ws), "sweep")


def conductance_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, damping: float = 0.85) -> DataFrame:
    """Volume, cut and conductance of every prefix of the seed's PageRank order."""
    return _sweep(spark, data_dir, seed, damping, Workspace(spark, "sweep"))


def local_community(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, damping: float = 0.85, out_dir: str | None = None
) -> DataFrame:
    """Best-conductance prefix of the seed's PageRank sweep, written as the community table."""
    sweep = _sweep(spark, data_dir, seed, damping, Workspace(spark, "community"))
    return write_result(spark, pr.local_community(sweep), out_dir, "local_community", "community")


# Expected-result SQL (DuckDB, raw tables as views under their names) stating what
# each deterministic graph job returns; the tests compare the jobs with it.

GRAPH_CTE = """
e AS (
    SELECT DISTINCT least(user_id, friend_id) AS src, greatest(user_id, friend_id) AS dst
    FROM friendships
    WHERE friend_id IS NOT NULL AND user_id <> friend_id
),
a AS (SELECT src, dst FROM e UNION ALL SELECT dst AS src, src AS dst FROM e),
v AS (SELECT member_id AS id FROM members UNION SELECT src FROM e UNION SELECT dst FROM e)
"""

# A label only travels to larger ids: the smallest id of a component still
# reaches every vertex of it, and far fewer (vertex, label) rows are produced.
COMPONENT_LABELS_CTE = """
lab(id, comp) AS (
    SELECT id, id FROM v
    UNION
    SELECT a.dst, lab.comp FROM lab JOIN a ON a.src = lab.id WHERE lab.comp < a.dst
),
cc AS (SELECT id, min(comp) AS component FROM lab GROUP BY id)
"""

MEMBER_DEGREES_SQL = f"""
WITH {GRAPH_CTE}
SELECT v.id, coalesce(d.degree, 0) AS degree
FROM v LEFT JOIN (SELECT src AS id, count(*) AS degree FROM a GROUP BY src) d ON d.id = v.id
"""

GRAPH_DENSITY_SQL = f"""
WITH {GRAPH_CTE},
n AS (SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM e) AS n_edges)
SELECT n_vertices, n_edges,
       CASE WHEN n_vertices > 0 THEN CAST(n_edges AS DOUBLE) / n_vertices ELSE 0.0 END AS density
FROM n
"""

INDUCED_SUBGRAPH_SQL = f"""
WITH {GRAPH_CTE}, jp AS (SELECT member_id FROM members WHERE country = 'JP')
SELECT src, dst FROM e
WHERE src IN (SELECT member_id FROM jp) AND dst IN (SELECT member_id FROM jp)
"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {GRAPH_CTE}, {COMPONENT_LABELS_CTE} SELECT id, component FROM cc"

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {COMPONENT_LABELS_CTE},
nv AS (SELECT component, count(*) AS n_vertices FROM cc GROUP BY component),
ne AS (SELECT cc.component, count(*) AS n_edges FROM e JOIN cc ON cc.id = e.src GROUP BY cc.component)
SELECT nv.component, nv.n_vertices, coalesce(ne.n_edges, 0) AS n_edges
FROM nv LEFT JOIN ne ON ne.component = nv.component
"""

SEED_COMPONENT_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
reach(id) AS (
    SELECT CAST({DEFAULT_SEED} AS BIGINT)
    UNION
    SELECT a.dst FROM reach JOIN a ON a.src = reach.id
)
SELECT src, dst FROM e WHERE src IN (SELECT id FROM reach)
"""


def peeling_sql(epsilon: float = 0.1, rounds: int = 60) -> tuple[str, str]:
    """(densest-subgraph SQL, peeling-trace SQL) with the peeling rounds unrolled.

    Round k keeps the vertices of H_k whose degree in H_k is strictly above
    2(1 + epsilon) |E_k| / |V_k|; ``rounds`` must exceed the rounds the graph needs.
    """
    factor = f"(2.0 * (1.0 + {epsilon!r}))"
    ctes = [GRAPH_CTE, "h1 AS MATERIALIZED (SELECT id FROM v)"]
    sizes = []
    for k in range(1, rounds + 1):
        ctes.append(
            f"e{k} AS MATERIALIZED (SELECT src, dst FROM e WHERE src IN (SELECT id FROM h{k}) "
            f"AND dst IN (SELECT id FROM h{k}))"
        )
        ctes.append(
            f"s{k} AS MATERIALIZED (SELECT {k} AS round, (SELECT count(*) FROM h{k}) AS nv, "
            f"(SELECT count(*) FROM e{k}) AS ne)"
        )
        ctes.append(
            f"h{k + 1} AS MATERIALIZED (SELECT h.id FROM h{k} h CROSS JOIN s{k} "
            f"LEFT JOIN (SELECT id, count(*) AS d FROM (SELECT src AS id FROM e{k} UNION ALL "
            f"SELECT dst FROM e{k}) GROUP BY id) g ON g.id = h.id "
            f"WHERE s{k}.nv > 0 AND coalesce(g.d, 0) > {factor} * (CAST(s{k}.ne AS DOUBLE) / s{k}.nv))"
        )
        sizes.append(f"SELECT * FROM s{k}")
    ctes.append("t AS (" + " UNION ALL ".join(sizes) + ")")
    ctes.append(
        "tr AS (SELECT round, nv, ne, CAST(ne AS DOUBLE) / nv AS density, "
        "row_number() OVER (ORDER BY CAST(ne AS DOUBLE) / nv DESC, round) = 1 AS is_best FROM t WHERE nv > 0)"
    )
    members = " UNION ALL ".join(f"SELECT {k} AS round, id FROM h{k}" for k in range(1, rounds + 1))
    ctes.append(f"hv AS ({members})")
    head = "WITH " + ",\n".join(ctes)
    densest = head + "\nSELECT hv.id, tr.density FROM hv JOIN tr ON tr.round = hv.round AND tr.is_best"
    trace = head + (
        "\nSELECT CAST(round AS INTEGER) AS round, nv AS n_vertices, ne AS n_edges, density, is_best FROM tr"
    )
    return densest, trace


DENSEST_SUBGRAPH_SQL, PEELING_TRACE_SQL = peeling_sql()
