"""Allow and block decisions for page urls: rules first, then trust spread over the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.runtime import Workspace

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
#: Largest change of any host's score, relative to it, at which scores count as settled.
TOLERANCE = 1e-4
#: A host is blocked when this share of the trust and distrust that reaches it is distrust.
BLOCK_SHARE = 0.5


def host_of(url: str) -> Column:
    """What stands between the first :// and the next /, ?, # or the end, A-Z in lower case; empty if there is no ://."""
    return F.translate(F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to the next ?, # or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): for each host, the rules of its domain and of those above, longest first."""
    known = rules.select(F.lower("host").alias("suffix"), F.col("path").alias("rule_path"), "verdict")
    found = hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("suffix")).join(known, "suffix")
    rule = F.concat("suffix", "rule_path")
    return found.groupBy("host").agg(
        F.sort_array(
            F.collect_set(F.struct(F.length(rule).alias("length"), rule.alias("rule"), F.col("rule_path").alias("path"), "verdict")), asc=False
        ).alias("rules")
    )


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, n): links between different hosts, from the absolute addresses in each page's anchors."""
    target = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\s\"'>]+)"
    links = pages.where(F.col("html").rlike(target)).select(
        host_of("url").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(target), F.lit(1))).alias("dst")
    )
    return (
        links.select("src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
        .where("src <> dst and src <> ''")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _spread(seeds: DataFrame, edges: DataFrame, ws: Workspace) -> DataFrame:
    """Personalised PageRank from ``seeds`` (host, seed) over ``edges`` (src, dst, n): (host, score).

    Rounds go on until no host's score moves by more than TOLERANCE of itself. A
    host reached for the first time has moved, so every host that links lead to
    gets its score, however far it is and however many seeds there are.
    """
    out = edges.groupBy("src").agg(F.sum("n").alias("total"))
    shares = ws.persist(edges.join(out, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")), "shares")
    total = seeds.agg(F.sum("seed")).first()[0] or 1.0
    start = ws.persist(seeds.select("host", (F.col("seed") / total).alias("seed")), "seeds")
    state = start.select("host", F.col("seed").alias("score"))
    if shares.limit(1).count() == 0:
        return state
    while True:
        moved = state.join(shares, state.host == shares.src).select(F.col("dst").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("x"))
        given = start.select("host", ((1 - DAMPING) * F.col("seed")).alias("x"))
        before = state.select("host", F.lit(0.0).alias("x"), F.col("score").alias("old"))
        after = moved.unionByName(given).withColumn("old", F.lit(0.0)).unionByName(before)
        new = ws.persist(after.groupBy("host").agg(F.sum("x").alias("score"), F.sum("old").alias("old")), "scores")
        change = new.where("score > 0").agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0
        state = new.select("host", "score")
        if change <= TOLERANCE:
            return state


def judge_urls(pages: DataFrame, rules: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page.

    ``rules`` has host, path and verdict ("allow" or "block"). A rule fits its
    host and all subdomains when the url's path starts with the rule's; the
    longest fitting rule decides, and between equally long ones the last in
    alphabetical order. Where none fits, the host decides. Hosts whose pages are
    mostly allowed by rules seed trust, which follows links forward: trusted
    sites link to good ones. Hosts mostly blocked seed distrust, which follows
    links backward: who links to bad sites is suspect. A host is blocked when
    BLOCK_SHARE or more of what reaches it is distrust, and allowed when nothing
    does. Urls that are null or hold no :// have an empty host and path, fit no
    rule and are allowed. Repeated rows stay; columns beyond page_id, url and
    html are ignored.
    """
    ws = workspace or Workspace(pages.sparkSession, "urls")
    located = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    counted = ws.persist(located.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "hosts")
    by_host = ws.persist(rules_by_host(counted, rules), "rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = located.join(by_host, "host", "left").select(
        "page_id", "host", "path", F.when(F.size(fitting) > 0, F.element_at(fitting, 1)).alias("fit")
    )
    tally = ruled.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("fit.verdict") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("blocked"),
    )
    tally = ws.persist(tally, "tally")
    edges = ws.persist(host_links(pages), "links")
    trust = _spread(tally.where("2 * allowed > pages").select("host", F.col("allowed").alias("seed")), edges, ws)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = _spread(tally.where("2 * blocked > pages").select("host", F.col("blocked").alias("seed")), back, ws)
    scores = (
        tally.select("host")
        .join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("score", "distrust"), "host", "left")
        .na.fill(0.0, ["trust", "distrust"])
    )
    scores = ws.persist(scores, "host-scores")
    bad = (F.col("distrust") > 0) & (F.col("distrust") >= BLOCK_SHARE * (F.col("trust") + F.col("distrust")))
    return ruled.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "trust",
        "distrust",
    )
