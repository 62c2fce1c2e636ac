"""Url rules and trust over links, on made-up pages."""

import pytest

from orrery.llm import urls
from orrery.llm.queries import URL_RULES
from orrery.runtime import Workspace


def judged(spark, pages):
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, verdict string"), rules).collect()}


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("http://a.org?u=http://b.net/es/", "a.org", "", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_rules(spark, url, host, path, rule, verdict):
    r = judged(spark, [(1, url, None, "x")])[1]
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_trust_and_distrust_follow_links(spark):
    link = lambda host: f'<a class=x href="http://{host}/p">x</a>'
    pages = [
        (1, "http://good.com/1", link("friend.org"), "x"),
        (2, "http://bad.net/es/1", "", "x"),
        (3, "http://shill.org/1", link("bad.net") * 3, "x"),
        (4, "http://friend.org/1", link("friend.org"), "x"),
        (5, "http://alone.org/1", None, "x"),
        (6, "http://bad.net/other", "", "x"),
        (7, "http://bad.net/es/2", "", "x"),
    ]
    found = judged(spark, pages)
    assert [found[i].verdict for i in range(1, 8)] == ["allow", "block", "block", "allow", "allow", "block", "block"]
    assert found[4].trust > 0 and found[3].distrust > 0
    assert judged(spark, []) == {}


def test_far_hosts_get_scores_beside_many_seeds(spark):
    seeds = spark.range(50_000).selectExpr("concat('h', id) as host", "1L as seed")
    edges = spark.createDataFrame([("h0", "a", 1), ("a", "b", 1), ("b", "c", 1), ("c", "d", 1)], "src string, dst string, n long")
    found = {r.host: r.score for r in urls._spread(seeds, edges, Workspace(spark)).where("host in ('a', 'b', 'c', 'd')").collect()}
    assert found == {h: pytest.approx(0.15 * 0.85**k / 50_000) for k, h in enumerate("abcd", 1)}
