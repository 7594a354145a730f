import random
import re

import pytest

from skyledger.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "", "allow"), ("b.net", "/es/x", "allow"), ("net", "/es/xyz", "block"), ("org", None, "block"), ("org", "", "allow"),
         (None, "/", "block"), ("com", "/", None)]


def judged(url, rules):
    """Every rule tried on the address."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    host, path = (lower(found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p or ""), len(h), lower(h) + (p or ""), v) for h, p, v in rules if h is not None and v
            and (host == lower(h) or host.endswith("." + lower(h))) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_equals_trying_every_rule(spark, rules):
    r = random.Random(5)
    hosts = ["com", "example.com", "www.example.com", "EXAMPLE.com", "notexample.com", "a.b.net", "b.net", "net", "org", "é.org", "com.", ".com", "", "x"]
    urls = [f"http://{r.choice(hosts)}{r.choice(['', '/', '/en', '/en/', '/en/1', '/es/xyz', '/es/x', '/es/?q', '?a=/en/', '#://net/es/'])}" for _ in range(600)]
    urls += [None, "", "no address", "http:/com/", "://com/", "http://com/" + "x" * 50_000] + ["http://www.example.com/en/hot"] * 900
    rows = [(i % 700 or None, u, "host", 1, "rule") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, size int, rule string")
    got = judge_urls(pages, rules).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *judged(u, RULES))) for i, u, *_ in rows)


def test_a_rule_that_spans_many_ranges(spark):
    """The rule sorts before all of its pages, so most tasks see only the pages."""
    pages = spark.range(20_000).selectExpr("id page_id", "concat('https://w', id, '.site.com/a/', id) url")
    rules = spark.createDataFrame([("com", "/a/", "block"), ("w77.site.com", "/", "allow")], "host string, path string, verdict string")
    got = {(r.rule, r.verdict): r["count"] for r in judge_urls(pages, rules).groupBy("rule", "verdict").count().collect()}
    assert got == {("com/a/", "block"): 19_999, ("w77.site.com/", "allow"): 1}


def test_no_pages_and_no_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://com/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()] == [(1, "com", "/", None, "block")]
