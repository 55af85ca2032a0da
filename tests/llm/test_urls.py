"""URL rules against a plain reading of each URL, and verdicts spread over made-up links."""

import numpy as np

from rollcall.llm.jobs import URL_RULES, url_verdicts
from rollcall.llm.urls import Rule, judge_urls, spread
from rollcall.sources.tables import read_table


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    tail = rest[len(host) :]
    return "".join(c.lower() if c.isascii() else c for c in host), tail.split("?")[0].split("#")[0]


def want(url):
    host, path = parts(url)
    fits = [r for r in URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def check(pages, judged):
    urls = {r["page_id"]: r["url"] for r in pages.select("page_id", "url").collect()}
    rows = judged.collect()
    assert len(rows) == pages.count()
    for r in rows:
        host, path, rule, verdict = want(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def test_tables(spark, tables):
    check(read_table(spark, tables, "pages"), url_verdicts(spark, tables))


def test_odd_urls(spark):
    urls = [None, "", "example.org/es/", "http://EXAMPLE.org", "x://a.example.org/es/1?q=/en/#/de/", "http://org/", "http://xorg/", "http://É.COM/de/?u=http://b.org/", "http://?a", "http://a.com#/fr/", "://a\nb.com/fr/\n"]
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    check(pages, judge_urls(pages, URL_RULES))
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_links_carry_trust_and_distrust(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [("good.test", link("friend.test")), ("friend.test", ""), ("bad.test", ""), ("fan.test", link("bad.test")), ("alone.test", "")]
    df = spark.createDataFrame([(i, f"http://{h}/", html) for i, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    got = {r["host"]: r["verdict"] for r in judge_urls(df, [Rule("allow", "good.test"), Rule("block", "bad.test")]).collect()}
    assert got == {"good.test": "allow", "friend.test": "allow", "bad.test": "block", "fan.test": "block", "alone.test": "allow"}


def test_siblings_of_a_blocked_host(spark):
    """Without links, a blocked host says nothing about its parent domain or the others below it."""
    hosts = ["bad.blogs.test", "a.blogs.test", "b.blogs.test", "blogs.test"]
    df = spark.createDataFrame([(i, f"http://{h}/", "") for i, h in enumerate(hosts)], "page_id long, url string, html string")
    assert [r["host"] for r in judge_urls(df, [Rule("block", "bad.blogs.test")]).filter("verdict = 'block'").collect()] == hosts[:1]


def test_long_chain(spark):
    """Distrust reaches every host of a chain of links that ends at a blocked one."""
    pages = [(i, f"http://h{i}.test/", f'<a href="http://h{i + 1}.test/">') for i in range(12)] + [(12, "http://h12.test/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["verdict"] for r in judge_urls(df, [Rule("block", "h12.test")]).collect()} == {"block"}


def test_spread_solves_the_equations(spark):
    """Trust and distrust against the linear equations of PageRank, on random links with and without cycles."""
    rng, n = np.random.default_rng(2), 7
    seeds = spark.createDataFrame([("0", 1.0, 0.0), ("6", 0.0, 1.0)], "host string, trust double, distrust double")
    for weight in (rng.random((n, n)), np.triu(rng.random((n, n)))):
        np.fill_diagonal(weight, 0)
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-9)
        links = spark.createDataFrame([(str(i), str(j), float(weight[i, j])) for i, j in np.argwhere(weight)], "source string, target string, weight double")
        got = np.zeros((n, 2))
        for r in spread(links, seeds).collect():
            got[int(r["host"])] = r["trust"], r["distrust"]
        want = [np.linalg.solve(np.eye(n) - 0.85 * way, 0.15 * np.eye(n)[at]) for way, at in ((weight.T, 0), (weight, 6))]
        assert np.allclose(got, np.stack(want, 1), rtol=1e-4, atol=1e-12)
