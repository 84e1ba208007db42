import random

from cardlens.llm import url_filter
from cardlens.llm.queries import URL_RULES


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    slash = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:slash]), rest[slash:end] if slash < end else ""


def plain_rule(host, path):
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_and_parts(spark):
    rng = random.Random(3)
    urls = [None, "", "no scheme", "http://", "http://x.com", "http://COM/", "https://a.example.com/en/1#x", "http://www.example.com/en/", "http://b.net/fr/?q=a://b/es/", "x\n://N.net/es/\n"]
    urls += ["".join(rng.choice(["http://", "a.", "example.com", "net", "/en/", "/es/", "?", "#", "WWW."]) for _ in range(5)) for _ in range(300)]
    pages = spark.createDataFrame([(k, u, "", "x") for k, u in enumerate(urls)], "page_id long, url string, html string, verdict string")
    links = spark.createDataFrame([], "source string, target string")
    for row in url_filter.judge(pages, URL_RULES, links).collect():
        host, path = plain_parts(urls[row["id"]])
        rule = plain_rule(host, path)
        assert (row["host"], row["path"]) == (host, path), urls[row["id"]]
        assert row["rule"] == (rule and rule.host + rule.path)
        assert row["verdict"] == (rule.action if rule else "allow")


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    page = lambda k, url, html="": (k, url, html)
    canonical = '<link rel="canonical" href="http://bad.org/x">'
    pages = [page(1, "http://a.org/1"), page(2, "http://b.org/2", canonical), page(3, "http://good.org/3"), page(4, "http://c.org/4#part"), page(5, "http://d.org/5"), page(6, None), page(6, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    redirects = [("http://a.org/1", "http://hop.org/"), ("http://hop.org/", "http://bad.org/y"), ("http://c.org/4", "http://bad.org/z"), ("http://c.org/4", "http://good.org/3"), (None, "http://bad.org/q")]
    links = spark.createDataFrame(redirects, "source string, target string").unionByName(url_filter.declared_links(frame))
    rules = [url_filter.Rule("block", "bad.org"), url_filter.Rule("allow", "good.org")]
    got = {r["id"]: r["verdict"] for r in url_filter.judge(frame, rules, links).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_relative_links_and_host_case_join_aliases(spark):
    pages = [
        (1, "http://a.org/en/1", '<link rel="canonical" href="/x">'), (2, "HTTP://A.org/x", '<link rel="canonical" href="//BAD.org/y">'),
        (3, "http://b.org/d/3", '<meta http-equiv="refresh" content="0; url=../4">'), (4, "http://b.org/4", '<link rel=canonical href=http://Bad.org/y>'),
        (5, "http://a.org/X", '<link rel="canonical" href="mailto:x">'), (6, "http://c.org/", '<link rel="canonical" href="//[x">'),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = url_filter.judge(frame, [url_filter.Rule("block", "bad.org")], url_filter.declared_links(frame)).collect()
    assert {r["id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_links_as_written_in_html(spark):
    """An ampersand in an address is written as an entity; one common address is judged like any other."""
    pages = [(1, "http://a.org/1", '<link rel="canonical" href="http://bad.org/?a=1&amp;b=2">'), (2, None, None)] + [(k, "http://a.org/1", "") for k in range(3, 60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    links = url_filter.declared_links(frame)
    assert [tuple(r) for r in links.collect()] == [("http://a.org/1", "http://bad.org/?a=1&b=2")]
    got = {r["id"]: r["verdict"] for r in url_filter.judge(frame, [url_filter.Rule("block", "bad.org")], links).collect()}
    assert got == {k: "allow" if k == 2 else "block" for k, *_ in pages}
    assert url_filter.judge(frame.limit(0), [], links.limit(0)).count() == 0
