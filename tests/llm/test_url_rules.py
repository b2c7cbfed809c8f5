"""URL rules against a plain reading of them.  All URLs and rules are made up."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("xxhash")

from chronostar.llm import url_rules as U


def plain(url, rules):
    rest = (url or "").partition("://")[2]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c in U.LETTERS else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


URLS = [None, "", "no scheme.com/en/", "http://", "://com/", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/a b\n/c", "https://a.b.c.example.com/en/",
        "http://notexample.com/en/", "http://example.com?x=/en/", "http://example.com#/en/", "https://x.net/es/", "https://x.net/ES/", "http://a://net/fr/", "http://É.net/fr/é", "http://com./",
        "http://" + "a." * 50_000 + "com/x", "http://com/" + "y" * 100_000, "http://com:80/", "http://..com/", "http://com/", "http://com/"]


def judge(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    files = U.write_rules(spark.createDataFrame(rules, "host string, path string, verdict string"))
    return {r.page_id: tuple(r)[1:] for r in U.judge_urls(pages, files).collect()}


def test_crawl_rules(spark):
    found = judge(spark, URLS, U.CRAWL_RULES)
    assert found == {i: plain(u, U.CRAWL_RULES) for i, u in enumerate(URLS)}


def test_many_rules_in_several_files(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choices(["a", "bb", "ç", "com", "x-1"], k=rng.randint(1, 4)))
    path = lambda: "".join(rng.choices(["/", "a", "é", "b/"], k=rng.randint(0, 5)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(900))}.values())
    urls = [f"http://{host()}/{path()}" for _ in range(600)]
    doubled = rules + rules[:50] + [(None, "/", "block"), ("com", None, "unknown")]
    assert judge(spark, urls, doubled) == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_stored_texts_settle_equal_digests(spark, monkeypatch):
    monkeypatch.setattr(U.xxhash, "xxh64_intdigest", lambda key, seed: 7)
    files = U.write_rules(spark.createDataFrame([("com", "/", "block"), ("net", "/", "allow")], "host string, path string, verdict string"))
    lookup = U.Lookup(files)
    for part in lookup.parts:
        assert (part[0][1:] >= part[0][:-1]).all()
    same = [(U.np.full(len(p[0]), 7), *p[1:]) for p in lookup.parts]
    lookup.parts = same
    texts = U.pa.array(["com\t/", "net\t/", "org\t/", "com"], U.pa.large_string())
    assert lookup.marks(texts)[0].tolist() == ["-", "+", "", "."]


def test_without_rules_or_pages(spark):
    assert judge(spark, URLS[:3], []) == {i: (*plain(u, [])[:2], None, "allow") for i, u in enumerate(URLS[:3])}
    assert judge(spark, [], U.CRAWL_RULES) == {}


def test_a_rule_given_both_ways_blocks(spark):
    assert judge(spark, ["http://COM/"], [("Com", "/", "allow"), ("com", "/", "block")])[0] == ("com", "/", "com/", "block")
