import re

import pytest

from tessera.llm.url_rules import UrlRule, host_rule, judge_urls, rule_regex, rule_tokens

RULES = [host_rule("net", "/", "block"), host_rule("example.net", "/en/", "allow"), host_rule("example.com", "/de/", "block"),
         host_rule("org", "/fr/", "allow")]


def brute_force(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in RULES:
        site, _, rest = rule.name.partition("/")
        if ("." + host).endswith("." + site) and path.startswith("/" + rest):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.name), default=None)
    unwanted = re.search(r"(^|[^a-zA-Z0-9%])(casino|ads)([^a-zA-Z0-9%]|$)", host)
    return host, path, best and best.name, best.verdict if best else "block" if unwanted else "allow"


def test_matches_trying_every_rule(spark):
    urls = [None, "", "no scheme", "http://", "http://net/", "https://A.Example.NET/en/x?q=://b/fr/", "http://example.net/EN/",
            "http://example.net", "http://example.net/en", "ftp://x.example.com/de/1#top", "http://notexample.com/de/",
            "http://a.org/fr/", "http://a.org/en/?/fr/", "http://big.casino-win.example.com/", "http://casinos.example.com/",
            "http://x.example.com/casino/", "http://ads.org/fr/", "http://a.net\n/en/", "http://É.org/fr/é"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[5:6])], "page_id int, url string, token string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, "page_id", RULES).collect()}
    assert got == {i: brute_force(u) for i, u in enumerate(urls + urls[5:6])}
    assert judge_urls(df.limit(0), "page_id", RULES).count() == 0


def test_rules_need_a_whole_token(spark):
    assert rule_tokens("||example.net/en/") == ["en", "example", "net"]
    assert rule_tokens("||*bad") == []
    assert re.search(rule_regex("||*^pills^"), "www.cheap-pills.example.com/")
    with pytest.raises(ValueError):
        judge_urls(spark.createDataFrame([(1, "x")], "k int, url string"), "k", [UrlRule("bad", "block", "||*bad")])


def test_words_count_only_in_the_host(spark):
    urls = {"http://shop.example.com?x=ads&y=1": "allow", "http://shop.example.com?ads": "allow", "http://a.com/ads/": "allow",
            "http://a.com#ads": "allow",
            "http://ads.example.com": "block", "http://x.ads.example.com?q": "block", "http://casino.io/a": "block",
            "http://site.xxx?a": "block"}
    df = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("url as page_id", "url")
    assert {r.page_id: r.verdict for r in judge_urls(df, "page_id", []).collect()} == urls
