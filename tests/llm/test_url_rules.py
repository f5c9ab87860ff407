import re

from stockledger.llm.url_rules import RULE_SCHEMA, SITE_RULES, judge_urls

RULES = [*SITE_RULES, ("example.net", "/en/9", "block"), ("a.b", "/", "block"), ("b", "/", "allow"), ("a.b", "/", "allow")]
URLS = [
    "https://www.shop.example.net/en/12",
    "http://example.net/en/95?q=1",
    "http://example.net/de/1",
    "http://m.example.com/de/4#top",
    "http://xexample.com/de/4",
    "https://news.example.org/fr/",
    "ftp://A.B/",
    "http://c.b?x",
    "http://.",
    "http://a..b/x",
    "http://é.net/é",
    "http://" + "a." * 2000 + "net/q",
    "no address",
    "",
    None,
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h) + len(p), len(h), verdict, h + p)
        for h, p, verdict in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_every_url_gets_the_longest_fitting_rule(spark):
    urls = spark.createDataFrame(list(enumerate(URLS)), "id int, url string")
    judged = judge_urls(urls, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {n: expected(u) for n, u in enumerate(URLS)}


def test_a_host_with_most_urls_is_split_and_repeated_rows_stay(spark):
    urls = spark.createDataFrame([("http://hot.net/en", 1)] * 300 + [("http://b/", 2)], "url string, host int")
    judged = judge_urls(urls, spark.createDataFrame(RULES, RULE_SCHEMA))
    assert sorted(map(tuple, judged.groupBy("host", "rule").count().collect())) == [("b", "b/", 1), ("hot.net", "net/", 300)]
    assert judged.count() == 301


def test_without_rules_everything_gets_the_default(spark):
    urls = spark.createDataFrame([("http://a.net/",), (None,)], "url string")
    rules = spark.createDataFrame([(None, "/", "block"), ("net", "/", "maybe")], RULE_SCHEMA)
    assert [r.verdict for r in judge_urls(urls, rules, default="block").collect()] == ["block"] * 2
    assert judge_urls(urls.limit(0), rules).count() == 0
