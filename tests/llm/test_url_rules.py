import random

from digit_audit.llm.url_rules import RULE_SCHEMA, judge_urls

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
    ("block", "a.example.org", "/"),
]


def judged(url, rules, default="allow"):
    """The contract of ``judge_urls``, rule by rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h + p), len(h), h + p, v)
        for v, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_matches_rule_by_rule(spark):
    rng = random.Random(4)
    hosts = ["example.org", "WWW.Example.org", "a.example.org", "b.a.example.org", "notexample.org", "x.com", "com", "org", "x.net", "é.org", ""]
    paths = ["", "/", "/es/1", "/es", "/en/1", "/en/12?x=/es/", "/en/2#top", "/fr/a", "/de/", "?q=/de/", "#/de/"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    urls += ["https://hot.example.org/es/1"] * 500 + [None, "", "no scheme/es/", "://", "a://b://c/d\n/e"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS range")
    got = judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == judged(urls[r["page_id"]], RULES), urls[r["page_id"]]


def test_many_nested_rules(spark):
    rng = random.Random(5)
    labels = ["a", "b", "c"]

    def host(n):
        return ".".join(rng.choice(labels) for _ in range(rng.randint(1, n)))

    rules = {(h := host(3), p := "/" + "".join(rng.choice("xy") for _ in range(rng.randint(0, 3)))): ("block", h, p) for _ in range(60)}
    urls = [f"http://{host(5)}/{''.join(rng.choice('xy') for _ in range(4))}" for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, spark.createDataFrame(list(rules.values()), RULE_SCHEMA)).collect():
        assert tuple(r)[1:] == judged(urls[r["page_id"]], list(rules.values()))


def test_odd_tables(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages = spark.createDataFrame([(None, "http://x.de/"), (1, None), (1, None), (2, "http://y.com/de/" + "z" * 100_000)], "page_id long, url string")
    assert sorted(r["verdict"] for r in judge_urls(pages, rules).collect()) == ["allow", "allow", "allow", "block"]
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
