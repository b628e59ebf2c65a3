"""URL rules against a brute-force search over all rules."""

import random
import re

from scorewise.llm.url_rules import RULES, judge_urls

SCHEMA = "host string, path string, verdict string"


def _expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = min(fit, key=lambda r: (-len(r[0]) - len(r[1]), r[0], r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_equals_brute_force(spark):
    rng = random.Random(4)
    hosts = ["net", "a.net", "b.a.net", "anet", "example.net", "x.example.net", "EXAMPLE.net", "example.com", "org", "é.org", "net.", "", "a..net", "net:80", "n-t.net"]
    rules = [*RULES, ("a.net", "/", "allow"), ("b.a.net", "/x", "block"), ("b.a.net", "/xy", "allow"), ("com", "/d", "block")]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/1?x=/de/', '/de/#a', '/fr/1', '/xyz', '?q', '#/en/'])}" for _ in range(500)]
    urls += [None, "", "no scheme", "a://b://c.net/", "://net/", "x\n://net/\n", "http://net/" + "y" * 5000]
    pages = spark.createDataFrame([(i, u, "odd") for i, u in enumerate(urls)], "page_id long, url string, stack string")
    got = judge_urls(pages, spark.createDataFrame(rules, SCHEMA)).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == _expected(urls[r.page_id], rules), urls[r.page_id]


def test_no_rules_no_rows_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, None)], "page_id long, url string")
    none = spark.createDataFrame([], SCHEMA)
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none).collect()] == [(None, "allow")] * 3
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, SCHEMA)).collect() == []
