"""Address rules against running every rule on every address."""

import re

import pytest

from barsmith.llm.url_rules import PLACE_RULES, WORD_RULES, judge_urls, place_rule, rule_table

PLACES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [
    None, "", "no scheme.org/x", "http://org/", "http://ORG", "https://A.Example.ORG/es/", "https://xexample.org/es/a",
    "https://example.org/ES/a", "http://example.org/en/123", "http://example.org/en/23?x=/es/", "a://b://org/x",
    "http://m.com/fr/1#top", "http://m.com/fr", "http://m.com:80/fr/", "http://x.net/casino/1", "http://x.net/casinos",
    "http://x.net/?utm_source=feed", "http://x.net/utm/a?z=source", "http://m.com/de/casino", "http://é.org/\nes/",
    "http://x.net/CASINO", "x.net/casino", "http://x.com/fr/?q=casino",
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = []
    for rule in PLACES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append(rule)
    if fits:
        best = max(fits, key=len)
        return host, path, best, PLACES[best]
    tokens = set(re.findall("[a-z0-9]+", (url or "").lower()))
    return host, path, None, "block" if any(set(r.tokens) <= tokens for r in WORD_RULES) else "allow"


def compare(got, want):
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_small_rows(spark):
    rows = list(enumerate(URLS)) + [(3, URLS[3]), (3, URLS[3])]
    pages = spark.createDataFrame([(i, u, "taken", "x", 1, 2) for i, u in rows], "page_id long, url string, host string, name string, worded int, longest int")
    out = judge_urls(pages, PLACE_RULES + WORD_RULES)
    assert {"name", "worded", "longest"} <= set(out.columns)
    compare([tuple(r) for r in out.select("page_id", "host", "path", "rule", "verdict").collect()], [(i, *plain(u)) for i, u in rows])


def test_odd_table(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    rows = [(r.page_id, r.url) for r in pages.collect()]
    out = judge_urls(pages, PLACE_RULES + WORD_RULES).select("page_id", "host", "path", "rule", "verdict")
    compare([tuple(r) for r in out.collect()], [(i, *plain(u)) for i, u in rows])


def test_many_rules_from_a_table(spark, tmp_path):
    rules = [place_rule("block" if i % 3 else "allow", f"site{i}.net/news/{i % 7}/") for i in range(10_000)]
    rule_table(spark, rules).write.parquet(f"{tmp_path}/rules")
    rows = [(i, f"http://www.site{i}.net/news/{i % 5}/x") for i in range(0, 12_000, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    out = judge_urls(pages, spark.read.parquet(f"{tmp_path}/rules"), "none")
    want = [(i, ("block" if i % 3 else "allow") if i % 5 == i % 7 and i < 10_000 else "none") for i, _ in rows]
    assert sorted(tuple(r) for r in out.select("page_id", "verdict").collect()) == want


def test_empty_table_and_bad_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, PLACE_RULES).count() == 0
    with pytest.raises(ValueError):
        place_rule("allow", "example.org")
