"""All URLs in these tests are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import get_executed_plan, make_df, values
from tillhouse.llm import urls
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.urls import canonicalize_url, classify_urls

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
    ("a.example.org", "/f", "block"),
]


def make_rules(spark, rules):
    return make_df(spark, "host string, path string, verdict string", rules)


def make_pages(spark, page_urls):
    pages = make_df(spark, "url string", zip(page_urls))
    return pages.withColumns({"key": lit("own"), "host": lit("clashing")})


def by_trying_every_rule(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matches = [
        (host_suffix + path_prefix, verdict)
        for host_suffix, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return (
        url,
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "net",
        "A.b.Example.NET",
        "xexample.net",
        "example.com",
        "a.example.org",
        "É.org",
    ]
    hosts += ["", "example.net:80", "example.net.", ".net", "planet"]
    paths = [
        "",
        "/",
        "/en",
        "/en/x?q=/de/",
        "/EN/",
        "/de/#x",
        "/fr/\n",
        "?a=://b.net/",
        "#/en/",
    ]
    page_urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    page_urls += [
        None,
        None,
        "",
        "example.net/",
        page_urls[1],
        "x://net/" + "a/" * 50_000,
    ]
    classified_df = classify_urls(
        make_pages(spark, page_urls), make_rules(spark, RULES)
    )
    result = values(
        classified_df.where("key = 'own'"), "url", "host", "path", "rule", "verdict"
    )
    assert Counter(result) == Counter(map(by_trying_every_rule, page_urls))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(classified_df))


def test_tied_and_incomplete_rules(spark):
    tied = [("b.test", "/ab", "block"), ("a.b.test", "/", "allow")]
    conflicting = [("C.test", None, "allow"), ("c.test", "", "block")]
    rules = make_rules(
        spark, [*tied, *conflicting, (None, "/", "block"), ("d.test", "/", None)]
    )
    pages = make_pages(spark, ["x://a.b.test/ab", "x://c.test", "x://d.test/"])
    assert values(classify_urls(pages, rules), "host", "rule", "verdict") == [
        ("a.b.test", "a.b.test/", "allow"),
        ("c.test", "c.test", "block"),
        ("d.test", None, "allow"),
    ]


def test_url_variants_share_a_canonical_url(spark):
    variants = [
        "http://a.test/P?x=1&y",
        "HTTPS://me@WWW.A.test:443/P/?y&utm_id=3&&x=1#top",
    ]
    result_df = make_pages(spark, [*variants, "a.test", None]).select(
        canonicalize_url(col("url"))
    )
    assert values(result_df) == [(None,)] * 2 + [("a.test/P?x=1&y",)] * 2


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_saturated_bloom_filter_false_positives_are_not_blocked(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "FINDINGS_BROADCAST_BYTES", broadcast_bytes)
    blocklist = [f"http://www.a.test/{n}/" for n in range(0, 900, 3)] + [
        "x://a.org/fr/1",
        None,
        "",
    ]
    pages = make_pages(
        spark, [*(f"https://a.test/{n}" for n in range(900)), "x://a.org/fr/1", None]
    )
    classified_df = classify_urls(
        pages, make_rules(spark, RULES), make_pages(spark, blocklist), bits_per_key=1
    )
    blocked = {
        url
        for url, verdict in values(classified_df, "url", "verdict")
        if verdict == "block"
    }
    assert blocked == {f"https://a.test/{n}" for n in range(0, 900, 3)}


def test_shuffle_join_classifies_hot_and_cold_keys_consistently(spark, monkeypatch):
    monkeypatch.setattr(urls, "FINDINGS_BROADCAST_BYTES", 0)
    monkeypatch.setattr(urls, "_HOT_KEYS", 2)
    prefix_counts = {
        "a.net/": 300,
        "b.org/fr/": 30,
        "example.net/en/": 3,
        "example.com/de/": 2,
        "c/": 9,
    }
    page_urls = [
        f"x://{prefix}{n}"
        for prefix, count in prefix_counts.items()
        for n in range(count)
    ] * 2
    blocklist_df = make_pages(spark, ["x://a.net/7", "x://example.com/de/1"])
    classified_df = classify_urls(
        make_pages(spark, page_urls), make_rules(spark, RULES), blocklist_df
    )
    result = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert Counter(result) == Counter(map(by_trying_every_rule, page_urls))
    assert values(classified_df.where("listed"), "url") == sorted(
        values(blocklist_df, "url") * 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.build(keys.where("id < 10000"), "key")
    hit_counts = dict(
        bloom.possible_hits(keys, "key").groupBy(col("id") < 10_000).count().collect()
    )
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


def test_empty_pages_or_rules(spark):
    assert (
        classify_urls(make_pages(spark, []), make_rules(spark, RULES)).collect() == []
    )
    classified_df = classify_urls(
        make_pages(spark, ["x://net/"]), make_rules(spark, []), make_pages(spark, [])
    )
    assert values(classified_df, "rule", "verdict") == [(None, "allow")]
