"""Test URL filtering, where curated rules take precedence over mined association rules. All URLs are synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import collect_by_id, generate_words, table
from wardcast.llm.url_filter import classify_urls, mine_block_rules, tokenize_url

CURATED_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("free.test", "/casino/news", "allow"),
]


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def run_url_filter(spark, rows, mined_rules_df):
    curated_rules_df = table(
        spark, CURATED_RULES, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    return classify_urls(
        table(spark, list(rows), page_id=pa.int64(), url=pa.string()),
        curated_rules_df,
        mined_rules_df,
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        (f"http://{host}.example.org/{path}/{n}", (host, path) == ("free", "casino"))
        for host in ("free", "paid")
        for path in ("casino", "books")
        for n in range(30)
    ]
    return mine_block_rules(
        make_labelled_urls_df(
            spark,
            [*rows, *rows[:5], (None, True), ("http://once.test/", True), ("x", None)],
        )
    )


def test_keeps_only_minimal_high_confidence_itemset(mined):
    (rule,) = mined.collect()
    assert (sorted(rule["items"]), rule.support, rule.confidence) == (
        ["host:free", "path:casino"],
        30 / 31,
        1.0,
    )


def test_parses_and_classifies_urls(spark, mined):
    expected = {
        "HTTP://WWW.Example.NET/en/1?x=/#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net:80/a\nb://c": ("É.net:80", "/a\nb://c", None, "allow"),
        "https://free.other.test/big-casino": (
            "free.other.test",
            "/big-casino",
            None,
            "block",
        ),
        "https://casino.test/free": ("casino.test", "/free", None, "allow"),
        "http://free.test/casino/news": (
            "free.test",
            "/casino/news",
            "free.test/casino/news",
            "allow",
        ),
        f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_by_id(run_url_filter(spark, enumerate(expected), mined))
    assert [actual[n][1:5] for n in range(len(expected))] == list(expected.values())


def test_classifies_duplicate_rows_and_null_ids(spark, mined):
    rows = [
        (1, "http://a.net/"),
        (1, "http://a.net/"),
        (1, "http://a.org/"),
        (None, "http://free.test/casino"),
    ]
    assert sorted(
        row.verdict for row in run_url_filter(spark, rows, mined).collect()
    ) == ["allow", "block", "block", "block"]
    assert run_url_filter(spark, [], mined).count() == 0


def test_long_templated_urls_avoid_combinatorial_explosion(spark):
    template = "http://spam.test/" + "/".join(generate_words(1, 60))
    rules = mine_block_rules(
        make_labelled_urls_df(spark, [(f"{template}/{n}", True) for n in range(20)])
    ).collect()
    tokens = spark.range(1).select(tokenize_url(F.lit(template))).first()[0]
    assert len(tokens) > 30
    assert sorted(rule["items"] for rule in rules) == [
        [token] for token in sorted(tokens)
    ]


def test_finds_pair_rule_despite_many_higher_confidence_single_tokens(spark):
    tracking_query = "&".join(a + b for a in "abcde" for b in "abcdefgh")
    url_specs = [
        (f"free.test/casino?{tracking_query}", True, 6),
        (f"paid.test/books?{tracking_query}", False, 6),
        ("free.test/books?", False, 14),
        ("paid.test/casino?", False, 14),
    ]
    rows = [
        (f"http://{url}={n}", blocked)
        for url, blocked, count in url_specs
        for n in range(count)
    ]
    rules_df = mine_block_rules(make_labelled_urls_df(spark, rows))
    pair = ["host:free", "path:casino"]
    tracking_pairs = [
        [f"query:{word}", token] for word in tracking_query.split("&") for token in pair
    ]
    assert sorted(map(tuple, rules_df.collect())) == [
        (itemset, 1.0, 1.0) for itemset in [pair, *tracking_pairs]
    ]
    actual = collect_by_id(
        run_url_filter(spark, enumerate(url for url, _ in rows), rules_df)
    )
    assert [actual[n].verdict == "block" for n in range(len(rows))] == [
        blocked for _, blocked in rows
    ]


def test_low_confidence_tokens_with_distinct_allowed_urls_avoid_combinatorial_explosion(
    spark,
):
    words = [a + b for a in "abcde" for b in "abcdefgh"]
    rows = [(f"http://a.test/{'/'.join(words)}/{n}", True) for n in range(3)]
    rules = mine_block_rules(
        make_labelled_urls_df(
            spark, rows + [(f"http://a.test/{word}", False) for word in words]
        )
    ).collect()
    assert sorted(rule["items"] for rule in rules) == [
        [f"path:{a}", f"path:{b}"] for a, b in combinations(words, 2)
    ]


def test_mined_rules_match_brute_force(spark):
    rng, words = random.Random(0), "abcdefghij"
    baskets = [{word for word in words if rng.random() < 0.7} for _ in range(150)]
    examples = [
        (basket, rng.random() < (0.95 if basket >= set("abcde") else 0.1))
        for basket in baskets
    ]
    confidence_by_itemset = {}
    for itemset in (
        frozenset(items)
        for size in range(len(words))
        for items in combinations(words, size + 1)
    ):
        labels = [blocked for basket, blocked in examples if itemset <= basket]
        if sum(labels) >= 2 and sum(labels) / len(labels) >= 0.9:
            confidence_by_itemset[itemset] = sum(labels) / len(labels)
    expected = [
        (sorted(f"path:{word}" for word in itemset), confidence)
        for itemset, confidence in confidence_by_itemset.items()
        if not any(
            subset < itemset and confidence_by_itemset[subset] >= confidence
            for subset in confidence_by_itemset
        )
    ]
    rows = [
        (f"http://{n}/{'/'.join(sorted(basket))}", blocked)
        for n, (basket, blocked) in enumerate(examples)
    ]
    rules = mine_block_rules(make_labelled_urls_df(spark, rows)).collect()
    assert max(len(itemset) for itemset, _ in expected) > 4
    assert sorted((sorted(rule["items"]), rule.confidence) for rule in rules) == sorted(
        expected
    )


def test_high_volume_blocked_host_does_not_suppress_rules_for_other_hosts(spark):
    host_counts = {"casino": 1_200, "bets": 20, "pills": 2, "books": 2_378}
    rows = [
        (f"http://{host}.test/{n}", host != "books")
        for host, count in host_counts.items()
        for n in range(count)
    ]
    rules_df = mine_block_rules(make_labelled_urls_df(spark, rows))
    actual = collect_by_id(
        run_url_filter(
            spark,
            enumerate(f"http://{host}.test/new" for host in host_counts),
            rules_df,
        )
    )
    assert [actual[n].verdict for n in range(len(host_counts))] == [
        "block",
        "block",
        "block",
        "allow",
    ]


def test_mines_rule_for_each_low_support_host(spark):
    hosts = [a + b for a in "abcdefghij" for b in "abcdefghij"]
    rows = [(f"http://{host}/{n}", True) for host in hosts for n in range(3)]
    rules = mine_block_rules(make_labelled_urls_df(spark, rows)).collect()
    assert sorted(rule["items"] for rule in rules) == [
        [f"host:{host}"] for host in hosts
    ]


def test_applies_only_curated_rules_without_labels(spark):
    result_df = run_url_filter(
        spark,
        enumerate(["http://a.net/", "http://a.org/"]),
        mine_block_rules(make_labelled_urls_df(spark, [])),
    )
    assert {n: row.verdict for n, row in collect_by_id(result_df).items()} == {
        0: "block",
        1: "allow",
    }
