"""Check mined URL rules against a brute-force search of token itemsets. The URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from roadledger.llm import queries
from roadledger.llm.url_rules import (
    ListedRule,
    classify_urls,
    mine_rules,
    extract_registered_domain,
    tokenize_url,
)
from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import VOCABULARY, frame, with_conflicting_columns


def labelled_urls(spark):
    """Build URLs that are blocked if the host is "pills" or the path has both "free" and "spins"."""
    rng = random.Random(0)
    rows = [(None, "block"), ("http://x.test/free", None)]
    for i in range(400):
        host = rng.choice(["news", "shop", "blog", "pills"])
        path = rng.sample(["free", "spins", "books", "sport"], 2)
        is_blocked = host == "pills" or set(path) == {"free", "spins"}
        rows.append(
            (
                f"http://{host}.test/{'-'.join(path)}/{i}",
                "block" if is_blocked else "allow",
            )
        )
    return frame(spark, rows, "url string, verdict string")


def test_tokenize_url(spark):
    url = lit("https://A.b-c.Example.org/News/12/news.html?utm_source=x&p=2#top")
    assert spark.range(1).select(tokenize_url(url)).first()[0] == """
        domain:b-c.example.org domain:example.org host:a host:b host:c host:example
        path:html path:news query:p query:utm_source
    """.split()


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    labelled = labelled_urls(spark)
    counts = {"allow": Counter(), "block": Counter(), None: Counter()}
    for basket, verdict in rows_of(
        labelled.select(tokenize_url(col("url")), "verdict")
    ):
        counts[verdict].update(
            c for n in range(len(basket) + 1) for c in combinations(basket, n)
        )
    candidates = [
        (c, n, n / (n + counts["allow"][c])) for c, n in counts["block"].items()
    ]
    rules = [
        r for r in candidates if r[1] >= 0.05 * counts["block"][()] and r[2] >= 0.9
    ]
    minimal_rules = [
        (list(r[0]), *r[1:])
        for r in rules
        if not any(set(o[0]) < set(r[0]) for o in rules)
    ]
    assert len(minimal_rules) == 3
    assert_rows_equal(mine_rules(labelled, 0.05, 0.9), minimal_rules)


def test_listed_rules_take_precedence_over_mined_rules(spark):
    expected = [
        ("http://new.example/spins/for/free", None, "block", "path:free path:spins"),
        ("http://new.example/spins/for/free", None, "block", "path:free path:spins"),
        ("http://new.example/free", None, "allow", None),
        ("http://pills.example/a", None, "block", "host:pills"),
        ("http://pills.example/facts/a", "pills.example/facts/", "allow", "host:pills"),
        ("x" * 50_000, None, "allow", None),
        ("", None, "allow", None),
        (None, None, "allow", None),
    ]
    pages = with_conflicting_columns(frame(spark, expected, "url string"))
    listed_rules = [ListedRule("allow", "pills.example", "/facts/")]
    classified = classify_urls(pages, listed_rules, mine_rules(labelled_urls(spark)))
    assert_rows_equal(
        classified.select("url", "rule", "verdict", "mined_rule"), expected
    )


def test_frequent_long_url_does_not_stall_mining(spark):
    url = f"http://long.test/{'/'.join(VOCABULARY[:200])}"
    rows = [(url, "block")] * 50 + [("http://short.test/", "allow")] * 50
    labelled = frame(spark, rows, "url string, verdict string")
    assert_rows_equal(
        classify_urls(labelled, [], mine_rules(labelled)).select("url", "verdict"), rows
    )


def test_each_token_of_long_blocked_url_becomes_a_rule(spark):
    rows = [
        (f"http://a.test/{'/'.join(VOCABULARY[:200])}", "block"),
        ("http://a.test/", "allow"),
    ]
    mined_rules = mine_rules(frame(spark, rows * 50, "url string, verdict string"))
    assert_rows_equal(
        mined_rules, [([f"path:{word}"], 50, 1.0) for word in VOCABULARY[:200]]
    )


def test_combines_lowest_confidence_tokens_of_long_url(spark):
    prefix = f"http://a.test/{'/'.join(VOCABULARY[:40])}"
    rows = [(f"{prefix}/x/y/z", "block")]
    for a, b in combinations("xyz", 2):
        rows += [(f"{prefix}/{a}/{b}", "allow"), (f"http://a.test/{a}/{b}", "allow")]
    mined_rules = mine_rules(frame(spark, rows * 5, "url string, verdict string"))
    assert_rows_equal(mined_rules, [(["path:x", "path:y", "path:z"], 5, 1.0)])


def test_registered_domain_is_public_suffix_plus_one_label(spark):
    expected = [
        ("http://a.b.Example.com/x.y", "example.com"),
        ("http://www.shop.co.uk/", "shop.co.uk"),
        ("http://localhost/", "localhost"),
        (f"http://{'a' * 200_000}/", "a" * 200_000),
        (None, ""),
    ]
    assert_rows_equal(
        frame(spark, expected, "url string").select(
            "url", extract_registered_domain(col("url"))
        ),
        expected,
    )
    tokens = spark.range(1).select(tokenize_url(lit("http://shop.co.uk"))).first()[0]
    assert tokens == ["domain:shop.co.uk", "host:shop"]


@pytest.mark.parametrize("times_blocked", [1, 9])
def test_mining_skips_long_near_duplicate_urls(spark, times_blocked):
    urls = [
        f"http://a.test/{'/'.join(words)}"
        for words in combinations(VOCABULARY[:40], 39)
    ]
    rows = [
        (url, verdict)
        for url in urls
        for verdict in ["allow", *["block"] * times_blocked]
    ]
    rows += [("http://a.test/x/y", "block")] * 10 + [
        (f"http://a.test/{p}", "allow") for p in "xy"
    ]
    mined_rules = mine_rules(frame(spark, rows, "url string, verdict string"))
    assert_rows_equal(mined_rules, [(["path:x", "path:y"], 10, 1.0)])


def test_finds_rule_when_most_of_its_baskets_are_below_min_confidence(spark):
    counts_by_path = {
        "x/y/a": (60, 4),
        "x/y/b": (4, 1),
        "x/y": (36, 0),
        "x/a/b": (0, 9),
        "y/a/b": (0, 9),
    }
    rows = [
        (f"http://s.test/{path}", verdict)
        for path, counts in (counts_by_path | {"a/b": (100, 100)}).items()
        for verdict in ["block"] * counts[0] + ["allow"] * counts[1]
    ]
    mined_rules = mine_rules(
        frame(spark, rows, "url string, verdict string"), min_urls=100
    )
    assert_rows_equal(mined_rules, [(["path:x", "path:y"], 100, 100 / 105)])


def test_listed_path_does_not_block_its_domain_or_suffix(spark, large_dir):
    unlisted = queries.url_verdicts(spark, large_dir).where("rule IS NULL")
    verdicts = rows_of(unlisted.select("path", "verdict"))
    assert all(
        (verdict == "block") == path.startswith("/de/") for path, verdict in verdicts
    )
