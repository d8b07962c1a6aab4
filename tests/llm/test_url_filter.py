import random
from collections import Counter
from itertools import combinations

import pytest

from demandloom.llm.queries import URL_LISTS, url_verdicts
from demandloom.llm.url_filter import apply_lists, filter_urls, mine_block_rules
from tests.llm.corpus import row_multiset, with_conflicting_columns

LABELLED_SCHEMA = "host string, path string, blocked boolean"

LISTED_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#top",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, None),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?x=/en/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    (
        "x://www.example.com/de/1#a://b.org/fr/",
        "www.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    (
        "http://a.org/fr/" + "x" * 200_000,
        "a.org",
        "/fr/" + "x" * 200_000,
        "org/fr/",
        "allow",
    ),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def reviewed():
    """Generate synthetic URLs, blocked for a casino host or both `free` and `pills`, with 3% label noise."""
    rng, rows = random.Random(0), []
    for _ in range(3000):
        host = rng.choice(["news", "casino", "free", "shop"])
        segment = rng.choice(["pills", "books", "cars"])
        should_block = host == "casino" or (host, segment) == ("free", "pills")
        rows.append(
            (
                f"{host}.test",
                f"/{segment}/{rng.randrange(999)}",
                should_block != (rng.random() < 0.03),
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, reviewed):
    return mine_block_rules(
        spark.createDataFrame(
            [*reviewed, (None, None, True), ("a", "/", None)], LABELLED_SCHEMA
        )
    )


def test_longest_matching_list_rule_takes_precedence(spark):
    result_df = apply_lists(
        pages(spark, [(page_id, case[0]) for page_id, case in enumerate(LISTED_CASES)]),
        URL_LISTS,
    )
    assert [row[1:] for row in result_df.orderBy("page_id").collect()] == [
        case[1:] for case in LISTED_CASES
    ]


def test_mining_finds_minimal_high_confidence_itemsets(mined, reviewed):
    total_counts = Counter()
    blocked_counts = Counter()
    for host, path, blocked in reviewed:
        tokens = f"host:{host.split('.')[0]}", f"path:{path.split('/')[1]}"
        for itemset in (*combinations(tokens, 1), tokens):
            total_counts[itemset] += 1
            blocked_counts[itemset] += blocked
    expected = {
        rule: blocked_counts[rule] / total_counts[rule]
        for rule in [("host:casino",), ("host:free", "path:pills")]
    }
    assert {
        tuple(row.tokens): row.confidence for row in mined.collect()
    } == pytest.approx(expected)


def test_rules_below_min_support_are_pruned(spark, reviewed):
    rules = mine_block_rules(
        spark.createDataFrame(reviewed, LABELLED_SCHEMA), min_support=0.15
    )
    assert [row.tokens for row in rules.collect()] == [["host:casino"]]


def test_frequent_long_url_does_not_cause_itemset_explosion(spark):
    path = "/" + "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rules = mine_block_rules(
        spark.createDataFrame(
            [("x", path, True), ("x", "/", False)] * 20, LABELLED_SCHEMA
        )
    )
    assert [len(row.tokens) for row in rules.collect()] == [1] * 64


def build_url_rules(spark, paths, **mining_options):
    """Mine synthetic URLs with one path token per letter and return sorted (rule, confidence, support) tuples."""
    rows = [("", "/".join(letters), blocked) for letters, blocked in paths]
    rules = mine_block_rules(
        spark.createDataFrame(rows, LABELLED_SCHEMA), **mining_options
    ).collect()
    return sorted(
        ("".join(token[-1] for token in row.tokens), row.confidence, row.support)
        for row in rules
    )


def test_mining_finds_token_pair_after_long_common_prefix(spark):
    paths = [("abcdefghxy", True)] * 40 + [
        ("abcdefghx", False),
        ("abcdefghy", False),
    ] * 30
    paths += [("x", False), ("y", False)] * 150
    assert build_url_rules(spark, paths) == [("xy", 1.0, 0.1)]


def test_long_allowed_urls_reduce_rule_confidence(spark):
    paths = [("x", True)] * 10 + [("abcdefghx", False)] * 90 + [("abcdefgh", True)] * 60
    assert build_url_rules(spark, paths) == []


def test_every_frequent_token_is_a_rule_candidate(spark):
    rows = [
        ("", "".join(word), True)
        for word in combinations("abcdefghijklmnopqrstuvwx", 4)
    ]
    assert (
        mine_block_rules(
            spark.createDataFrame(rows, LABELLED_SCHEMA), 0, min_count=1
        ).count()
        == len(rows)
        > 10_000
    )


def test_mined_rules_match_exhaustive_search_for_short_and_long_urls(spark):
    rng, paths, total_counts, blocked_counts = (
        random.Random(1),
        [],
        Counter(),
        Counter(),
    )
    for _ in range(300):
        letters = "".join(
            sorted(rng.sample("acdefghijklm", rng.randint(1, 11)))
        ).replace("a", "ab")
        blocked = {*"ac"} <= {*letters} or {*"def"} <= {*letters} or rng.random() < 0.1
        paths.append((letters, blocked))
    paths += (
        [("xy", True)] * 12 + [("x", False), ("y", False)] * 9 + [("cdefghijxy", False)]
    )
    for letters, blocked in paths:
        itemsets = [
            frozenset(subset)
            for size in range(len(letters))
            for subset in combinations(letters, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    rules = sorted(
        (
            rule
            for rule, n in blocked_counts.items()
            if n >= 10 and n / total_counts[rule] >= 0.9
        ),
        key=len,
    )
    minimal_rules = [rule for rule in rules if not any(other < rule for other in rules)]
    expected = [
        (
            "".join(sorted(rule)),
            blocked_counts[rule] / total_counts[rule],
            blocked_counts[rule] / len(paths),
        )
        for rule in minimal_rules
    ]
    assert build_url_rules(spark, paths) == sorted(expected)


def test_falls_back_to_mined_rules_when_no_list_rule_matches(spark, mined):
    cases = [
        (1, "http://new-casino.io/", "block", "host:casino"),
        (1, "http://new-casino.io/", "block", "host:casino"),
        (2, "http://FREE.io/cheap-Pills.html", "block", "host:free path:pills"),
        (3, "http://free.io/books", "allow", None),
        (4, "http://pills.io/free/casino", "allow", None),
        (5, "http://casino.org/fr/", "allow", "host:casino"),
        (None, "http://news.net/", "block", None),
        (7, None, "allow", None),
    ]
    result_df = filter_urls(
        pages(spark, [case[:2] for case in cases]), URL_LISTS, mined
    )
    assert row_multiset(
        result_df.select("page_id", "verdict", "mined_rule")
    ) == row_multiset((case[0], *case[2:]) for case in cases)


def test_empty_labels_or_pages_block_nothing(spark):
    empty_rules = mine_block_rules(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        filter_urls(pages(spark, [(1, "http://casino.io/")]), [], empty_rules)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(pages(spark, []), URL_LISTS, empty_rules).collect() == []


def test_query_returns_verdict_for_every_page(spark, sample_dir):
    list_results = (
        apply_lists(spark.read.parquet(f"{sample_dir}/pages.parquet"), URL_LISTS)
        .orderBy("page_id")
        .collect()
    )
    for result, list_result in zip(
        url_verdicts(spark, sample_dir).orderBy("page_id").collect(),
        list_results,
        strict=True,
    ):
        assert result[:4] == list_result[:4]
        assert result.verdict == (
            list_result.verdict or ("block" if result.mined_rule else "allow")
        )
