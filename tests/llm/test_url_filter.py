"""Test URL rule mining and classification with listed and mined rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.queries import LISTED_RULES, url_verdicts
from slipgauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRule,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df, get_physical_plan


def make_labelled_urls(spark, rows):
    return create_df(spark, "url string, blocked boolean", rows)


def random_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs, blocking casino sites, free downloads and a random 2% of the rest."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["casino", "free", "news", "shop"])
        section = rng.choice(["download", "a", "b"])
        blocked = (
            site == "casino"
            or (site, section) == ("free", "download")
            or rng.random() < 0.02
        )
        rows.append(
            (f"https://{site}.{rng.choice(['test', 'example'])}/{section}/{i}", blocked)
        )
    return rows


def make_path_url(words) -> str:
    return "http:///" + "/".join(words)


def collect_rule_metrics(
    rules: list[MinedRule],
) -> dict[frozenset[str], tuple[float, float]]:
    metrics = {
        frozenset(rule.tokens): (rule.support, rule.confidence) for rule in rules
    }
    assert len(metrics) == len(rules)
    return metrics


def brute_force_rule_metrics(
    rows: list[tuple[list[str], bool]],
) -> dict[frozenset[str], tuple[float, float]]:
    """Return each minimal rule's support and confidence by counting all itemsets of the labelled path words."""
    match_counts = Counter()
    blocked_counts = Counter()
    for (words, label), count in Counter(
        (tuple(sorted(words)), label) for words, label in rows
    ).items():
        for size in range(1, len(words) + 1):
            for itemset in combinations(words, size):
                match_counts[itemset] += count
                blocked_counts[itemset] += count * label
    rules = {}
    for itemset in sorted(blocked_counts, key=len):
        if (
            blocked_counts[itemset] >= 10
            and blocked_counts[itemset] / match_counts[itemset] >= 0.95
        ):
            tokens = frozenset(f"path:{word}" for word in itemset)
            if not any(other < tokens for other in rules):
                rules[tokens] = (
                    blocked_counts[itemset] / len(rows),
                    blocked_counts[itemset] / match_counts[itemset],
                )
    return rules


def test_classifies_urls_with_listed_rules(spark):
    expected = [
        (
            "https://WWW.Example.com/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://net/fr/\nx", "net", "/fr/\nx", "net/fr/", BLOCK),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        ("x?y://É.NET/es/://z", "É.net", "/es/://z", "net/es/", BLOCK),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            BLOCK,
        ),
        *[
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "://", "example.com/en/")
        ],
    ]
    classified_df = classify_urls(
        create_df(spark, "url string", [row[:1] for row in expected]), LISTED_RULES
    )
    assert_rows_equal(classified_df.drop("mined_rule"), expected)


def test_handles_rule_precedence_ties_and_conflicting_columns(spark):
    listed_rules = [
        ListedRule(ALLOW, "a.test", "/"),
        ListedRule(ALLOW, "b.test", "/"),
        ListedRule(BLOCK, "test", "/x/"),
    ]
    mined_rules = [
        MinedRule(("path:spam", "host:test"), 0.1, 1.0),
        MinedRule(("path:spam",), 0.2, 0.9),
    ]
    urls = [
        f"http://{host_and_path}"
        for host_and_path in (
            "a.test/spam",
            "b.test/x/",
            "c.test/spam",
            "c.example/spam",
            "spam.test/",
        )
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "n int, url string", enumerate(urls)),
        "host",
        "verdict",
        "listed",
    )
    classified_df = classify_urls(pages_df, listed_rules, mined_rules)
    assert classified_df.columns == [*pages_df.columns, "path", "rule", "mined_rule"]
    assert "Exchange" not in get_physical_plan(classified_df)
    two_token_rule = "path:spam host:test"
    expected = [
        (0, ALLOW, two_token_rule),
        (1, BLOCK, None),
        (2, BLOCK, two_token_rule),
        (3, BLOCK, "path:spam"),
        (4, ALLOW, None),
    ]
    assert_rows_equal(
        classified_df.filter("listed = 'clash'").select("n", "verdict", "mined_rule"),
        expected,
    )


def test_mined_rules_match_brute_force_and_generalize(spark):
    examples_df = make_labelled_urls(
        spark, [*random_urls(600, seed=0), (None, True), ("http://casino.test/", None)]
    )
    match_counts = Counter()
    blocked_counts = Counter()
    for tokens, label in (
        examples_df.dropna(subset="blocked")
        .select(tokenize_url(F.col("url")), "blocked")
        .collect()
    ):
        itemsets = [
            frozenset(itemset)
            for size in (1, 2, 3)
            for itemset in combinations(tokens, size)
        ]
        match_counts.update(itemsets)
        blocked_counts.update(itemsets * label)
    confident_itemsets = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 10 and count / match_counts[itemset] >= 0.95
    }
    minimal_itemsets = [
        itemset
        for itemset in confident_itemsets
        if not any(other < itemset for other in confident_itemsets)
    ]

    rules = mine_rules(with_conflicting_columns(examples_df, "tokens"))
    actual = {frozenset(rule.tokens): (rule.support, rule.confidence) for rule in rules}
    assert actual == {
        itemset: (
            blocked_counts[itemset] / 601,
            blocked_counts[itemset] / match_counts[itemset],
        )
        for itemset in minimal_itemsets
    }
    assert [rule.tokens for rule in rules] == [
        ("host:casino",),
        ("host:free", "path:download"),
    ]
    holdout_df = classify_urls(
        make_labelled_urls(spark, random_urls(500, seed=1)), mined=rules
    )
    assert (
        holdout_df.filter((F.col("verdict") == BLOCK) == F.col("blocked")).count()
        >= 485
    )


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    duplicate_rows = [
        ("http://spam.test/" + "/".join(f"p{i}" for i in range(200)), True)
    ] * 100
    rules = mine_rules(
        make_labelled_urls(
            spark, [*duplicate_rows, *[("http://fine.test/", False)] * 200]
        )
    )
    assert len(rules) == 201 and all(len(rule.tokens) == 1 for rule in rules)


def test_mines_multi_token_rules_despite_long_query_string(spark):
    query = "&".join(f"q{i}" for i in range(14))
    rows = [
        (f"http://blog.test/en/?{query}", True),
        (f"http://shop.test/?{query}", False),
    ] * 100
    rows += [("http://blog.test/de/", False), ("http://www.test/en/", False)] * 200
    rules = mine_rules(make_labelled_urls(spark, rows))
    pairs = [
        (token, f"query:q{i}") for token in ("host:blog", "path:en") for i in range(14)
    ]
    assert collect_rule_metrics(rules) == {
        frozenset(pair): (100 / 600, 1.0) for pair in [*pairs, ("host:blog", "path:en")]
    }
    assert (
        classify_urls(
            make_labelled_urls(spark, [("http://blog.test/en/new", None)]), mined=rules
        )
        .first()
        .verdict
        == BLOCK
    )


def test_rule_metrics_include_long_and_short_urls(spark):
    padding = [f"p{i}" for i in range(15)]
    rows = [(padding, True), (padding, False)] * 20
    # "a" reaches minimum support only across long and short URLs, and only a long URL shows that "b" needs "c".
    rows += [(["a"], True), (["a", *padding], True)] * 5
    rows += [(["b", "c"], True), (["c"], False), (["b", *padding], False)] * 10
    rules = mine_rules(
        make_labelled_urls(
            spark, [(make_path_url(words), label) for words, label in rows]
        )
    )
    assert rules == [
        MinedRule(("path:a",), 10 / 80, 1.0),
        MinedRule(("path:b", "path:c"), 10 / 80, 1.0),
    ]


def test_rules_for_long_and_short_urls_match_brute_force(spark, at_any_size):
    rng, common_words, rows = random.Random(0), [f"w{i}" for i in range(17)], []
    for _ in range(8):
        rows += [(rng.sample(common_words, 15), rng.random() < 0.5)] * rng.randint(
            4, 14
        )
    for _ in range(60):
        words = rng.sample(common_words, 5) + rng.sample("abcd", 2)
        rows += [(words, rng.random() < 0.5)] * rng.randint(1, 12)
    rules = mine_rules(
        make_labelled_urls(
            spark, [(make_path_url(words), label) for words, label in rows]
        )
    )
    assert rules and collect_rule_metrics(rules) == brute_force_rule_metrics(rows)


@pytest.mark.parametrize("padding", [0, 15])
def test_mines_rules_of_any_length(spark, padding):
    expected_itemsets, rows = ["ab", "cdef", "ghijkl"], []
    for words in expected_itemsets:
        rows += [
            (words, True),
            *[(subset, False) for subset in combinations(words, len(words) - 1)],
        ] * 10
    shared_words = ["all", *[f"p{i}" for i in range(padding)]]
    rules = mine_rules(
        make_labelled_urls(
            spark,
            [(make_path_url([*words, *shared_words]), label) for words, label in rows],
        )
    )
    assert rules == [
        MinedRule(tuple(f"path:{word}" for word in words), 10 / len(rows), 1.0)
        for words in expected_itemsets
    ]


def test_rule_confidence_includes_tokens_beyond_max_url_tokens(spark):
    rows = (
        [("http://a/", True)] * 10
        + [("http://b/", True)] * 40
        + [("http://a.b/", False)] * 10
    )
    assert mine_rules(make_labelled_urls(spark, rows), max_url_tokens=1) == []


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert (
        mine_rules(make_labelled_urls(spark, []))
        == mine_rules(make_labelled_urls(spark, [("http://a.test/", False)] * 20))
        == []
    )
    assert_rows_equal(classify_urls(make_labelled_urls(spark, []), LISTED_RULES), [])
    with pytest.raises(ParameterError):
        classify_urls(make_labelled_urls(spark, []), [ListedRule("maybe", "test", "/")])


def test_sample_page_verdicts_match_reference(spark, sample_source):
    urls = dict(
        zip(
            *run_corpus_sql(sample_source, "SELECT page_id, url FROM pages")
            .to_pydict()
            .values()
        )
    )
    for row in url_verdicts(spark, sample_source).collect():
        assert f"://{row.host}{row.path}" in urls.pop(row.page_id)
        host_rules = [
            rule for rule in LISTED_RULES if f".{row.host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        fallback = None, BLOCK if row.mined_rule else ALLOW
        assert (row.rule, row.verdict) == (
            (longest_match.host + longest_match.path, longest_match.verdict)
            if longest_match
            else fallback
        )
    assert not urls
