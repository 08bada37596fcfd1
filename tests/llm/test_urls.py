"""All URLs in this file are synthetic test data."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from hashmark.llm import jobs, urls
from hashmark.operators.columns import create_local_dataframe
from tests.llm.corpora import documents, collect_in_input_order


def generate_labelled_urls(seed, count):
    """Yield (url, noisy label, true label, tokens), blocking casino and free/pills URLs with 5% label noise."""
    rng = random.Random(seed)
    for index in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        path = rng.choice(["pills", "a", "b", "c"])
        should_block = host == "casino" or (host, path) == ("free", "pills")
        tokens = sorted([f"host:{host}", "host:test", f"path:{path}"])
        yield f"https://{host}.test/{path}/{index}", should_block != (
            rng.random() < 0.05
        ), should_block, tokens


@pytest.fixture(scope="module")
def mined(spark):
    rows = [row[:2] for row in generate_labelled_urls(11, 1000)]
    rows += [*rows[:99], (None, True), ("x", None)]
    return urls.mine_block_rules(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    )


def get_url_verdicts(spark, input_urls, rules_df, *columns):
    pages_df = documents(spark, ((None, url) for url in input_urls)).withColumnRenamed(
        "text", "url"
    )
    url_list_df = create_local_dataframe(
        spark, jobs.URL_LIST, "host string, path string, verdict string"
    )
    return collect_in_input_order(
        urls.with_url_verdicts(
            pages_df.withColumn("host", F.lit(0)), url_list_df, rules_df
        ),
        *columns,
    )


def test_mines_minimal_rules_meeting_support_and_confidence_thresholds(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for _, label, _, tokens in generate_labelled_urls(11, 1000):
        patterns = [
            pattern for size in (1, 2, 3) for pattern in combinations(tokens, size)
        ]
        total_counts.update(patterns)
        blocked_counts.update(patterns * label)
    candidates = [
        pattern
        for pattern, count in blocked_counts.items()
        if count >= 5 and count / total_counts[pattern] >= 0.6
    ]
    minimal_patterns = [
        pattern
        for pattern in candidates
        if not any(set(other) < set(pattern) for other in candidates)
    ]
    actual = {
        tuple(rule.pattern): (rule.support, rule.confidence) for rule in mined.collect()
    }
    assert actual == {
        pattern: (
            blocked_counts[pattern] / 1000,
            blocked_counts[pattern] / total_counts[pattern],
        )
        for pattern in minimal_patterns
    }
    assert set(actual) == {("host:casino",), ("host:free", "path:pills")}


def test_mined_rules_classify_unseen_urls(spark, mined):
    input_urls, _, true_labels, _ = zip(*generate_labelled_urls(12, 300))
    assert get_url_verdicts(spark, input_urls, mined, "verdict") == [
        ("block" if should_block else "allow",) for should_block in true_labels
    ]


def test_longest_url_list_match_takes_precedence_over_mined_rules(spark, mined):
    cases = [
        (
            "http://Example.COM/en/1?x=/y#z",
            ("example.com", "/en/1", "example.com/en/", "block"),
        ),
        (
            "http://a.www.example.com/en/",
            ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ),
        ("http://badexample.com/en/", ("badexample.com", "/en/", "com/", "allow")),
        (
            "http://casino.example.com/EN/",
            ("casino.example.com", "/EN/", "com/", "allow"),
        ),
        ("http://casino.example.com", ("casino.example.com", "", None, "block")),
        ("x://net/fr/a://b", ("net", "/fr/a://b", "net/fr/", "block")),
        ("http://É.net:80/fr/", ("É.net:80", "/fr/", None, "allow")),
        ("http://a.net?/es/", ("a.net", "", None, "allow")),
        (
            "://" + "a." * 50_000 + "net/es/",
            ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        ),
        *((url, ("", "", None, "allow")) for url in ("casino.net/es/", "", None, None)),
    ]
    input_urls, expected = zip(*cases)
    assert get_url_verdicts(
        spark, input_urls, mined, "host", "path", "rule", "verdict"
    ) == list(expected)


def test_long_blocked_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join("".join(letters) for letters in combinations("abcdefghijklmnop", 2))
    rows = [(f"http://spam.test/{path}/{n}", True) for n in range(9)]
    rows += [(f"http://ok.test/{n}", False) for n in range(30)]
    rules = urls.mine_block_rules(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    ).collect()
    assert rules and all(
        len(rule.pattern) == 1 and rule.confidence == 1 for rule in rules
    )


def make_query_words(prefix, count):
    return [
        prefix + "".join(letters) for letters in combinations("abcdefghijklmnop", 2)
    ][:count]


def make_labelled_queries(spark, baskets):
    rows = [
        (f"http://{n}/?{'&'.join(words)}", label)
        for n, (words, label) in enumerate(baskets)
    ]
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def mine_rules_brute_force(baskets):
    total_counts = Counter()
    blocked_counts = Counter()
    for words, label in baskets:
        tokens = sorted(f"query:{word}" for word in words)
        patterns = [
            pattern
            for size in range(len(tokens))
            for pattern in combinations(tokens, size + 1)
        ]
        total_counts.update(patterns)
        blocked_counts.update(patterns * label)
    candidates = {
        pattern
        for pattern, count in blocked_counts.items()
        if count >= 5 and count / total_counts[pattern] >= 0.6
    }
    for candidate in sorted(candidates):
        if not any(
            subset in candidates
            for size in range(1, len(candidate))
            for subset in combinations(candidate, size)
        ):
            rarest_token = min(candidate, key=lambda token: total_counts[token,])
            yield list(candidate), rarest_token, blocked_counts[candidate] / len(
                baskets
            ), blocked_counts[candidate] / total_counts[candidate]


def test_finds_multi_token_rule_among_irrelevant_tokens(spark):
    query = "&".join(make_query_words("q", 10))
    rows = [(f"http://free.test/pills/{n}?{query}", True) for n in range(50)]
    rows += [(f"http://news.test/x/{n}?{query}", False) for n in range(50)]
    rows += [
        (f"http://{host_path}/{n}", False)
        for host_path in ("free.test/x", "news.test/pills")
        for n in range(200)
    ]
    rules_df = urls.mine_block_rules(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    )
    input_urls = [
        "http://free.test/pills/",
        "http://free.test/x/",
        "http://news.test/pills/",
    ]
    assert get_url_verdicts(spark, input_urls, rules_df, "verdict") == [
        ("block",),
        ("allow",),
        ("allow",),
    ]


@pytest.mark.parametrize("basket_tokens", [0, 10, 99])
def test_rules_for_long_and_short_urls_match_brute_force(spark, basket_tokens):
    rng, baskets = random.Random(14), []
    for _ in range(300):
        word_probability = rng.choice([0.4, 0.85])
        words = [word for word in "abcdefghijklm" if rng.random() < word_probability]
        words += (
            ["twin"] * ("a" in words)
            + ["echo"] * ("b" in words)
            + ["casino"] * (rng.random() < 0.05)
        )
        should_block = "casino" in words or set("abcde") <= set(words)
        baskets.append((words, should_block != (rng.random() < 0.1)))
    expected = list(mine_rules_brute_force(baskets))
    assert {1, 3, 4} <= {len(pattern) for pattern, *_ in expected}
    rules_df = urls.mine_block_rules(
        make_labelled_queries(spark, baskets), basket_tokens=basket_tokens
    )
    assert sorted(map(tuple, rules_df.collect())) == expected


def test_mines_rule_with_more_than_ten_tokens(spark):
    words = make_query_words("q", 11)
    baskets = [
        (words, True),
        *((subset, False) for subset in combinations(words, 10)),
    ] * 5
    rules = urls.mine_block_rules(make_labelled_queries(spark, baskets)).collect()
    assert [(rule.pattern, rule.confidence) for rule in rules] == [
        ([f"query:{word}" for word in words], 1)
    ]


def test_long_urls_with_benign_tokens_do_not_cause_combinatorial_explosion(spark):
    words = make_query_words("q", 60)
    baskets = [(words[:length], length % 2 == 1) for length in range(1, 61)] * 5
    assert urls.mine_block_rules(make_labelled_queries(spark, baskets)).collect() == []
