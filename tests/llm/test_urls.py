import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    VOCABULARY,
    assert_passthrough_columns_unchanged,
    to_multiset,
    with_conflicting_columns,
)
from voyagemart.llm.queries import URL_RULES
from voyagemart.llm.urls import ALLOW, BLOCK, UrlModelSettings, UrlRule, filter_urls

# All URLs are synthetic test data.
MATCHED_URL_CASES = {
    "https://Shop.COM/a?b=/c": ("shop.com", "/a", "com/", ALLOW),
    "http://example.com/en/1#x": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "://net/fr/\nx://y/z": ("net", "/fr/\nx://y/z", "net/fr/", BLOCK),
}
UNMATCHED_URL_CASES = {
    None: ("", ""),
    "": ("", ""),
    "example.com/en/": ("", ""),
    "http://example.com": ("example.com", ""),
    "http://example.com?/en/": ("example.com", ""),
    "http://example.com:80/en/": ("example.com:80", "/en/"),
    "http://ÉX.net/de/": ("Éx.net", "/de/"),
    "http://x.org/" + "é/" * 100_000: ("x.org", "/" + "é/" * 100_000),
}
RULES = (UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test"))


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(3)
    )


def generate_url(seed, is_spam, domain):
    rng = random.Random(seed)
    words = rng.choices(
        ["win", "xxx", "bet", "cash", "free"] if is_spam else VOCABULARY["aa"], k=5
    )
    return f"https://{words[0]}.{domain}/{'-'.join(words[1:])}/{seed}"


@pytest.fixture(scope="module")
def judged(spark):
    urls = [
        generate_url(seed, seed % 2, "bad.test" if seed % 2 else "good.test")
        for seed in range(300)
    ]
    urls += [generate_url(seed, seed % 2, "other.invalid") for seed in range(300, 400)]
    return filter_urls(
        create_pages_df(spark, urls), RULES, UrlModelSettings(order=3, contexts=500)
    ).collect()


def test_matches_rules_and_parses_edge_case_urls(spark):
    urls = [*MATCHED_URL_CASES, *UNMATCHED_URL_CASES] * 2
    rows = filter_urls(create_pages_df(spark, urls), URL_RULES).collect()
    assert to_multiset([row.url] for row in rows) == to_multiset([url] for url in urls)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows if row.rule
    } == MATCHED_URL_CASES
    assert {
        row.url: (row.host, row.path) for row in rows if not row.rule
    } == UNMATCHED_URL_CASES
    assert all(
        row.verdict in (ALLOW, BLOCK) and math.isfinite(row.log_ratio) for row in rows
    )
    assert_passthrough_columns_unchanged(rows, "host", "rule", "verdict")


def test_models_classify_urls_without_a_matching_rule(judged):
    unmatched_rows = [row for row in judged if row.rule is None]
    assert len(unmatched_rows) == 100
    assert all(
        (row.verdict == BLOCK) == (row.block_probability > 0.5) == int(row.url[-1]) % 2
        for row in unmatched_rows
    )


def assert_brute_force_log_ratios(rows):
    def extract_char_ngrams(url):
        padded_url = "   " + re.sub("[0-9]", "0", url.removeprefix("https://")) + " "
        return [
            ([padded_url[pos - size : pos] for size in range(4)], padded_url[pos])
            for pos in range(3, len(padded_url))
        ]

    symbol_counts = defaultdict(Counter)
    context_counts = Counter()
    for row in rows:
        url_hash = xxh64_intdigest(row.url.encode(), 42)
        if row.rule and (url_hash - (url_hash >> 63 << 64)) % 5:
            for contexts, symbol in extract_char_ngrams(row.url):
                context_counts.update(contexts)
                for context in contexts:
                    symbol_counts[row.verdict, context][symbol] += 1

    def estimate_probability(verdict, contexts, symbol):
        estimate = 1 / 96
        for context in contexts:
            if context_counts[context] >= 5 and (
                counts := symbol_counts[verdict, context]
            ):
                estimate = (counts[symbol] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    for row in rows:
        log_ratios = [
            math.log(
                estimate_probability(BLOCK, *ngram)
                / estimate_probability(ALLOW, *ngram)
            )
            for ngram in extract_char_ngrams(row.url)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-5
        )


def test_log_ratios_match_brute_force(judged):
    assert_brute_force_log_ratios(judged)


@pytest.mark.parametrize(
    "contexts", [1, 4_000], ids=["mostly shuffled", "mostly broadcast"]
)
def test_models_learn_small_blocked_site_despite_host_skew(
    spark, uncoalesced, contexts
):
    urls = [generate_url(seed, False, "good.test") for seed in range(2000)]
    urls += [f"https://bad.test/jqzv-wfhy/{page_id}" for page_id in range(12)]
    unmatched_url = "https://bad.example/jqzv-wfhy/1"
    rows = filter_urls(
        create_pages_df(spark, [*urls, unmatched_url]),
        RULES,
        UrlModelSettings(order=3, contexts=contexts),
    ).collect()
    assert_brute_force_log_ratios(rows)
    assert [(row.url, row.verdict) for row in rows if not row.rule] == [
        (unmatched_url, BLOCK)
    ]


def test_models_abstain_without_both_classes_and_block_rule_wins_ties(spark):
    rules = [UrlRule(ALLOW, "bad.test"), UrlRule(BLOCK, "bad.test")]
    rows = (
        filter_urls(
            create_pages_df(spark, ["http://bad.test/1", "http://bad.invalid/1"]), rules
        )
        .orderBy("url")
        .collect()
    )
    assert [(row.verdict, row.block_probability) for row in rows] == [
        (ALLOW, None),
        (BLOCK, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(create_pages_df(spark, []), []).count() == 0
