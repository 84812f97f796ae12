"""All URLs in these tests are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, md5, pmod, unhex, xxhash64

from pairsieve.llm import urls
from pairsieve.llm.queries import URL_RULES
from pairsieve.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from pairsieve.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm.made_up import generate_text, with_colliding_columns, split_words


def make_pages_df(spark, page_urls):
    return with_colliding_columns(
        create_small_df(spark, enumerate(page_urls), "page_id bigint, url string")
    )


def log_likelihood_by_brute_force(examples, url, max_context):
    def extract_ngrams(text):
        padded = urls.START * max_context + text + urls.END
        return [
            (padded[end - max_context : end], padded[end])
            for end in range(max_context, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for length in range(max_context + 1):
            next_char_counts[context[max_context - length :]][character] += 1

    def probability(context, character):
        backoff = (
            probability(context[1:], character)
            if context
            else urls.UNSEEN_CHAR_PROBABILITY
        )
        counts = next_char_counts[context]
        return (
            (counts[character] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    return sum(math.log(probability(*ngram)) for ngram in extract_ngrams(url))


def test_parses_host_and_path_and_matches_longest_rule(spark):
    long_path = "/" + "ab" * 20_000
    expected = {
        "https://WWW.Example.ORG/es/1?x=/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "ftp://com/de/\n://x": ("com", "/de/\n://x", "com/de/", BLOCK),
        "://É\N{GRINNING FACE}.com/fr/": (
            "É\N{GRINNING FACE}.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        f"http://a.org{long_path}": ("a.org", long_path, "org/", ALLOW),
        "http://a.org": ("a.org", "", None),
        "http://a.org?/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "a.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = classify_urls(
        make_pages_df(spark, [*expected, None, ""]), URL_RULES
    ).collect()
    assert len(result) == len(expected) + 2
    for row in result:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(expected[row.url])
        ] == expected[row.url]
        assert row.verdict in (ALLOW, BLOCK) and row.key == "key"


def test_models_match_brute_force_and_classify_unseen_hosts(spark, low_limits):
    words = split_words(generate_text(1, 60).lower().replace(".", ""))
    benign = [
        f"https://library.{{}}/articles/{word}-{n}.html" for n, word in enumerate(words)
    ]
    spam = [
        f"http://xx{n}.{{}}/win$$$/casino?ref={word}" for n, word in enumerate(words)
    ]
    known = [url.format("good.example") for url in benign[:50]] + [
        url.format("bad.example") for url in spam[:50]
    ]
    unseen = {
        url.format("other.test"): ALLOW if url in benign else BLOCK
        for url in benign[50:] + spam[50:]
    }
    rules = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example")]
    is_example = pmod(xxhash64(unhex(md5("url"))), lit(urls.CALIBRATION_FOLDS)) != 0
    result = classify_urls(
        make_pages_df(spark, [*known, *[known[0]] * 60, *unseen]), rules, max_context=3
    )
    result = result.withColumn(
        "is_example", is_example & col("rule").isNotNull()
    ).collect()

    examples = {
        label: {row.url for row in result if row.is_example and row.verdict == label}
        for label in (BLOCK, ALLOW)
    }
    for row in (row for row in result if row.url in unseen):
        block_loglik, allow_loglik = (
            log_likelihood_by_brute_force(examples[label], row.url, 3)
            for label in examples
        )
        assert row.score == pytest.approx(
            (block_loglik - allow_loglik) / (len(row.url) + 1), abs=1e-5
        )
        assert row.verdict == unseen[row.url] and abs(row.block_chance - 0.5) > 0.2


def test_only_rules_block_without_training_examples(spark):
    result = classify_urls(
        make_pages_df(spark, ["http://a.com/de/", "http://a.net/de/"]), URL_RULES
    )
    assert rows(result, "page_id", "score", "verdict") == [
        (0, None, BLOCK),
        (1, None, ALLOW),
    ]
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()


def test_rule_length_ties_resolve_to_first_rule(spark):
    rules = [UrlRule(ALLOW, "a.org", "/x"), UrlRule(BLOCK, "org", "/xyz")]
    for ordered_rules, expected in (rules, ("a.org/x", ALLOW)), (
        rules[::-1],
        ("org/xyz", BLOCK),
    ):
        assert rows(
            classify_urls(make_pages_df(spark, ["http://a.org/xyz"]), ordered_rules),
            "rule",
            "verdict",
        ) == [expected]
