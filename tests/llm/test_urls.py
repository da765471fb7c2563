"""Tests for URL tokenization and classification. All hosts are synthetic."""

import re
from collections import Counter
from itertools import combinations, pairwise
from math import exp, log
from random import Random

import pytest
from pyspark.sql.functions import col

from docgrid.llm import urls
from docgrid.llm.queries import URL_RULES, url_verdicts
from docgrid.storage import stage
from tests.llm.corpus import create_df, with_clashing_columns
from tests.support import assert_same, read_rows

RULES_SCHEMA = "verdict string, host string, path string"
WORD_COUNTS = {
    "best": 50,
    "casino": 9,
    "bonus": 20,
    "roads": 30,
    "ro": 1,
    "ads": 10,
    "city": 40,
    "news": 60,
    "org": 90,
}


def parsed(url: str | None) -> tuple:
    """Parse a URL and return (host, path, rule, verdict), using the longest matching rule."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def run_tokenize_urls(spark, input_urls: list):
    pages = with_clashing_columns(
        create_df(spark, [(url,) for url in input_urls], "url string")
    )
    return stage(
        urls.tokenize_urls(
            pages, create_df(spark, list(WORD_COUNTS.items()), "word string, n bigint")
        )
    )


def test_segmentation_maximizes_likelihood(spark):
    rng = Random(1)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))): rng.randint(1, 500)
        for _ in range(25)
    }
    names = {"".join(rng.choices("aabbéz", k=rng.randint(1, 9))) for _ in range(150)}

    def negative_log_likelihood(words: list[str]) -> float:
        return sum(
            log(sum(counts.values()) + 1) - log(counts.get(word, 0.1 ** len(word)))
            for word in words
        )

    unigrams = create_df(spark, list(counts.items()), "word string, n bigint")
    actual = urls.segment_names(
        create_df(spark, [(name,) for name in names], "name string"), unigrams
    ).collect()
    assert {"".join(words) for _, words in actual} == names
    for name, words in actual:
        boundary_sets = (
            boundaries
            for n_boundaries in range(len(name))
            for boundaries in combinations(range(1, len(name)), n_boundaries)
        )
        segmentations = (
            [name[start:end] for start, end in pairwise([0, *boundaries, len(name)])]
            for boundaries in boundary_sets
        )
        assert negative_log_likelihood(words) == pytest.approx(
            min(map(negative_log_likelihood, segmentations))
        )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    input_urls = [
        None,
        "",
        "no scheme.com/",
        "://",
        "http://com/",
        "http://a.com",
        "http://a.com?x=/en/",
    ]
    input_urls += ["a://telecom/", "x://.net/es/"]
    input_urls += [
        "HTTP://WWW.Example.COM/en/",
        "http://awww.example.com/en/x#y",
        "http://É.example.com/EN/",
    ]
    input_urls += [
        "http://a.net:80/es/",
        "http://a.net/fr/\n%zz?u=http://b.com/",
        *["http://a.net/es"] * 2,
    ]
    input_urls += [f"http://{'a.' * 3000}{'b' * 3000}.net/fr/{'c/' * 3000}"]
    pages = run_tokenize_urls(spark, input_urls)
    rules = create_df(
        spark, [*URL_RULES, *URL_RULES, ("block", None, "/")], RULES_SCHEMA
    )
    classified_df = urls.classify_urls(
        pages, rules, urls.train_url_model(pages, urls.has_keyword())
    )
    expected = [
        (*fields, verdict or "allow", "mine")
        for *fields, verdict in map(parsed, input_urls)
    ]
    assert_same(
        classified_df.select("host", "path", "rule", "verdict", "row_key"), expected
    )


def test_naive_bayes_scores_segmented_host_and_path_tokens(spark):
    training_urls = [
        "http://bestcasinobonus.org/",
        "http://city.org/casino%20bonus",
    ] + ["http://citynews.org/roads"] * 6
    model = urls.train_url_model(
        run_tokenize_urls(spark, training_urls), urls.has_keyword(), smoothing=1
    )
    pages = run_tokenize_urls(
        spark, ["http://bonusbonus.org/zzz", "http://cityroads.org/"]
    )
    classified_rows = sorted(
        urls.classify_urls(pages, create_df(spark, [], RULES_SCHEMA), model).collect(),
        key=lambda row: row.url,
    )
    assert [(row.tokens, row.verdict) for row in classified_rows] == [
        (["bonus", "bonus", "org", "zzz"], "block"),
        (["city", "roads", "org"], "allow"),
    ]
    block_counts = Counter("best casino bonus org city org casino bonus".split())
    allow_counts = Counter("city news org roads".split() * 6)
    weights = {
        word: log((block_counts[word] + 1) / (8 + 7))
        - log((allow_counts[word] + 1) / (24 + 7))
        for word in block_counts | allow_counts
    }
    for row in classified_rows:
        log_odds = log(3 / 7) + sum(weights.get(token, 0) for token in row.tokens)
        assert row.block_probability == pytest.approx(1 / (1 + exp(-log_odds)))


def test_unigram_counts_include_visible_words_and_keywords(spark):
    pages = create_df(
        spark,
        [("<p a='b'>Café, café</p><script>x<y</script>1 < 2",), (None,)],
        "html string",
    )
    unigrams = urls.unigram_counts(
        pages.select(urls.extract_visible_text(col("html")).alias("text")),
        ["café", "poker"],
    )
    assert_same(unigrams, [("café", 2), ("1", 1), ("2", 1), ("poker", 1)])


def test_empty_input_returns_empty_result(spark, tmp_path):
    create_df(spark, [], "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert url_verdicts(spark, str(tmp_path)).isEmpty()


def test_job_applies_rules_and_falls_back_to_blocking_spam_hosts(spark, medium_data):
    results_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, medium_data).collect()
    }
    for page in read_rows(medium_data, "pages"):
        host, path, rule, verdict = parsed(page["url"])
        keyword_verdict = (
            "block" if set(re.split("[-.]", host)) & set(urls.KEYWORDS) else "allow"
        )
        assert results_by_page_id[page["page_id"]][1:5] == (
            host,
            path,
            rule,
            verdict or keyword_verdict,
        )
