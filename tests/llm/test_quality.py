from collections import Counter
from random import Random

import numpy as np
import pytest

from docgrid.llm import quality
from docgrid.llm.queries import quality_verdicts
from docgrid.operators import joins
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same, read_rows, settings


def measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    snippets = ["a ", "b ", "A ", "é", "\n", "\n", "\r", "|", "\u00a0"]
    rows = [
        *((i, "".join(rng.choices(snippets, k=rng.randrange(40)))) for i in range(400)),
        *make_edge_case_rows(),
    ]
    metrics = quality.compute_quality_metrics(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same(
        metrics.select("doc_id", *quality.METRICS, "row"),
        [(i, *measures(text), "mine") for i, text in rows],
    )
    assert quality.apply_quality_rules(metrics).count() == len(rows)


def test_smoothed_failure_rate_rejects_spam_host_but_not_small_host(spark):
    rng, rows = Random(2), []
    hosts = {"farm": (10, 60), "unlucky": (1, 2), None: (1, 30)} | {
        f"usual{i}": (18, 2) for i in range(15)
    }
    for host, (n_good, n_bad) in hosts.items():
        rows += [(0, prose(rng, 80), None, host) for _ in range(n_good)] + [
            (0, "buy now " * 40, None, host)
        ] * n_bad
    docs = with_clashing_columns(documents(spark, rows))
    results = quality.apply_quality_rules(
        quality.compute_quality_metrics(docs)
    ).collect()
    expected_counts = {
        host: n_good for host, (n_good, _) in hosts.items() if host != "farm"
    }
    assert Counter(row.source for row in results if row.kept) == expected_counts
    rates = {row.source: row.host_rate for row in results}
    assert (
        0.1 < rates["usual0"] < 0.25 < rates["unlucky"] < 2 / 3 < rates["farm"] < 6 / 7
        and rates[None] is None
    )


def test_failed_rules_are_reported_by_name(spark):
    good_text = prose(Random(3), 80)
    cases = {
        good_text: [],
        None: ["too_short"],
        f"{good_text} {good_text}": ["repeated_words"],
        good_text.replace(" ", "# "): ["symbols"],
        good_text.replace(" ", "x" * 20 + " "): ["word_length"],
        good_text + "".join(f"\nmenu\nitem{i}" for i in range(20)): ["repeated_lines"],
    }
    docs = documents(spark, [(0, text, "", "s") for text in cases])
    results = quality.apply_quality_rules(quality.compute_quality_metrics(docs))
    assert {row.text: (row.failed_rules, row.kept) for row in results.collect()} == {
        text: (rules, not rules) for text, rules in cases.items()
    }


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 5000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = quality.fit_beta_prior(
        create_df(spark, list(hosts), "n_docs bigint, n_failed bigint")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_quality_verdicts_match_labels_and_base_rules(spark, medium_data):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, medium_data).collect()
    }
    for document in read_rows(medium_data, "documents"):
        row = results_by_id[document["doc_id"]]
        assert row[1:6] == measures(document["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    labelled = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(medium_data, "labels")
    ]
    assert all(
        row.kept == (is_good and not row.base_failed) for row, is_good in labelled
    )


def test_drop_rejected_avoids_shuffle_when_hosts_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    good_text = prose(Random(1), 90)
    rows = [(i, good_text, None, f"host{i % 20}" if i else None) for i in range(200)]
    rows += [(200 + i, "buy" if i else good_text, None, "spam") for i in range(100)]
    metrics = quality.compute_quality_metrics(
        with_clashing_columns(documents(spark, [*rows, *make_edge_case_rows()]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = quality.drop_rejected(metrics)
        assert (
            "hashpartitioning(host"
            not in filtered._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        filtered.columns == metrics.columns
        and filtered.filter("source = 'spam'").isEmpty()
    )
    assert_same(
        filtered.select("doc_id", "text"),
        quality.apply_quality_rules(metrics).filter("kept").select("doc_id", "text"),
    )
