import zlib
from collections import Counter
from itertools import product
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from docgrid.llm import hmm, language_model
from docgrid.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same, read_rows

END = None
SEQUENCES = [[0], [1, 2, 0, 3, 1], [3, 3], [2, 0, 1, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


@pytest.fixture
def chain() -> hmm.HiddenMarkovModel:
    return hmm.HiddenMarkovModel.from_counts(
        np.random.default_rng(1).random((1 + 3 + 4, 3))
    )


def brute_force_expectations(
    chain: hmm.HiddenMarkovModel, sequence: list[int]
) -> tuple[float, np.ndarray]:
    """Compute a sequence's likelihood and expected counts by enumerating all state paths."""
    params = np.vstack(chain)
    n_states = len(chain.initial)
    likelihood, counts = 0, np.zeros_like(params)
    for path in product(range(n_states), repeat=len(sequence)):
        indices = [
            0,
            *(1 + state for state in path[:-1]),
            *(1 + n_states + symbol for symbol in sequence),
        ], path * 2
        likelihood += params[indices].prod()
        np.add.at(counts, indices, params[indices].prod())
    return likelihood, counts / likelihood


def expected_unigram_scores(training: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in training for token in [*words(text, lower=True), END]
    )
    denominator = counts.total() + len(counts) + 1
    tokenized = ([*words(text, lower=True), END] for text in texts)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for tokens in tokenized
    ]


@pytest.mark.parametrize("at_once", [4, 1000])
def test_forward_backward_matches_brute_force(chain, monkeypatch, at_once):
    monkeypatch.setattr(hmm, "TRELLIS_SYMBOLS", at_once)
    likelihoods, counts = zip(
        *(brute_force_expectations(chain, sequence) for sequence in SEQUENCES)
    )
    assert chain.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        np.log10(likelihoods)
    )
    assert chain.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(
        sum(counts), rel=1e-5
    )


def test_em_sums_counts_across_partitions_and_increases_likelihood(spark, chain):
    df = create_df(
        spark,
        [(np.array(sequence, np.uint16).tobytes(),) for sequence in SEQUENCES],
        "symbols binary",
    )
    for _ in range(3):
        counts = language_model.expected_counts(df.repartition(3), chain)
        assert counts == pytest.approx(
            chain.expected_counts(SYMBOLS, LENGTHS), rel=1e-5
        )
        prev_log_likelihood = chain.log10_likelihoods(SYMBOLS, LENGTHS).sum()
        chain = hmm.HiddenMarkovModel.from_counts(counts)
        assert chain.log10_likelihoods(SYMBOLS, LENGTHS).sum() > prev_log_likelihood


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = Random(1)
    return [
        *((i, prose(rng, 60, rng.choice(["aa", "bb"]))) for i in range(60)),
        *make_edge_case_rows()[:8],
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> language_model.LanguageModel:
    docs = with_clashing_columns(documents(spark, training))
    return language_model.train_language_model(
        docs, n_states=3, n_iterations=2, max_shipped_words=40
    )


def test_counts_are_exact_for_broadcast_and_joined_words_and_edge_cases(
    spark, training, model
):
    rows = training + make_edge_case_rows()
    actual = language_model.score_documents(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    expected = expected_unigram_scores(
        [text for _, text in training], [text for _, text in rows]
    )
    assert_same(
        [
            (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 5))
            for row in actual
        ],
        [
            (row[0], n_tokens, n_known, round(base, 5))
            for row, (n_tokens, n_known, base) in zip(rows, expected)
        ],
    )
    assert all(-np.inf < row.score < 0 for row in actual)


def test_score_combines_symbol_likelihood_and_conditional_word_probabilities(
    spark, training, model
):
    counts = Counter(word for _, text in training for word in words(text, lower=True))
    tokens = ["the", min(counts, key=counts.get), "unseen"]
    vocab = pa.array([*counts, "unseen"])
    symbols = dict(
        zip(
            vocab.to_pylist(),
            model.alphabet.symbols(vocab, model.alphabet.ranks(vocab)).tolist(),
        )
    )
    probability, _ = brute_force_expectations(
        model.chain, [*map(symbols.get, tokens), 0]
    )
    for word in tokens[1:]:
        probability *= (counts[word] + 1) / (
            1 + sum(n + 1 for w, n in counts.items() if symbols[w] == symbols[word])
        )
    [row] = language_model.score_documents(
        documents(spark, [(1, " ".join(tokens))]), model
    ).collect()
    assert row.score == pytest.approx(log10(probability))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = language_model.train_language_model(documents(spark, []), n_iterations=1)
    assert language_model.score_documents(documents(spark, []), model).isEmpty()
    [row] = language_model.score_documents(
        documents(spark, [(1, "a b")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    training = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    rows = language_model_scores(spark, medium_data).collect()
    expected = expected_unigram_scores(
        list(training.values()), [texts[row.doc_id] for row in rows]
    )
    assert np.allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
        rtol=1e-10,
    )
    assert {row.doc_id for row in rows if not row.held_out} == training.keys() and len(
        rows
    ) == len(texts)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
