from random import Random

import numpy as np
import pytest

from docgrid.llm import language_id
from docgrid.llm.gru import PADDING, ByteNetwork
from docgrid.llm.queries import language_predictions
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same, read_rows

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    rows = [
        (i, prose(rng, 40, language), language)
        for i in range(30)
        for language in LANGUAGES
    ]
    invalid_rows = [(0, "no label", None), (0, None, "xx"), (0, "123", "xx")]
    return language_id.train_language_identifier(
        with_clashing_columns(documents(spark, rows + invalid_rows)), n_steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.random(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 3)).astype(np.uint8)
    labels = rng.integers(3, size=(7, 3))
    windows[4:, 1] = PADDING

    def compute_loss() -> float:
        label_probs = np.take_along_axis(
            network.probabilities(windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape) * (weights != 0)
        previous_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - previous_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = ByteNetwork.random(2, 8, np.random.default_rng(1))

    def middle_probs(*window: int) -> np.ndarray:
        return network.probabilities(np.array(window, np.uint8)[:, None])[1]

    assert np.allclose(middle_probs(1, 2, 3), middle_probs(1, 2, 3, PADDING, PADDING))
    assert not np.allclose(
        middle_probs(1, 2, 3), middle_probs(9, 2, 3)
    ) and not np.allclose(middle_probs(1, 2, 3), middle_probs(1, 2, 9))


def test_prediction_uses_full_text(spark, identifier):
    rng = Random(2)
    text = prose(rng, 3000, "aa") + " " + prose(rng, 9000, "bb")
    [row] = language_id.identify_languages(
        documents(spark, [(1, text, "aa")]), identifier
    ).collect()
    assert (
        row.lang_pred == "bb"
        and 0.15 < row.lang_shares["aa"] < 0.3
        and row.score == row.lang_shares["bb"]
    )


def test_spans_cover_full_text_and_locate_foreign_quotation(spark, identifier):
    rng = Random(3)
    prefix = prose(rng, 80, "bb")
    quoted = prose(rng, 40, "cc")
    suffix = prose(rng, 80, "bb")
    docs = documents(
        spark, [(0, f"{prefix} {quoted} {suffix}"), *make_edge_case_rows()]
    )
    for row in language_id.detect_language_spans(docs, identifier).collect():
        assert "".join(row.text[start:end] for start, end, _ in row.lang_spans) == (
            row.text or ""
        )
        if row.doc_id == 0:
            offsets = {
                offset
                for start, end, lang in row.lang_spans
                if lang == "cc"
                for offset in range(start, end)
            }
            assert (
                len(offsets ^ set(range(len(prefix), len(prefix) + len(quoted)))) < 20
            )


def test_returns_prediction_for_every_edge_case_row(spark, identifier):
    assert identifier.languages == LANGUAGES
    rows = language_id.identify_languages(
        with_clashing_columns(documents(spark, make_edge_case_rows())), identifier
    ).collect()
    assert_same([(row.doc_id, row.text) for row in rows], make_edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred != "und") == (row.score > 0) == has_letter
            and row.score <= 1
            and row.shares == "mine"
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "text")])
    predictions = language_id.identify_languages(
        docs, language_id.train_language_identifier(docs)
    )
    assert_same(predictions.select("lang_pred", "score"), [("und", 0)])


def test_accuracy_on_held_out_documents(spark, medium_data):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    rows = language_predictions(spark, medium_data).collect()
    assert len(rows) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.96
    )
