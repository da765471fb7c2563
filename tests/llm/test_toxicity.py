"""Tests for toxicity scoring. Synthetic nonsense words stand in for insults."""

from random import Random

import numpy as np
import pytest

from docgrid.llm import toxicity
from docgrid.llm.queries import toxicity_scores
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same, read_rows

INSULTS = ["grumph", "zorblat", "zorblix"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties) by brute force, then recurse to its left and right."""
    spans = [
        (sum(scores[start : end + 1]), start - end, start, end)
        for start in range(len(scores))
        for end in range(start, len(scores))
    ]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = find_maximal_segments(scores[:start], offset)
    right = find_maximal_segments(scores[end + 1 :], offset + end + 1)
    return [*left, (offset + start, offset + end, total), *right]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    clean_texts = [prose(rng, 100) for _ in range(300)]
    toxic_texts = [
        " ".join(f"{prose(rng, 30)} {rng.choice(INSULTS)}" for _ in range(3))
        for _ in range(60)
    ]
    near_duplicates = [
        f"{apply_random_edits(rng, toxic_texts[0], 1)} bystander" for _ in range(60)
    ]
    labels = [(i, int(i >= len(clean_texts))) for i in range(420)] + [
        (0, None),
        (None, 1),
        (419, 0),
        (999, 1),
    ]
    docs = documents(
        spark,
        [
            *enumerate(clean_texts + toxic_texts + near_duplicates),
            *make_edge_case_rows(),
        ],
    )
    labels += [(doc_id, 0) for doc_id, _ in make_edge_case_rows()]
    return toxicity.train_toxicity_model(
        *map(with_clashing_columns, (docs, create_df(spark, labels, LABELS_SCHEMA)))
    )


def test_maximal_segments_match_reference():
    rng = Random(1)
    published_example = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])
    assert toxicity.maximal_segments(published_example) == [
        (0, 0, 4),
        (2, 2, 3),
        (4, 10, 7),
    ]
    for scores in (
        [rng.randint(-5, 4) for _ in range(rng.randrange(25))] for _ in range(500)
    ):
        assert toxicity.maximal_segments(np.array(scores)) == find_maximal_segments(
            scores
        )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = Random(2)
    passages = ["GRUMPH, you zorblat! Grumph", "zorblix grumph zorblons"]
    text = f"İ😀 {prose(rng, 3000)}\n«{passages[0]}» {prose(rng, 30_000)} {passages[1]}"
    [row] = toxicity.score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert (
        row.score > 0.9
        and [text[span.start : span.end] for span in row.passages] == passages
    )


def test_does_not_flag_edge_cases_or_benign_words_from_toxic_duplicates(spark, model):
    rows = [*make_edge_case_rows(), (1, "bystander " * 5)]
    scored = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert_same([(row.doc_id, row.text) for row in scored], rows)
    assert all(
        0 < row.score < 0.1 and not row.passages and row.scan == "mine"
        for row in scored
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "grumph " * 99), (2, None)])
    model = toxicity.train_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert (
        toxicity.score_toxicity(docs, model).select("score").dropna().distinct().count()
        == 1
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = [
        row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    precision = np.mean([labels[row.doc_id] for row in rows if row.predicted])
    recall = np.mean([row.predicted for row in rows if labels[row.doc_id]])
    assert precision > 0.95 and recall > 0.9
