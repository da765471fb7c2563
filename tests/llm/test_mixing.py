from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col

from docgrid.llm import mixing
from docgrid.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same, read_rows


def targets(rows: list[tuple]) -> dict:
    """Allocate the word budget by weight, redistributing the excess whenever a source reaches its cap."""
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    weights, capped = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([3, 1, 2]),
            )
        ),
        {},
    )
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        shares = {
            name: capped.get(name, words_per_weight * weight)
            for name, weight in weights.items()
        }
        if all(share <= 2 * sizes[name] for name, share in shares.items()):
            return shares
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share >= 2 * sizes[name]
        }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 8 + ["B", "a", "", "\uffff", "😀", None, None]
    texts = [
        prose(rng, rng.randrange(80)).replace("the ", "the\n ") for _ in range(300)
    ] + EDGE_CASE_TEXTS
    return [
        (-1, " ", None, "wordless"),
        *((i, text, None, rng.choice(sources)) for i, text in enumerate(texts)),
    ]


def test_mix_meets_target_word_count_per_source(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    mixed = mixing.mix_documents(docs, mixing.assign_cyclic_weights(docs))
    assert mixed.columns == [
        *(name for name in docs.columns if name != "text"),
        "text",
        "epoch",
        "is_cut",
    ]
    mixed, originals, word_counts = (
        mixed.collect(),
        {row[0]: row[1] for row in rows},
        Counter(),
    )
    for row in mixed:
        word_counts[row.source] += len(words(row.text))
        assert originals[row.doc_id].startswith(row.text) and row.is_cut == (
            row.text != originals[row.doc_id]
        )
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in targets(rows).items()
    )
    assert max(Counter(row.source for row in mixed if row.is_cut).values()) == 1
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed) and {
        row.epoch for row in mixed
    } == {0, 1}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    doc_sizes = spark.range(200).selectExpr(
        "id as doc_id", "'s' as source", "10 as size"
    )
    weights = create_df(spark, [("s", 1)], "source string, weight int")

    def sample_ids(df, seed: int) -> set:
        allocations = mixing.allocate_word_budget(
            df, weights, mixing.MixConfig(scale=0.5, seed=seed)
        )
        return {row.doc_id for row in allocations.collect() if row.taken}

    baseline_ids = sample_ids(doc_sizes, 0)
    assert (
        len(baseline_ids) == 100
        and 30 < sum(doc_id < 100 for doc_id in baseline_ids) < 70
    )
    assert (
        baseline_ids
        == sample_ids(doc_sizes.repartition(7), 0)
        != sample_ids(doc_sizes, 1)
    )


def test_tied_rows_split_budget_and_unweighted_sources_get_zero(spark):
    rows = [
        (None, "tied", 10),
        (None, "tied", 10),
        (None, "tied", None),
        (1, "unlisted", 5),
        (2, "zero", 5),
    ]
    weights = create_df(
        spark, [("tied", 1), ("zero", 0), ("absent", 9)], "source string, weight int"
    )
    doc_sizes = create_df(spark, rows, "doc_id bigint, source string, size int")
    allocations = mixing.allocate_word_budget(
        doc_sizes, weights, mixing.MixConfig(scale=1)
    ).select("source", "target", "taken")
    assert_same(
        allocations,
        [*[("tied", 30, 15)] * 2, ("tied", 30, 0), ("unlisted", 0, 0), ("zero", 0, 0)],
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    sources = create_df(
        spark, [(10, 1.0), (100, 5.0)], "source_size bigint, weight double"
    )
    actual = mixing.compute_source_targets(
        sources, mixing.MixConfig(scale=9, max_epochs=3)
    )
    assert actual.filter(col("target") != 3 * col("source_size")).isEmpty()


def test_source_mix_reports_every_document(spark, small_data):
    input_rows = [tuple(row.values()) for row in read_rows(small_data, "documents")]
    actual = source_mix(spark, small_data)
    expected = targets(input_rows)
    assert_same(
        actual.select("doc_id", "size"),
        [(row[0], len(words(row[1]))) for row in input_rows],
    )
    for source, target, allocated in (
        actual.groupBy("source", "target").sum("taken").collect()
    ):
        assert (
            target == pytest.approx(expected[source]) and abs(allocated - target) <= 0.5
        )
