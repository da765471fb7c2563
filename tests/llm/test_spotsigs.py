from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
import regex
import xxhash
from pyspark.sql.functions import array, col, lit, size, sort_array, xxhash64

from docgrid.llm.spotsigs import (
    SpotSigsConfig,
    jaccard_similarity,
    cluster_near_duplicates,
    cluster_signatures,
    spot_signatures,
)
from tests.llm import corpus
from tests.support import assert_same


def spark_hash(words: tuple) -> int:
    value = 42
    for word in words:
        value = xxhash.xxh64_intdigest(word.encode(), value)
    return value - (value >> 63 << 64)


def signatures(text: str | None, config: SpotSigsConfig = SpotSigsConfig()) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    words = [
        word
        for word in words
        if word in config.anchors or word not in config.stop_words
    ]

    def build_chain(anchor: str, start: int) -> tuple:
        content_words = [
            word for word in words[start : start + 200] if word not in config.anchors
        ]
        return (
            anchor,
            *content_words[config.distance - 1 :: config.distance][
                : config.chain_length
            ],
        )

    selected_chains = {
        build_chain("", 0),
        *(
            build_chain(word, pos + 1)
            for pos, word in enumerate(words)
            if word in config.anchors
        ),
    }
    content_positions = [
        pos for pos, word in enumerate(words) if word not in config.anchors
    ]
    chains = [build_chain(words[pos], pos + 1) for pos in content_positions]
    chain_span = config.chain_length * config.distance
    for i, pos in enumerate(content_positions):
        if i >= chain_span and content_positions[i - chain_span] == pos - chain_span:
            covering_chains = [
                chain
                for chain in chains[i - chain_span : i + 1 : config.distance]
                if len(chain) > config.chain_length
            ]
            selected_chains.add(min(covering_chains, key=spark_hash))
    return selected_chains if words else {text or ""}


def shingles(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {
        tuple(words) or text or ""
    }


def jaccard(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    original = corpus.prose(rng, 200)
    passage = corpus.prose(rng, 150)
    texts = [
        corpus.apply_random_edits(rng, original, rng.randrange(12)) for _ in range(80)
    ]
    texts += [f"{corpus.prose(rng, rng.randrange(60))} {passage}" for _ in range(40)]
    return [*enumerate(texts), *corpus.make_edge_case_rows()]


def test_chains_ignore_stop_words_case_and_punctuation(spark):
    config = SpotSigsConfig(
        anchors=("the", "a"), stop_words=("of", "to"), chain_length=2
    )
    text = lit("Off to THE house of a friend, quickly!")
    chains = [
        ("", "off", "house"),
        ("the", "house", "friend"),
        ("a", "friend", "quickly"),
    ]
    expected = sort_array(array(*(xxhash64(*map(lit, chain)) for chain in chains)))
    assert spark.range(1).select(spot_signatures(text, config) == expected).first()[0]


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(chain_length=2, distance=3)]
)
def test_signature_jaccard_similarity_matches_reference(spark, rows, spots):
    pairs = list(pairwise(text for _, text in rows))
    left, right = (spot_signatures(col(name), spots) for name in "ab")
    actual_df = corpus.create_df(spark, pairs, "a string, b string").select(
        jaccard_similarity(left, right), size(left)
    )
    signature_pairs = [(signatures(a, spots), signatures(b, spots)) for a, b in pairs]
    assert_same(actual_df, [(float(jaccard(a, b)), len(a)) for a, b in signature_pairs])
    assert not corpus.uses_python_workers(actual_df)


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    left, right = (spot_signatures(col(name)) for name in "ab")
    return [
        row[0]
        for row in corpus.create_df(spark, pairs, "a string, b string")
        .select(jaccard_similarity(left, right))
        .collect()
    ]


def test_inserted_article_changes_only_nearby_signatures(spark):
    items = [f"item{number}" for number in range(500)]
    pairs = [
        (" ".join(items), " ".join([*items[:pos], "the", *items[pos:]]))
        for pos in (0, 3, 251, 500)
    ]
    assert min(compute_similarities(spark, pairs)) > 0.95


def test_every_content_word_affects_signatures(spark):
    words = [
        word
        for length in (*range(14), 60)
        for word in ("the", *(f"w{length}x{n}" for n in range(length)))
    ]
    variants = [[*words[:pos], "other", *words[pos + 1 :]] for pos in range(len(words))]
    assert (
        max(
            compute_similarities(
                spark, [(" ".join(words), " ".join(variant)) for variant in variants]
            )
        )
        < 1
    )


def test_clusters_match_all_pairs_reference(spark, rows):
    actual_df = cluster_near_duplicates(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    )
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    expected = corpus.expected_component_ids(
        ids, shingle_sets, lambda a, b: jaccard(a, b) >= Fraction(4, 5)
    )
    assert 20 < len(set(expected)) < 110
    assert_same(actual_df, list(zip(ids, expected)))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_near_duplicates_cluster_iff_shingle_similarity_meets_threshold(
    spark, threshold
):
    # Synthetic data: each text has one copy with random edits, replaced articles or truncation near the threshold.
    rng, rows, expected = Random(3), [], []
    for doc_id in range(0, 600, 2):
        n_words = rng.randint(8, 250)
        text = corpus.prose(rng, n_words)
        prefix_length = int((n_words - 4) * threshold) + rng.randint(4, 5)
        truncated = " ".join(text.split()[:prefix_length])
        variant = rng.choice(
            [
                corpus.apply_random_edits(rng, text, n_words // 50 + 1),
                text.replace("the ", "a ", 3),
                truncated,
            ]
        )
        is_near_duplicate = jaccard(shingles(text), shingles(variant)) >= threshold
        rows += [(doc_id, text), (doc_id + 1, variant)]
        expected += [
            (doc_id, doc_id),
            (doc_id + 1, doc_id if is_near_duplicate else doc_id + 1),
        ]
    assert 320 < len({cluster_id for _, cluster_id in expected}) < 500
    assert_same(
        cluster_near_duplicates(corpus.documents(spark, rows), float(threshold)),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_pruning_preserves_matches_at_threshold_and_across_length_partitions(
    spark, threshold
):
    rng, signature_sets = Random(2), []
    for group in range(40):
        universe = range(20 * group, 20 * group + rng.randint(2, 50))
        signature_sets += [
            set(rng.sample(universe, rng.randint(1, len(universe)))) for _ in range(10)
        ]
    signatures_df = corpus.create_df(
        spark,
        list(enumerate(map(sorted, signature_sets))),
        "doc_id bigint, signatures array<bigint>",
    )
    expected = corpus.expected_component_ids(
        range(len(signature_sets)),
        signature_sets,
        lambda a, b: jaccard(a, b) >= threshold,
    )
    assert_same(
        cluster_signatures(signatures_df, float(threshold), tile_size=3),
        list(enumerate(expected)),
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_near_duplicates(corpus.documents(spark, [])).isEmpty()
